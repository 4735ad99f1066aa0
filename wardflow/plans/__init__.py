"""Runnable jobs. Each wires sources, operators and sinks together as ``job(spark, source, ...)``.

``source`` is a directory of tables or the output of an earlier job. Jobs that write data take an
``output`` directory; if it is omitted, they create a new one under ``spark.checkpoint.dir``.
"""
