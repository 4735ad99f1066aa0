"""Structured Streaming jobs. Each takes streaming DataFrames and a ``Target``, and returns a ``StreamingQuery``."""
