"""Read-only views of the database. Each takes a ``Database`` and returns a DataFrame.

Statuses are reported as stored, even when inconsistent with the admissions. Sorted reports break ties
by their key, which makes the order deterministic and avoids skew in the sort's range partitions.
"""
