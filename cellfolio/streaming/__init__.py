"""Structured Streaming jobs that keep stored tables up to date.

Late data is always processed, so no job uses a watermark. Small or bounded state is kept as a
streaming aggregate in Spark's state store. State that would grow with the feed is kept in the
stored table itself, and each micro-batch reads and rewrites only the affected days.

Each job module provides ``start``, which returns the running query, and ``current``, which reads
the result at any time.
"""
