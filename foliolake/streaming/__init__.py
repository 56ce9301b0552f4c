"""Structured Streaming jobs that keep the lake up to date.

These jobs must not drop late data, so they do not use watermarks. State that grows with the data is
stored in partitioned tables instead, and each micro-batch touches only the partitions for its keys.
"""
