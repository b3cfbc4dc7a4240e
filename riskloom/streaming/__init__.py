"""Structured Streaming versions of the batch jobs.

Jobs take streaming DataFrames from any source. Those that write to the warehouse return a `DataStreamWriter`, to
which the caller adds a checkpoint location and a trigger. All jobs restart without losing or duplicating rows,
and none drops late data.
"""
