"""Structured Streaming jobs that process Parquet files arriving in the input directory.

By default, a job processes the available data and returns; with `interval`, it keeps running. When restarted
with the same `output_dir`, it resumes from its checkpoint with exactly-once semantics.

Readings can arrive months late and must not be dropped, so no watermarks are used. Spark's state store retains
every key; each micro-batch accesses only its own keys and writes only the rows that changed.
"""
