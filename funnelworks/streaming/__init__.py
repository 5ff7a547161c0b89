"""Structured Streaming jobs over change extracts arriving as files.

Sources are folders of Parquet files read with declared schemas; every job
checkpoints its progress, and the tables it maintains are versioned by
micro-batch so a batch that is replayed after a stop rewrites the same
version instead of applying twice.
"""
