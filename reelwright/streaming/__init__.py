"""Structured Streaming over directories of incoming Parquet files.

`feeds` runs the streaming queries, `handlers` defines the micro-batch logic, and `backfills`
replays a stored table through a handler.
"""
