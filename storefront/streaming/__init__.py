"""Structured Streaming jobs that incrementally update tables from incoming Parquet files.

No job sets a watermark, so late data is never dropped. Each ``run_`` function backfills its job
by replaying the stored tables as a stream.
"""
