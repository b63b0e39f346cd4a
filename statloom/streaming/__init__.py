"""Incremental updates of stored results with Structured Streaming.

Each stream reads Parquet files as they land in a folder and stores its checkpoint alongside its table. Restarting with
the same folders resumes from that checkpoint. No watermark is set, so late data is never dropped.
"""
