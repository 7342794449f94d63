"""Structured Streaming jobs that read logs from landing folders of Parquet files."""
