"""Structured Streaming jobs over folders of arriving Parquet files."""
