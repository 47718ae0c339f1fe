"""Structured Streaming jobs over order lines arriving as Parquet files."""
