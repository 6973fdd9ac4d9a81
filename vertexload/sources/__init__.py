"""Readers and writers: Parquet, object storage, delimited text, delivery."""
