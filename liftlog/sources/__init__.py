"""Readers and writers: parquet tables, landed pages and the stored table."""
