"""Readers and writers: Parquet tables, multi-line CSV, the catalog and shared storage."""
