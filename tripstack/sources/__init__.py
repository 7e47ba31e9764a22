"""Readers and writers: raw text tables, CSV files, Parquet reports and event streams."""
