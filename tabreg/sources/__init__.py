"""Readers: Parquet tables, CSV files, CSV export lines, file listings and run requests."""
