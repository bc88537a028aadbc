"""I/O for Parquet tables, CSV files, merged tables and scratch storage."""
