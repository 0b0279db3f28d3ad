"""Readers and writers: parquet tables, CSV files, JDBC databases, the warehouse."""
