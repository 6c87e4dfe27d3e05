"""Readers and writers: Parquet tables, CSV, JSON Lines, JSON array files, JDBC."""
