"""Readers and writers for source CSV files, Parquet tables and relational databases."""
