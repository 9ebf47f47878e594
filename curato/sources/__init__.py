"""Readers: delimited text, JSON, Parquet, ORC, catalog tables and JDBC."""
