"""Readers and writers for Parquet tables, stored HTML pages, workbooks and SQL databases."""
