"""Readers for Parquet tables, CSV exports, workbooks and SQL databases."""
