"""Readers for Parquet tables, SQLite capture files and CSV sheets."""
