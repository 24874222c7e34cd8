"""Readers and writers for Parquet tables, CSV extracts, raw records and databases."""
