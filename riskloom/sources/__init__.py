"""Readers and writers for Parquet tables, payment files, report exports and external databases."""
