"""Readers for Parquet tables, CSV files, the message topic and the operational database."""
