"""Readers for downloaded source data, and table storage in Parquet or a SQL database."""
