"""Readers for Parquet folders, relational databases, raw CSV files and workbooks."""
