"""Readers for Parquet tables, delimited files and relational databases."""
