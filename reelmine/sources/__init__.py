"""Readers for delimited text files and Parquet tables."""
