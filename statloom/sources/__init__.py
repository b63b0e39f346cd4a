"""Readers and writers: Parquet tables, CSV and JSON exports, Stata files and job outputs."""
