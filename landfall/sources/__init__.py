"""Readers for source files, and the Parquet tables maintained by jobs."""
