"""Readers and writers: input tables, CSV folders, ZIP archives and keyed Parquet tables."""
