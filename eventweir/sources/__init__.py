"""Readers and writers: input tables, the landing folder, Parquet stores and keyed tables."""
