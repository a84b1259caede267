"""Readers and writers: input tables, versioned Parquet tables and SQL databases."""
