"""Readers and writers at the edges: landed files, parquet tables, JDBC, synthetic data."""
