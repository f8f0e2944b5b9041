"""Readers and writers: parquet tables, trip CSV text and GeoJSON documents."""
