"""Readers: export lines, Extended JSON documents, Parquet folders, tables."""
