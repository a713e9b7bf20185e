"""Readers and writers for Parquet tables, text file batches, CSV results and small files."""
