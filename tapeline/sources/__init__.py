"""Readers and writers for feeds, raw logs, clean exports and Parquet tables."""
