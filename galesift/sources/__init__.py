"""Readers and writers for Parquet tables, park folders, the forecast archive and stored job results."""
