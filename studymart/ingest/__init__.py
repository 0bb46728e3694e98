"""Ingest fetched JSON pages into compacted Parquet with one row per study, and audit the fetched data."""
