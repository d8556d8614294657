"""Whole jobs: search, ingestion and upkeep of the stored tables, and reports over index and log."""
