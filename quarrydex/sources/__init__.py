"""Readers for the raw inputs (index lines, article lines, shard map, search log) and writers."""
