"""Structured Streaming jobs over the search log as it arrives."""
