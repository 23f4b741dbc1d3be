"""Structured Streaming jobs. State is stored in the tables they maintain, so late data is never dropped."""
