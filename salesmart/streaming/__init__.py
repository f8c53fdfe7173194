"""Structured Streaming jobs over raw order records and order lines."""
