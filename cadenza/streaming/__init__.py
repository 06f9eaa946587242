"""Structured Streaming jobs over the export and request tables."""
