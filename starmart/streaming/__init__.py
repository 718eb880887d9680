"""Structured Streaming jobs over landed arrival records."""
