"""Structured Streaming jobs over landing feeds."""
