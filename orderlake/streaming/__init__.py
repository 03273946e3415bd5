"""Structured Streaming jobs over arriving batch files and records."""
