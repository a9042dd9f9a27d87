"""Structured Streaming jobs over arriving flight fetches."""
