"""Structured Streaming jobs over the live timing and results feeds."""
