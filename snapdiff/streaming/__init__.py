"""Structured Streaming jobs that update stored results incrementally without dropping late data."""
