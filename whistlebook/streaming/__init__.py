"""Structured Streaming jobs that update tables incrementally as fetched pages arrive."""
