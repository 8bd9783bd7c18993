"""Structured Streaming jobs that incrementally update stored tables, including with arbitrarily late data."""
