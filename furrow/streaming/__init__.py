"""Structured Streaming jobs over API fetches as they arrive."""
