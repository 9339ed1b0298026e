"""Structured Streaming jobs: bronze read as a stream of arriving responses."""
