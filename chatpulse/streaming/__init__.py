"""Structured Streaming jobs: each takes a stream and returns the running query."""
