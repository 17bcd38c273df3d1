"""Structured Streaming jobs: the live transaction feed, running aggregates, file loading."""
