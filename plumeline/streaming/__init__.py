"""Structured Streaming jobs that keep the stores current as landed payloads arrive."""
