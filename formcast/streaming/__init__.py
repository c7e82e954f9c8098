"""Structured Streaming jobs that update the store as responses arrive."""
