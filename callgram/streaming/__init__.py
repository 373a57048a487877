"""Structured Streaming jobs that update tables incrementally."""
