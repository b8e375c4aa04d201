"""Structured Streaming jobs over upload files as they arrive."""
