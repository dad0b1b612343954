"""Structured Streaming jobs over arriving delay lines."""
