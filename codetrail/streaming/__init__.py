"""Structured Streaming jobs over arriving commits and file contents."""
