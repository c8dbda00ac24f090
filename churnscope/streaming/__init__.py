"""Structured Streaming jobs over arriving activity documents."""
