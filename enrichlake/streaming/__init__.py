"""Structured Streaming jobs over landed feed pages."""
