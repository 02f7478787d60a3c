"""Structured Streaming jobs over the application feed and incoming payments."""
