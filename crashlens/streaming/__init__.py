"""Structured Streaming jobs over crash extracts arriving as files."""
