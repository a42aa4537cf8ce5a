"""Structured Streaming jobs over folders of delivered files."""
