"""Structured Streaming jobs over arriving ad files."""
