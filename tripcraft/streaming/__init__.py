"""Structured Streaming jobs over trip files as they land."""
