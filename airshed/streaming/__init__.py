"""Structured Streaming jobs over live answers as they land."""
