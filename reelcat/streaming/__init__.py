"""Structured Streaming load of arriving delta files."""
