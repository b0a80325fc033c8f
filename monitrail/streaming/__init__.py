"""Continuous extraction with Structured Streaming."""
