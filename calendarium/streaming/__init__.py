"""Structured Streaming jobs over calendar lines arriving in reading order."""
