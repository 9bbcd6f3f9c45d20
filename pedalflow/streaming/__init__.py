"""Structured Streaming jobs over the hourly export feed."""
