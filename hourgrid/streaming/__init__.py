"""Structured Streaming jobs that keep hourly demand current as trips arrive."""
