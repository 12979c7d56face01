"""Structured Streaming jobs that incrementally update tables as readings, weather and park folders arrive."""
