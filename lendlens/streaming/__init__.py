"""Structured Streaming jobs that clean, score and monitor files as they arrive."""
