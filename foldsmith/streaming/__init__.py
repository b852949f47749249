"""Structured Streaming jobs that score and monitor rows as they arrive."""
