"""Structured Streaming jobs that process discharge files and requests as they arrive."""
