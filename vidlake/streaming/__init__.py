"""Structured Streaming jobs that read the landing table as a stream."""
