"""Structured Streaming jobs over replicas read as streams."""
