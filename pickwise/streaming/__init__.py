"""Structured Streaming jobs over the live match feed."""
