"""Structured Streaming jobs over the movie feed."""
