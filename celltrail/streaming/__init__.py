"""Structured Streaming jobs over the signalling feed."""
