"""Structured Streaming jobs over the follow graph and raw edge lines."""
