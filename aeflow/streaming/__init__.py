"""Structured Streaming versions of the landing and warehouse jobs."""
