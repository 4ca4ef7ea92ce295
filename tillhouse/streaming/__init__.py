"""Fault-tolerant Structured Streaming jobs that accept arbitrarily late data."""
