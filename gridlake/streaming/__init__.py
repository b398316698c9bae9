"""Structured Streaming versions of the batch loads, for data that needs lower latency."""
