"""Structured Streaming jobs over arriving feed deliveries."""
