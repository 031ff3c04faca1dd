"""Structured Streaming jobs over the live order-line feed and the keyed tables they maintain."""
