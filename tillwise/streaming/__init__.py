"""Structured Streaming jobs over landed lines, the status log and the order
headers."""
