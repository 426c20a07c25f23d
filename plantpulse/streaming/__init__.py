"""Continuous jobs on the message stream (Structured Streaming)."""
