"""Structured Streaming jobs: capture, landing and the running summary."""
