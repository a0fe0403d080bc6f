"""Structured Streaming jobs: raw stream to fact, mart, customers and alerts."""
