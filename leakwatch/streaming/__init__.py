"""Structured Streaming jobs over the webhook log."""
