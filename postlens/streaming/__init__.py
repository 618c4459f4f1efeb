"""Structured Streaming jobs over live statuses and index documents."""
