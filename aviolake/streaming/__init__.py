"""Structured Streaming loads that run the batch operators per micro-batch."""
