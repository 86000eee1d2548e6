"""Preparing training text at scale: filtering, deduplication, redaction, extraction, formatting and packing."""
