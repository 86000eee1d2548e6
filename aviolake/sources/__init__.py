"""Readers and writers at the edges: input tables, poll-file JSON, bronze, CSV interchange."""
