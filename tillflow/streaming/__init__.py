"""Structured Streaming jobs over landing batches: ingest, line status, daily revenue, landing volume."""
