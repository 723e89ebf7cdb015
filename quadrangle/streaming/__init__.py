"""Structured Streaming jobs: ingest rules on arriving files and running daily counts."""
