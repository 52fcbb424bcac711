"""Structured Streaming jobs: continuous ingest of order files and running daily counts."""
