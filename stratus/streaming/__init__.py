"""Structured Streaming jobs: ingest, publish, snapshots and topic views."""
