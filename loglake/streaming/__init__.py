"""Structured Streaming jobs: continuous ingest, event-time marts and alerts."""
