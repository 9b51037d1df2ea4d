"""Structured Streaming jobs: live status ingest and the live demand forecast."""
