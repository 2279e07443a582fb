"""Structured Streaming jobs: running reports, windows, deduplication, warehouse loading."""
