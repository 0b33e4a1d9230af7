"""Structured Streaming jobs: landing, running counts, live ratings and per-day retraining."""
