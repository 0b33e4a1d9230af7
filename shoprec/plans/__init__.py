"""Multi-step batch jobs: monthly preprocessing, training and per-day backfill."""
