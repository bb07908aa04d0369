"""Structured Streaming jobs: silver upsert, shift totals, maintenance roll-up, file ingest."""
