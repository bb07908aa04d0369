"""Whole jobs: the fact ETL, incremental refresh, keyed upserts and the runnable job catalog."""
