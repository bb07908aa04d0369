"""DataFrame operators: validation, deduplication, flags, roll-ups, statistics and reports."""
