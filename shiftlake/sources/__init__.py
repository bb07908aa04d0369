"""Readers of stored tables and landing CSV files, the line quarantine, and table writers."""
