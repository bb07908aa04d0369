"""Shift analytics on Spark.

Loads production telemetry, maintenance logs and operator rosters with declared schemas;
validates, deduplicates and flags them; computes equipment effectiveness, scrap and downtime
metrics; and publishes a date x factory x line x shift fact table with a maintenance summary.

Subpackages:

- ``functions``: column expressions (OEE, flags, calendar parts, KPIs).
- ``operators``: lazy ``DataFrame -> DataFrame`` transforms and aggregates.
- ``sources``: table and CSV readers, quarantine, and writers.
- ``plans``: whole jobs (the fact ETL, incremental refresh, upsert, reporting).
- ``streaming``: Structured Streaming versions of the cleaning and roll-ups.
"""

__version__ = "0.1.0"
