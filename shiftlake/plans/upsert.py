"""The current maintenance table, merged export by export.

Each export day becomes one committed batch of a :class:`shiftlake.sources.versions.VersionedTable`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.sources.versions import VersionedTable


def upsert_by_export_date(
    spark: SparkSession, maintenance: DataFrame, root: str
) -> VersionedTable:
    """Merge a maintenance export into a current-state table keyed by event_id, one batch
    per UTC date of ``updated_at``, in date order. Returns the table."""
    table = VersionedTable(spark, root, schemas.EVENT_KEY, schemas.EVENT_VERSION, schemas.MAINTENANCE_LOG)
    batch_dates = [
        r[0]
        for r in maintenance.select(m.calendar_date("updated_at").alias("d"))
        .distinct()
        .orderBy("d")
        .collect()
    ]
    for day in batch_dates:
        table.merge(maintenance.filter(day_range("updated_at", day)))
    return table


def day_range(ts: str, day: dt.date) -> F.Column:
    """``ts`` within the UTC calendar day ``day``, as a range the Parquet scan can push down."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(start).cast("timestamp")) & (F.col(ts) < F.lit(end).cast("timestamp"))
