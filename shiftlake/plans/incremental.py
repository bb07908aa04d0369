"""Incremental refresh of the date-partitioned fact table for late-arriving readings.

The fact is stored with one folder per date. A refresh finds the dates that hold a reading
received at or after a cutoff, rebuilds those dates from all of their readings (so the
latest-version rule sees every version of a reading) and overwrites only those date
partitions. Untouched dates keep their files; rerunning a refresh rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions import metrics as m
from shiftlake.operators.facts import build_shift_fact
from shiftlake.operators.quality import dedup_latest_readings, require_reading_key
from shiftlake.sources import sinks


def _lit_ts(ts: dt.datetime) -> F.Column:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def clean_fact(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """The published fact's rules: complete keys, latest version per reading, then roll-up."""
    return build_shift_fact(dedup_latest_readings(readings), maintenance)


def load_fact(readings: DataFrame, maintenance: DataFrame, fact_path: str) -> str:
    """Full load: rebuild every date and replace the whole table."""
    return sinks.write_partitioned(clean_fact(readings, maintenance), fact_path, ["date"])


def touched_dates(readings: DataFrame, since: dt.datetime) -> DataFrame:
    """Distinct UTC dates of readings (complete key) received at or after ``since``."""
    return (
        require_reading_key(readings)
        .filter(F.col("received_at") >= _lit_ts(since))
        .select(m.calendar_date("timestamp").alias("date"))
        .distinct()
    )


def refresh_fact(
    readings: DataFrame, maintenance: DataFrame, fact_path: str, since: dt.datetime
) -> str:
    """Rebuild and overwrite only the dates touched by readings received since ``since``.

    The touched dates have at most one value per calendar day in the data's span, a bound
    that does not grow with the number of readings, so they are collected. The readings of
    those dates are then selected by a ``timestamp`` range, which the Parquet scan pushes
    down (whole row groups or date partitions outside it are skipped), plus an exact
    membership test on the date. Nothing is rewritten when no reading arrived late.
    """
    dates = sorted(r[0] for r in touched_dates(readings, since).collect())
    if not dates:
        return fact_path
    start = dt.datetime(dates[0].year, dates[0].month, dates[0].day, tzinfo=dt.timezone.utc)
    last = dates[-1]
    end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    affected = readings.filter(
        (F.col("timestamp") >= _lit_ts(start))
        & (F.col("timestamp") < _lit_ts(end))
        & m.calendar_date("timestamp").isin(dates)
    )
    events = maintenance.filter((F.col("start_time") >= _lit_ts(start)) & (F.col("start_time") < _lit_ts(end)))
    fact = clean_fact(affected, events)
    return sinks.write_partitioned(fact, fact_path, ["date"], dynamic=True)


def incremental_fact_refresh(
    readings: DataFrame, maintenance: DataFrame, fact_path: str, cutoff: dt.datetime
) -> str:
    """Load with readings received before ``cutoff``, then refresh with all readings."""
    early = readings.filter(F.col("received_at") < _lit_ts(cutoff))
    load_fact(early, maintenance, fact_path)
    return refresh_fact(readings, maintenance, fact_path, cutoff)
