"""Builders of small, made-up input frames with the stored tables' schemas.

Columns not given are NULL, but for a few defaults that make a row valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftlake import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"factory_id": "F1", "line_id": "Line-A", "shift": "Shift-1"}
    filled = []
    for i, r in enumerate(rows):
        row = dict(base)
        row.update({"reading_seq": i + 1, "received_at": ts("2026-03-10 00:00")})
        row.update(r)
        filled.append(row)
    return frame(spark, schemas.LINE_READINGS, filled)


def maintenance(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"factory_id": "F1", "line_id": "Line-A", "updated_at": ts("2026-03-10 00:00")}
    return frame(spark, schemas.MAINTENANCE_LOG, [{**base, **r} for r in rows])


def roster(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {"factory_id": "F9", "updated_at": ts("2026-01-01 00:00")}
    return frame(spark, schemas.OPERATOR_ROSTER, [{**base, **r} for r in rows])
