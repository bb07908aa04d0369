"""Invariants over generated readings: deduplication is idempotent and independent of
partitioning, the fact grain is unique, and quantity totals are conserved."""

from __future__ import annotations

import datetime as dt
import tempfile

from frames import maintenance, readings
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.operators import facts, quality

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)

# Generated rows are made up: a few keys, so that versions and redeliveries collide often.
reading_rows = st.lists(
    st.fixed_dictionaries(
        {
            "minute": st.integers(0, 3 * 24 * 60 - 1).map(lambda m: m - m % 180),
            "line_id": st.sampled_from(["Line-A", "Line-B", None]),
            "shift": st.sampled_from(["Shift-1", "Shift-2", "shift-2", None]),
            "produced_qty": st.one_of(st.none(), st.integers(-5, 300)),
            "scrap_qty": st.one_of(st.none(), st.integers(0, 20)),
            "oee": st.one_of(st.none(), st.floats(0, 1, allow_nan=False)),
            "version": st.integers(0, 3),
        }
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    out = []
    for i, r in enumerate(rows):
        out.append(
            {
                "reading_seq": i,
                "timestamp": BASE + dt.timedelta(minutes=r["minute"]),
                "line_id": r["line_id"],
                "shift": r["shift"],
                "produced_qty": r["produced_qty"],
                "scrap_qty": r["scrap_qty"],
                "oee": r["oee"],
                "received_at": BASE + dt.timedelta(days=r["version"]),
            }
        )
    return readings(spark, out)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reading_rows, parts=st.integers(1, 5))
def test_dedup_is_idempotent_and_independent_of_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    once = quality.dedup_latest_readings(df)
    assert _sorted(quality.dedup_latest_readings(once)) == _sorted(once)
    assert _sorted(quality.dedup_latest_readings(df.repartition(parts))) == _sorted(once)
    keys = once.groupBy(*schemas.READING_KEY).count()
    assert keys.filter(F.col("count") > 1).count() == 0
    assert once.count() == df.filter(
        F.col("timestamp").isNotNull() & F.col("line_id").isNotNull()
    ).select(*schemas.READING_KEY).distinct().count()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reading_rows)
def test_fact_grain_is_unique_and_totals_are_conserved(spark, rows):
    df = _frame(spark, rows)
    fact = facts.build_shift_fact(df, maintenance(spark, []))
    grain = fact.groupBy(*schemas.SHIFT_GRAIN).count()
    assert grain.filter(F.col("count") > 1).count() == 0
    produced = [r["produced_qty"] for r in rows if r["produced_qty"] is not None]
    total = fact.agg(F.sum("total_produced")).first()[0]
    assert total == (sum(produced) if produced else None)


# Generated versions of a few made-up keys, split into batches; some batches are replayed.
version_rows = st.lists(
    st.fixed_dictionaries(
        {
            "minute": st.integers(0, 2 * 24 * 60 - 1).map(lambda m: m - m % 240),
            "line_id": st.sampled_from(["Line-A", "Line-B"]),
            "version": st.integers(0, 4),
            "produced_qty": st.integers(0, 50),
        }
    ),
    min_size=1,
    max_size=25,
)
