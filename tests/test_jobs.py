"""Whole jobs on small made-up inputs: the ETL run, incremental refresh and keyed upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frames import maintenance, readings, roster, ts
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.operators import facts, quality
from shiftlake.plans import etl, incremental, jobs, upsert
from shiftlake.sources import sinks
from shiftlake.sources.versions import CommittedVersions

UTC = dt.timezone.utc


def _readings(spark):
    rows = []
    for day in (2, 3, 4):
        for hour in (8, 16, 23):
            rows.append(
                {
                    "timestamp": ts(f"2026-03-0{day} {hour:02d}:00"),
                    "shift": "Shift-1" if hour < 14 else ("Shift-2" if hour < 22 else "Shift-3"),
                    "produced_qty": 100 + hour,
                    "scrap_qty": day,
                    "oee": 0.8,
                    "performance": 1.3 if hour == 8 else 1.0,
                    "received_at": ts(f"2026-03-0{day} {hour:02d}:01"),
                }
            )
    # A late correction of a reading of the 2nd, and a late first version on the 4th.
    rows.append({**rows[0], "produced_qty": 1, "received_at": ts("2026-03-06 00:00")})
    rows.append({**rows[-2], "timestamp": ts("2026-03-04 09:00"), "received_at": ts("2026-03-07 00:00")})
    rows.append({"timestamp": None, "received_at": ts("2026-03-02 00:00")})
    rows.append(dict(rows[1]))
    for i, r in enumerate(rows):
        r["reading_seq"] = i + 1
    rows[-1]["reading_seq"] = 2  # an exact redelivery of reading 2
    return readings(spark, rows)


def _events(spark):
    return maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-02 10:00"), "downtime_min": 30, "cost_eur": 10.0},
            {"event_id": "E2", "start_time": ts("2026-03-04 10:00"), "downtime_min": 15, "cost_eur": 5.0},
            {"event_id": None, "start_time": ts("2026-03-04 11:00"), "downtime_min": 15, "cost_eur": 5.0},
        ],
    )


def _rows(df):
    return sorted(map(tuple, df.select(*schemas.FACT_COLUMNS).collect()), key=str)


def test_etl_publishes_both_outputs_and_counts_its_stages(spark, scratch):
    raw, events = _readings(spark), _events(spark)
    people = roster(spark, [{"operator_id": "OP-1"}, {"operator_id": "OP-1"}])
    run = etl.run_shift_fact_etl(raw, events, f"{scratch}/out", roster=people)
    expected = facts.build_shift_fact(quality.dedup_latest_readings(raw), events)
    assert _rows(spark.read.parquet(run.parquet_path)) == _rows(expected)
    assert len([f for f in os.listdir(run.csv_path) if f.endswith(".csv")]) == 1
    assert spark.read.parquet(run.roster_path).count() == 1
    assert run.counts == {
        "readings_loaded": 13,
        "readings_null_key": 1,
        "duplicates_removed": 2,
        "high_performance_rows": 3,
        "fact_rows": expected.count(),
        "events_loaded": 2,
    }
    again = etl.run_shift_fact_etl(raw, events, f"{scratch}/out")
    assert _rows(spark.read.parquet(again.parquet_path)) == _rows(expected)


def test_incremental_refresh_equals_a_full_rebuild_and_keeps_untouched_dates(spark, scratch):
    raw, events = _readings(spark), _events(spark)
    path = f"{scratch}/fact"
    cutoff = dt.datetime(2026, 3, 5, tzinfo=UTC)
    incremental.load_fact(raw.filter(F.col("received_at") < F.lit(cutoff)), events, path)
    untouched = set(os.listdir(f"{path}/date=2026-03-03"))
    incremental.refresh_fact(raw, events, path, cutoff)
    full = incremental.clean_fact(raw, events)
    assert _rows(spark.read.parquet(path)) == _rows(full)
    assert set(os.listdir(f"{path}/date=2026-03-03")) == untouched
    incremental.refresh_fact(raw, events, path, cutoff)
    assert _rows(spark.read.parquet(path)) == _rows(full)
    assert set(os.listdir(f"{path}/date=2026-03-03")) == untouched


def test_upsert_by_export_date_keeps_latest_versions_and_is_idempotent(spark, scratch):
    log = maintenance(
        spark,
        [
            {"event_id": "E1", "downtime_min": 15, "updated_at": ts("2026-03-02 10:00")},
            {"event_id": "E1", "downtime_min": 30, "updated_at": ts("2026-03-04 10:00")},
            {"event_id": "E1", "downtime_min": 30, "updated_at": ts("2026-03-04 10:00")},
            {"event_id": "e1", "downtime_min": 45, "updated_at": ts("2026-03-03 10:00")},
            {"event_id": "E2", "downtime_min": 60, "updated_at": ts("2026-03-03 10:00")},
            {"event_id": None, "downtime_min": 75, "updated_at": ts("2026-03-03 10:00")},
        ],
    )
    table = upsert.upsert_by_export_date(spark, log, f"{scratch}/current")
    assert table.latest_version() == 2
    state = sorted((r.event_id, r.downtime_min) for r in table.current().collect())
    assert state == [("E1", 30), ("E2", 60), ("e1", 45)]
    # Reapplying an old batch changes nothing.
    table.merge(log.filter(upsert.day_range("updated_at", dt.date(2026, 3, 2))))
    assert sorted((r.event_id, r.downtime_min) for r in table.current().collect()) == state
    assert table.current().columns == schemas.MAINTENANCE_LOG.fieldNames()


def test_uncommitted_versions_stay_invisible(spark, scratch):
    table = CommittedVersions(spark, f"{scratch}/versions")
    assert table.latest_version() == -1 and table.read() is None
    table.publish(spark.range(3), 0)
    # A writer that stopped after its data write but before its commit record.
    spark.range(10).write.parquet(f"{scratch}/versions/data/1-stopped")
    reader = CommittedVersions(spark, f"{scratch}/versions")
    assert reader.latest_version() == 0
    assert reader.read().count() == 3
    reader.publish(spark.range(5), 1)
    assert CommittedVersions(spark, f"{scratch}/versions").read().count() == 5


def test_job_output_goes_under_the_sessions_checkpoint_folder(spark):
    from shiftlake.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(f"{root}/job-") and first != second


def test_failed_rewrite_of_a_version_leaves_it_readable(spark, scratch):
    table = CommittedVersions(spark, f"{scratch}/versions")
    table.publish(spark.range(3), 0)
    with pytest.raises(Exception, match="stopped midway"):
        table.publish(spark.range(9).withColumn("id", F.expr("id + int(raise_error('stopped midway'))")), 0)
    assert CommittedVersions(spark, f"{scratch}/versions").read().count() == 3
    table.publish(spark.range(4), 0)
    assert CommittedVersions(spark, f"{scratch}/versions").read().count() == 4


@pytest.mark.parametrize("events", [[], [{"event_id": None, "start_time": ts("2026-04-07 10:00")}]])
@pytest.mark.parametrize("times", [[], ["2026-04-07 08:00", "2026-04-07 09:00"]])
def test_etl_counts_stages_without_rows(spark, scratch, events, times):
    run = etl.run_shift_fact_etl(readings(spark, [{"timestamp": ts(t)} for t in times]), maintenance(spark, events), scratch)
    assert (run.counts["events_loaded"], run.counts["readings_loaded"]) == (0, len(times))
    assert run.counts["fact_rows"] == spark.read.parquet(run.parquet_path).count() == min(1, len(times))


def test_jobs_return_empty_tables_for_empty_input(spark, scratch):
    for name, schema in (("line_readings", schemas.LINE_READINGS), ("maintenance_log", schemas.MAINTENANCE_LOG)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.fact_parquet_by_date, jobs.incremental_fact_refresh):
        out = job(spark, scratch)
        assert (out.columns, out.count()) == (schemas.FACT_COLUMNS, 0)
    out = jobs.maintenance_log_upsert(spark, scratch)
    assert (out.columns, out.count()) == (schemas.MAINTENANCE_LOG.fieldNames(), 0)


def test_csv_export_keeps_empty_text_quotes_and_line_breaks(spark, scratch):
    shifts = ["", None, 'the "late" one', "two\nlines", "back\\slash, comma"]
    day = readings(spark, [{"timestamp": ts("2026-04-07 08:00"), "shift": s} for s in shifts])
    fact = facts.build_shift_fact(day, maintenance(spark, []))
    back = sinks.read_single_csv(spark, sinks.write_single_csv(fact, f"{scratch}/csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, fact.collect()), key=repr)


def test_merging_a_batch_writes_only_its_own_rows(spark, scratch):
    def batch(first, last, version):
        return spark.range(first, last).select("id", F.lit(version).alias("version"))

    table = upsert.VersionedTable(spark, f"{scratch}/current", ["id"], ["version"])
    table.merge(batch(0, 500, 1))
    table.merge(batch(498, 502, 2))
    assert table.batches.read().count() == 4
    table.compact()
    table.merge(batch(0, 1, 3))
    reopened = upsert.VersionedTable(spark, f"{scratch}/current", ["id"], ["version"])
    counts = {r.version: r["count"] for r in reopened.current().groupBy("version").count().collect()}
    assert counts == {1: 497, 2: 4, 3: 1}
    # Reads after a compaction leave the older batches alone.
    assert not any("/batches/data/0-" in f or "/batches/data/1-" in f for f in reopened.current().inputFiles())
