"""Streaming jobs over made-up source files arriving in several batches, with restarts."""

from __future__ import annotations

import os

import pytest
from frames import readings, ts
from pyspark.sql import functions as F
from shiftlake.operators import quality, status
from shiftlake.sources.versions import FILES_PER_PARTITION, CommittedVersions, VersionedTable


def _batches(spark):
    first = [
        {"reading_seq": 1, "timestamp": ts("2026-03-02 08:00"), "produced_qty": 10, "received_at": ts("2026-03-02 08:01")},
        {"reading_seq": 2, "timestamp": ts("2026-03-02 09:00"), "produced_qty": 20, "received_at": ts("2026-03-02 09:01")},
        {"reading_seq": 3, "timestamp": ts("2026-03-03 09:00"), "produced_qty": None, "shift": None,
         "received_at": ts("2026-03-03 09:01")},
        {"reading_seq": 4, "timestamp": None, "produced_qty": 99, "received_at": ts("2026-03-03 09:01")},
    ]
    second = [
        # A correction of reading 1, an exact redelivery of reading 2 and a new reading.
        {"reading_seq": 5, "timestamp": ts("2026-03-02 08:00"), "produced_qty": 11, "received_at": ts("2026-03-04 00:00")},
        {"reading_seq": 2, "timestamp": ts("2026-03-02 09:00"), "produced_qty": 20, "received_at": ts("2026-03-02 09:01")},
        {"reading_seq": 6, "timestamp": ts("2026-03-04 07:00"), "produced_qty": 5, "received_at": ts("2026-03-04 07:01")},
    ]
    third = [
        # A stale version arriving late: older than what is held, so it must not win.
        {"reading_seq": 0, "timestamp": ts("2026-03-02 08:00"), "produced_qty": 9, "received_at": ts("2026-03-02 08:00")},
        {"reading_seq": 7, "timestamp": ts("2026-03-03 09:00"), "produced_qty": 3, "shift": None,
         "received_at": ts("2026-03-05 00:00")},
    ]
    return [readings(spark, b) for b in (first, second, third)]


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("parts", [("date",), ("date", "hour")])
def test_batches_over_a_thousand_dates_go_to_few_files(spark, scratch, parts):
    table = VersionedTable(spark, f"{scratch}/state", ["id"], ["version"], partition_by=parts)
    rows = spark.range(2400).select("id", F.expr("date_add(date'2023-01-01', int(id % 1200))").alias("date"))
    rows = rows.withColumns({"hour": F.expr("int(id % 2)"), "version": F.lit(1)}).repartition(16)
    table.merge(rows)
    table.merge(rows.withColumn("version", F.lit(2)))
    assert [tuple(r) for r in table.current().groupBy("version").count().collect()] == [(2, 2400)]
    last = table.batches.read()
    files = last.groupBy("date").agg(F.countDistinct("_metadata.file_path").alias("n")).agg(F.max("n")).first()[0]
    assert files <= FILES_PER_PARTITION


def test_a_batch_cut_short_stays_unseen_and_can_run_again(spark, scratch, monkeypatch):
    def rows(values):
        return spark.createDataFrame(values, "id int, date string, version int")

    def table():
        return VersionedTable(spark, f"{scratch}/state", ["id"], ["version"], partition_by=("date",))

    table().merge(rows([(1, "a", 1), (2, "a", 1), (3, "b", 1)]), 0)
    publish = CommittedVersions.publish

    def stop_before_commit(self, df, version):
        df.write.parquet(f"{self.root}/data/attempt={version}-cut-short")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(CommittedVersions, "publish", stop_before_commit)
        table().merge(rows([(1, "a", 2)]), 1)
    assert CommittedVersions.publish is publish
    assert sorted(tuple(r) for r in table().current().select("id", "version").collect()) == [(1, 1), (2, 1), (3, 1)]

    restarted = table()
    restarted.merge(rows([(1, "a", 2)]), 1)
    restarted.merge(rows([(3, "b", 5)]), 2)
    restarted.compact()
    restarted.merge(rows([(2, "a", 0)]), 3)
    assert sorted(tuple(r) for r in table().current().select("id", "version").collect()) == [(1, 2), (2, 1), (3, 5)]
    assert table().current(F.col("date") == "b").count() == 1
