"""CSV scans, the line quarantine and the table writers, on small made-up files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb
import pytest
from frames import maintenance, readings, ts
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.operators import facts
from shiftlake.sources import quarantine, sinks

MAINT_HEADER = ",".join(schemas.MAINTENANCE_CSV.fieldNames())
ROSTER_HEADER = ",".join(schemas.OPERATORS_CSV.fieldNames())

# Made-up maintenance export lines: a clean line, quoted commas, an empty field, NaN cost,
# an 'oops' downtime, a decimal comma, a slash date, a short line and a missing id.
GOOD = 'MEV-1,F1,Line-A,Preventive,Planned Maintenance,2026-03-02 10:00:00,2026-03-02 10:15:00,15,T1,"P-1,P-2",10.5,Resolved,2026-03-09'
LINES = [
    GOOD,
    "MEV-2,F1,Line-A,Corrective,Unplanned Breakdown,2026-03-02 11:00:00,,30,T1,,NaN,Resolved,",
    "MEV-3,F1,Line-B,Corrective,Unplanned Breakdown,2026-03-02 12:00:00,2026-03-02 12:30:00,oops,T2,,5.0,Resolved,",
    'MEV-4,F1,Line-B,Inspection,Planned Maintenance,2026-03-02 13:00:00,2026-03-02 13:15:00,15,T2,,"1.234,50",Resolved,',
    "MEV-5,F1,Line-B,Inspection,Planned Maintenance,2026/03/02 14:00,2026-03-02 14:15:00,15,T2,,3.0,Resolved,",
    "MEV-6,F1,Line-B",
    ",F1,Line-B,Inspection,Planned Maintenance,2026-03-02 15:00:00,2026-03-02 15:15:00,15,T2,,3.0,Resolved,",
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_quarantine_accounts_for_every_data_line(spark):
    rows = [("maintenance", "m1.csv", 1, MAINT_HEADER)]
    rows += [("maintenance", "m1.csv", i + 2, line) for i, line in enumerate(LINES)]
    swapped = MAINT_HEADER.replace("start_time,end_time", "end_time,start_time")
    rows += [("maintenance", "m2.csv", 1, swapped), ("maintenance", "m2.csv", 2, GOOD)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")
    classified = quarantine.classify_feed_lines(lines, "maintenance").collect()
    reasons = {(r.file_name, r.line_no): r.reject_reason for r in classified}
    assert len(classified) == len(LINES) + 1
    assert reasons[("m1.csv", 2)] is None and reasons[("m1.csv", 3)] is None
    assert reasons[("m1.csv", 4)] == quarantine.REASON_TYPE
    assert reasons[("m1.csv", 5)] == quarantine.REASON_TYPE
    assert reasons[("m1.csv", 6)] == quarantine.REASON_TYPE
    assert reasons[("m1.csv", 7)] == quarantine.REASON_FIELDS
    assert reasons[("m1.csv", 8)] == quarantine.REASON_KEY
    assert reasons[("m2.csv", 2)] == quarantine.REASON_HEADER
    valid = [r for r in classified if r.reject_reason is None]
    assert all(r.event_id is not None for r in valid)


def test_quarantine_writes_typed_valid_tables_and_rejects(spark, scratch):
    rows = [("maintenance", "m1.csv", 1, MAINT_HEADER)]
    rows += [("maintenance", "m1.csv", i + 2, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")
    paths = quarantine.write_quarantine(lines, f"{scratch}/q")
    valid = quarantine.read_valid(spark, paths["maintenance"], "maintenance")
    rejects = quarantine.read_rejects(spark, paths)
    assert valid.count() + rejects.count() == len(LINES)
    assert dict(valid.dtypes)["downtime_min"] == "int"
    assert rejects.columns == quarantine.REJECT_COLUMNS
    assert rejects.filter(F.col("reason").isNull()).count() == 0


def _fact(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts(f"2026-03-0{d} 08:00"), "line_id": line, "shift": shift, "produced_qty": 10 * d}
            for d in (2, 3, 4)
            for line in ("Line-A", "Line-B")
            for shift in ("Shift-1", "Shift-2 ")
        ],
    )
    return facts.build_shift_fact(df, maintenance(spark, []))


def test_single_csv_export_round_trips(spark, scratch):
    fact = _fact(spark)
    path = sinks.write_single_csv(fact, f"{scratch}/csv")
    sinks.write_single_csv(fact, path)
    data_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data_files) == 1
    with open(os.path.join(path, data_files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(schemas.FACT_COLUMNS)
    back = sinks.read_single_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fact.collect()))


def test_parquet_export_replaces_previous_output(spark, scratch):
    fact = _fact(spark)
    path = f"{scratch}/pq"
    sinks.write_parquet(fact.limit(2), path)
    sinks.write_parquet(fact, path)
    back = spark.read.parquet(path)
    assert back.count() == fact.count()
    assert dict(back.dtypes)["total_produced"] == "bigint"


def test_date_partitions_prune_and_dynamic_overwrite_keeps_other_dates(spark, scratch):
    fact = _fact(spark)
    path = sinks.write_partitioned(fact, f"{scratch}/by_date", ["date"])
    folders = sorted(f for f in os.listdir(path) if f.startswith("date="))
    assert folders == ["date=2026-03-02", "date=2026-03-03", "date=2026-03-04"]
    one_day = spark.read.parquet(path).filter(F.col("date") == F.lit(dt.date(2026, 3, 3)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(date" in scan and "= 2026-03-03" in scan
    assert {str(r.date) for r in one_day.collect()} == {"2026-03-03"}
    before = set(os.listdir(f"{path}/date=2026-03-02"))
    sinks.write_partitioned(fact.filter(F.col("date") == F.lit(dt.date(2026, 3, 4))), path, ["date"], dynamic=True)
    assert set(os.listdir(f"{path}/date=2026-03-02")) == before
    assert spark.read.parquet(path).count() == fact.count()


# An independent statement of the rejection rules in plain Python (csv module and explicit
# patterns), used as a brute-force check of the Spark quarantine on the landing table.
_INT = re.compile(r"[+-]?\d+")
_DOUBLE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN")
_TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def _parses(value: str, kind: str) -> bool:
    if value == "":
        return True
    try:
        if kind == "int":
            return bool(_INT.fullmatch(value)) and -(2**31) <= int(value) < 2**31
        if kind == "double":
            return bool(_DOUBLE.fullmatch(value))
        if kind == "timestamp":
            return bool(_TS.fullmatch(value)) and bool(dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S"))
        if kind == "date":
            return bool(_DATE.fullmatch(value)) and bool(dt.datetime.strptime(value, "%Y-%m-%d"))
    except ValueError:
        return False
    if kind == "boolean":
        return value.lower() in ("true", "false")
    return True


def test_quarantine_matches_a_plain_python_statement_of_the_rules(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    rows = duckdb.sql(
        f"SELECT feed, file_name, line_no, line FROM '{tables_dir}/landing_files.parquet'"
    ).fetchall()
    headers = {f: line for (_, f, n, line) in rows if n == 1}
    expected = set()
    for feed, file_name, line_no, line in rows:
        if line_no == 1:
            continue
        schema, key = schemas.FEEDS[feed]
        names = schema.fieldNames()
        kinds = [field.dataType.simpleString() for field in schema.fields]
        header = next(csv.reader([headers.get(file_name, "")]))
        fields = next(csv.reader([line]))
        bad = (
            header != names
            or len(fields) != len(names)
            or not all(_parses(v, k) for v, k in zip(fields, kinds))
            or any(fields[names.index(k)] == "" for k in key)
        )
        if bad:
            expected.add((file_name, line_no))
    lines = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
    got = set()
    for feed in schemas.FEEDS:
        classified = quarantine.classify_feed_lines(lines, feed)
        got |= {
            (r.file_name, r.line_no)
            for r in classified.filter(F.col(quarantine.REJECT_REASON).isNotNull()).collect()
        }
    assert got == expected
