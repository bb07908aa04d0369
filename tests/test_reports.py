"""Reports on small made-up frames with results worked out by hand."""

from __future__ import annotations

import pytest
from frames import maintenance, readings, roster, ts

from shiftlake.operators import quality, reports


def test_mean_time_between_unplanned_breakdowns_uses_latest_exports(spark):
    log = maintenance(
        spark,
        [
            {"event_id": "E1", "reason": "Unplanned Breakdown", "start_time": ts("2026-03-02 00:00")},
            {"event_id": "E2", "reason": "unplanned stop", "start_time": ts("2026-03-02 10:00")},
            # E3's first export said 05:00; its later export moved it to 30 hours after E1.
            {"event_id": "E3", "reason": "UNPLANNED BREAKDOWN", "start_time": ts("2026-03-02 05:00"),
             "updated_at": ts("2026-03-03 00:00")},
            {"event_id": "E3", "reason": "UNPLANNED BREAKDOWN", "start_time": ts("2026-03-03 06:00"),
             "updated_at": ts("2026-03-04 00:00")},
            {"event_id": "E4", "reason": "Planned Maintenance", "start_time": ts("2026-03-05 00:00")},
            {"event_id": "E5", "reason": "Unplanned Breakdown", "start_time": None},
            {"event_id": "E6", "reason": "Unplanned Breakdown", "line_id": "Line-B", "start_time": ts("2026-03-02 00:00")},
        ],
    )
    rows = {r.line_id: r for r in reports.unplanned_breakdown_mtbf(log).collect()}
    assert rows["Line-A"].unplanned_breakdowns == 3
    assert rows["Line-A"].mean_hours_between == pytest.approx(15.0)
    assert (rows["Line-B"].unplanned_breakdowns, rows["Line-B"].mean_hours_between) == (1, None)


def test_downtime_reconciliation_keeps_days_seen_by_either_side(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "machine_state": "Down"},
            {"timestamp": ts("2026-03-02 09:00"), "machine_state": "Running"},
            {"timestamp": ts("2026-03-02 09:00"), "machine_state": "Down", "reading_seq": 99,
             "received_at": ts("2026-03-11 00:00")},
        ],
    )
    log = maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-03 10:00"), "downtime_min": 45},
            {"event_id": None, "start_time": ts("2026-03-02 10:00"), "downtime_min": 15},
        ],
    )
    rows = {str(r.date): r for r in reports.downtime_reconciliation(df, log).collect()}
    assert (rows["2026-03-02"].readings, rows["2026-03-02"].down_readings) == (2, 2)
    assert rows["2026-03-02"].maintenance_events == 0
    assert (rows["2026-03-03"].readings, rows["2026-03-03"].maintenance_downtime_min) == (0, 45)


def test_operator_performance_and_state_profile(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "operator_id": "OP-1", "produced_qty": 100, "scrap_qty": 5,
             "oee": 0.8, "machine_state": "Running"},
            {"timestamp": ts("2026-03-02 09:00"), "operator_id": "OP-1", "produced_qty": 100, "scrap_qty": 15,
             "oee": None, "machine_state": "Idle"},
            {"timestamp": ts("2026-03-02 10:00"), "operator_id": "OP-9", "produced_qty": 0, "scrap_qty": 1,
             "machine_state": "Running"},
            {"timestamp": ts("2026-03-02 11:00"), "operator_id": None, "machine_state": None},
        ],
    )
    people = roster(
        spark,
        [
            {"operator_id": "OP-1", "team": "North", "updated_at": ts("2026-01-01 00:00")},
            {"operator_id": "OP-1", "team": "South", "updated_at": ts("2026-02-01 00:00")},
        ],
    )
    perf = {r.operator_id: r for r in reports.operator_performance(df, people).collect()}
    assert (perf["OP-1"].team, perf["OP-1"].readings, perf["OP-1"].scrap_rate, perf["OP-1"].avg_oee) == (
        "South", 2, 0.1, 0.8,
    )
    assert (perf["OP-9"].team, perf["OP-9"].scrap_rate) == (None, 0.0)
    shares = {r.machine_state: r.share_of_day for r in reports.machine_state_profile(df).collect()}
    assert shares == {"Running": 0.5, "Idle": 0.25, None: 0.25}


def test_reading_quality_report_counts_each_fault_per_line_day(spark):
    morning = {"timestamp": ts("2026-05-11 06:20"), "availability": 0.5, "performance": 0.5, "quality": 1.0, "oee": 0.25}
    rows = [
        morning,
        {**morning, "scrap_qty": -4},  # A second row of the same key.
        {"timestamp": ts("2026-05-11 07:40"), "availability": 1.0, "performance": 1.6, "quality": 1.0, "oee": 0.9},
        {"timestamp": ts("2026-05-12 00:00"), "availability": 0.7, "performance": 0.7, "quality": 0.7, "oee": None},
        {**morning, "timestamp": None},
    ]
    found = reports.reading_quality_report(readings(spark, rows)).orderBy("date").collect()
    counts = ["rows", "duplicate_rows", "high_performance_rows", "oee_mismatch_rows", "negative_qty_rows", "null_oee_rows"]
    assert [(str(r.date), *[r[c] for c in counts]) for r in found] == [
        ("2026-05-11", 3, 1, 1, 1, 1, 0),
        ("2026-05-12", 1, 0, 0, 0, 0, 1),
    ]


def test_maintenance_quality_report_counts_each_fault_per_line(spark):
    rows = [
        {"event_id": "M-7", "start_time": ts("2026-05-11 10:00"), "end_time": ts("2026-05-11 09:00"), "downtime_min": -6},
        {"event_id": "M-7", "downtime_min": 12, "cost_eur": 80.5},
        {"event_id": None, "downtime_min": None, "cost_eur": -1.5},
        {"event_id": None, "downtime_min": 0, "cost_eur": 0.0},
        {"event_id": "M-8", "line_id": "Line-B", "downtime_min": 9, "cost_eur": 3.0},
    ]
    found = reports.maintenance_quality_report(maintenance(spark, rows)).orderBy("line_id").collect()
    counts = [
        "rows", "null_event_id_rows", "repeated_id_rows", "invalid_interval_rows",
        "negative_downtime_rows", "null_downtime_rows", "negative_cost_rows", "null_cost_rows",
    ]
    assert [tuple(r[c] for c in counts) for r in found] == [(4, 2, 1, 1, 1, 1, 1, 1), (1, 0, 0, 0, 0, 0, 0, 0)]


def test_readings_without_roster_lists_unknown_operators_once(spark):
    seen = readings(spark, [{"operator_id": o} for o in ("OP-3", "OP-4", "OP-4", None, "op-3")])
    listed = roster(spark, [{"operator_id": "OP-3"}, {"operator_id": "OP-3"}, {"operator_id": None}])
    found = reports.readings_without_roster(seen, listed).collect()
    assert sorted((r.operator_id, r.readings) for r in found) == [("OP-4", 2), ("op-3", 1)]


def test_require_operator_id_keeps_every_row_with_an_id(spark):
    kept = quality.require_operator_id(roster(spark, [{"operator_id": o} for o in ("", None, "OP-5", "OP-5")]))
    assert sorted(r.operator_id for r in kept.collect()) == ["", "OP-5", "OP-5"]
