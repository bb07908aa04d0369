"""Hand-worked cases of the reports and forecasts, over made-up readings and events."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from frames import maintenance, readings, ts
from pyspark.sql import functions as F

from shiftlake.forecasting import breakdown_risk, daily_output
from shiftlake.operators import breakdowns, performance, stoppages, upkeep
from shiftlake.plans import landing
from shiftlake.sources import quarantine

DAY = dt.date(2026, 3, 2)


def _event(event_id, start, reason="Unplanned Breakdown", **more):
    return {"event_id": event_id, "start_time": ts(start), "reason": reason, **more}


def _times(df):
    # Timestamps as text in UTC, whatever zone Python runs in.
    return df.select(*[F.date_format(c, "MM-dd HH:mm:ss").alias(c) if t == "timestamp" else c for c, t in df.dtypes])


def test_sensor_history_takes_the_window_to_the_second(spark, scratch):
    seen = [
        ("2026-03-02 10:30:29", 1000.0),  # one second too early
        ("2026-03-02 10:30:30", 1.0),
        ("2026-03-02 10:59:59", 2.0),
        ("2026-03-02 17:00:00", 4.0),
        ("2026-03-03 10:30:29", 9.0),
        ("2026-03-03 10:30:30", 2000.0),  # the breakdown itself
    ]
    rows = readings(spark, [{"timestamp": ts(t), "vibration_mm_s": v, "temperature_c": None} for t, v in seen])
    log = maintenance(
        spark,
        [
            _event("cut", "2026-03-03 10:30:30"),
            _event("same start", "2026-03-03 10:30:30", "unplanned stop"),
            _event("whole minute", "2026-03-03 10:30"),
            _event("silent line", "2026-03-03 10:30", line_id="Line-Z"),
            _event("planned", "2026-03-03 10:30", "Planned Maintenance"),
        ],
    )
    found = {r.event_id: r for r in breakdowns.breakdown_sensor_history(rows, log, scratch).collect()}
    assert set(found) == {"cut", "same start", "whole minute", "silent line"}
    for name in ("cut", "same start"):
        assert (found[name].readings_before, found[name].avg_vibration_mm_s, found[name].max_vibration_mm_s) == (4, 4.0, 9.0)
    whole = found["whole minute"]
    assert (whole.readings_before, whole.max_vibration_mm_s, whole.avg_temperature_c) == (4, 1000.0, None)
    assert whole.usual_vibration_mm_s == pytest.approx(3016 / 6)
    assert (found["silent line"].readings_before, found["silent line"].usual_vibration_mm_s) == (0, None)


def test_gaps_span_days_and_count_breakdowns_that_start_together(spark):
    starts = ["03-02 10:00", "03-02 10:00", "03-02 12:00", "03-05 12:00"]
    log = maintenance(spark, [_event(str(i), f"2026-{t}") for i, t in enumerate(starts)] + [_event("x", "2026-03-02 10:00", line_id="B")])
    found = {r.line_id: tuple(r)[2:] for r in breakdowns.breakdown_gap_distribution(log).collect()}
    # Gaps of 0, 2 and 72 hours.
    assert found == {"Line-A": (4, 2.0, pytest.approx(2 + 0.8 * 70)), "B": (1, None, None)}


@pytest.mark.parametrize("slice_hours", [1, 24, 1000])
def test_stoppages_go_on_over_slices_and_end_with_the_next_running_reading(spark, slice_hours):
    seen = [
        ("2026-03-02 08:00", "Running", None),
        ("2026-03-02 08:10", "Idle", None),
        ("2026-03-02 08:20", "Running", "not read while running"),
        ("2026-03-02 08:50", "Setup", None),
        ("2026-03-02 09:10", "Down", "No material"),
        ("2026-03-02 09:20", None, None),  # unknown state: neither ends nor joins a stoppage
        ("2026-03-04 01:00", "Down", "Jam"),
        ("2026-03-04 03:30", "Running", None),
        ("2026-03-04 04:00", "Down", None),
    ]
    rows = readings(spark, [{"timestamp": ts(t), "machine_state": s, "downtime_reason": r} for t, s, r in seen])
    found = sorted(tuple(r)[2:] for r in _times(stoppages.line_stoppage_log(rows, slice_hours)).collect())
    assert found == [
        ("03-02 08:10:00", "03-02 08:20:00", 10.0, 1, 0, None),
        ("03-02 08:50:00", "03-04 03:30:00", 2560.0, 3, 2, "No material"),
        ("03-04 04:00:00", None, None, 1, 1, None),
    ]


def test_oee_trend_goes_by_dates_not_rows(spark):
    seen = {"2026-03-02 08:00": 0.9, "2026-03-05 08:00": 0.5, "2026-03-10 08:00": 0.25, "2026-03-20 08:00": None}
    rows = readings(spark, [{"timestamp": ts(t), "oee": v} for t, v in seen.items()])
    found = [(r.date.day, r.avg_oee, r.baseline_oee, r.oee_index) for r in performance.shift_oee_trend(rows).orderBy("date").collect()]
    assert found == [(2, 0.9, None, None), (5, 0.5, 0.9, pytest.approx(5 / 9)), (10, 0.25, 0.5, 0.5), (20, 0.0, None, None)]


def test_oee_losses_add_up_to_one(spark):
    factors = [(0.5, 1.2, 0.9), (1.0, math.nan, 1.0), (None, 1.0, 1.0), (0.8, 0.5, 1.0)]
    rows = [{"timestamp": ts(f"2026-03-02 0{i}:00"), "availability": a, "performance": p, "quality": q} for i, (a, p, q) in enumerate(factors)]
    (found,) = performance.oee_loss_breakdown(readings(spark, rows)).collect()
    assert tuple(found)[2:] == (4, *[pytest.approx(x) for x in (0.94 / 4, 0.7 / 4, 0.3 / 4, 0.06 / 4, 0.5)])
    assert sum(tuple(found)[3:]) == pytest.approx(1)


def test_pareto_ranks_ties_by_name_and_missing_names_last(spark):
    counted = [("P", "b", 2), ("P", "a", 2), ("P", None, 2), ("P", "c", 3), ("P", "c", 1), ("P", "d", 0), (None, "a", 5)]
    rows = [{"timestamp": ts(f"2026-03-02 0{i}:00"), "product_id": p, "defect_type": t, "defects_count": n} for i, (p, t, n) in enumerate(counted)]
    found = performance.defect_pareto(readings(spark, rows)).filter("product_id = 'P'").orderBy("defect_rank").collect()
    assert [tuple(r)[1:] for r in found] == [("c", 4, 1, 0.4, 0.4), ("a", 2, 2, 0.2, 0.6), ("b", 2, 3, 0.2, 0.8), (None, 2, 4, 0.2, 1.0)]


def test_orders_keep_the_last_value_given_for_each_column(spark):
    rows = [
        {"order_id": "W", "timestamp": ts("2026-03-02 08:00"), "product_id": "P1", "workorder_status": "Open", "planned_qty": 10, "produced_qty": 12, "scrap_qty": 1},
        {"order_id": "W", "timestamp": ts("2026-03-02 09:00"), "product_id": None, "workorder_status": "Completed", "produced_qty": -1},
        {"order_id": "W", "timestamp": ts("2026-03-02 10:00"), "product_id": None, "workorder_status": None, "line_id": "Line-B"},
        {"order_id": None, "timestamp": ts("2026-03-02 11:00"), "produced_qty": 5},
    ]
    (found,) = _times(performance.work_order_fulfilment(readings(spark, rows))).collect()
    assert tuple(found) == ("W", "P1", "Completed", "03-02 08:00:00", "03-02 10:00:00", 10, 11, 1, None, 1.0)


def test_energy_is_held_against_the_median_day_of_the_line(spark):
    seen = [
        ("2026-03-02 08:00", 10.0, 12, 2),
        ("2026-03-02 09:00", 10.0, 0, 0),  # idle: energy for nothing
        ("2026-03-02 10:00", None, 50, 0),
        ("2026-03-02 11:00", math.nan, 50, 0),
        ("2026-03-02 12:00", 90.0, -5, 0),
        ("2026-03-02 13:00", 90.0, 50, None),
        ("2026-03-03 08:00", 40.0, 10, 0),
        ("2026-03-04 08:00", 7.0, 0, 3),
    ]
    rows = [{"timestamp": ts(t), "energy_kwh": e, "produced_qty": p, "scrap_qty": s} for t, e, p, s in seen]
    rows.append({"timestamp": ts("2026-03-02 08:00"), "line_id": "B", "energy_kwh": 5.0, "produced_qty": 0, "scrap_qty": 0})
    found = {(r.line_id, r.date.day): tuple(r)[3:] for r in performance.line_day_energy(readings(spark, rows)).collect()}
    assert found == {
        ("Line-A", 2): (20.0, 10, 2.0, 3.0, -10.0),
        ("Line-A", 3): (40.0, 10, 4.0, 3.0, 10.0),
        ("Line-A", 4): (7.0, -3, None, 3.0, 7.0),
        ("B", 2): (5.0, 0, None, None, None),
    }


def test_weekly_report_adds_plants_up_to_the_company(spark):
    rows = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 00:00"), "produced_qty": 10, "scrap_qty": 1, "oee": 0.5},
            {"timestamp": ts("2026-03-08 23:59"), "produced_qty": 10, "scrap_qty": None, "oee": None},
            {"timestamp": ts("2026-03-08 23:59"), "produced_qty": 20, "scrap_qty": 3, "oee": 1.0, "factory_id": "F2"},
        ],
    )
    log = maintenance(
        spark,
        [
            _event("a", "2026-03-08 23:00", downtime_min=30, cost_eur=-5.0),
            _event("b", "2026-03-09 00:00", downtime_min=None, cost_eur=7.0, factory_id="F3"),
        ],
    )
    found = {(r.week_start.day, r.factory_id): tuple(r)[2:] for r in performance.weekly_plant_report(rows, log).collect()}
    no_output = (None, None, None, 0.0, 1, 0, 7.0)
    assert found == {
        (2, "F1"): (20, 1, 0.25, 0.05, 1, 30, -5.0),
        (2, "F2"): (20, 3, 1.0, 0.15, 0, 0, 0.0),
        (2, None): (40, 4, 0.5, 0.1, 1, 30, -5.0),
        (9, "F3"): no_output,
        (9, None): no_output,
    }


def test_restatements_follow_a_correction_to_another_shift(spark):
    def row(seq, at, received, made, **more):
        return {"reading_seq": seq, "timestamp": ts(at), "received_at": ts(received), "produced_qty": made, **more}

    rows = [
        row(1, "2026-03-02 08:00", "2026-03-02 08:01", 10),
        row(2, "2026-03-02 08:00", "2026-03-03 06:00", 11, shift="Shift-2"),  # just too late to be published
        row(3, "2026-03-02 09:00", "2026-03-03 05:59", 5),
        row(4, "2026-03-02 10:00", "2026-03-04 00:00", 7),
    ]
    found = {r["shift"]: (r.published_produced, r.final_produced, r.published_avg_oee, r.late_readings, r.corrected_readings)
             for r in performance.fact_restatements(readings(spark, rows + rows[:2])).collect()}
    assert found == {"Shift-1": (15, 12, 0.0, 1, 0), "Shift-2": (None, 11, None, 0, 1)}


def test_parts_count_units_and_events(spark):
    log = maintenance(
        spark,
        [
            _event("a", "2026-03-02 08:00", parts_used="PART-1, PART-2,,PART-1 "),
            _event("b", "2026-03-04 08:00", None, parts_used="PART-1"),
            {"event_id": "c", "parts_used": "part-1"},
            _event("d", "2026-03-02 08:00", parts_used=None),
        ],
    )
    found = {r.part_id: tuple(r)[2:] for r in upkeep.spare_part_usage(log).collect()}
    assert found == {"PART-1": (3, 2, 1, dt.date(2026, 3, 4)), "PART-2": (1, 1, 1, DAY), "part-1": (1, 1, 0, None)}


def test_maintenance_time_counts_overlaps_once_and_splits_at_midnight(spark):
    spans = [("03-02 22:00", "03-04 00:00"), ("03-02 22:00", "03-02 22:30"), ("03-02 23:00", "03-03 01:00"), ("03-02 08:00", "03-02 08:00")]
    log = maintenance(spark, [_event(str(i), f"2026-{a}", end_time=ts(f"2026-{b}")) for i, (a, b) in enumerate(spans)])
    found = sorted(tuple(r) for r in upkeep.line_maintenance_time(log).drop("factory_id", "line_id").collect())
    assert found == [(DAY, 3, 210.0, 120.0), (dt.date(2026, 3, 3), 2, 1500.0, 1440.0)]


def test_due_check_finds_the_next_planned_maintenance(spark):
    plan = "Planned Maintenance"
    log = maintenance(
        spark,
        [
            _event("first", "2026-03-02 08:00", plan, next_due_date=dt.date(2026, 3, 4)),
            _event("with first", "2026-03-02 08:00", next_due_date=dt.date(2026, 3, 2)),
            _event("later that day", "2026-03-02 09:00", plan, next_due_date=dt.date(2026, 3, 4)),
            _event("last", "2026-03-07 08:00", plan, next_due_date=dt.date(2026, 3, 8)),
            _event("no reason", "2026-03-09 08:00", None, next_due_date=dt.date(2026, 3, 10)),
            _event("not due", "2026-03-09 08:00", plan),
        ],
    )
    found = {r.event_id: tuple(r)[4:] for r in _times(upkeep.maintenance_due_check(log, dt.date(2026, 3, 10))).collect()}
    assert found == {
        "first": ("03-02 09:00:00", "on time", 0),
        "with first": ("03-02 09:00:00", "on time", 0),
        "later that day": ("03-07 08:00:00", "late", 3),
        "last": ("03-09 08:00:00", "late", 1),
        "no reason": (None, "open", 0),
    }


def _risk_inputs(spark, days=40):
    # Made-up lines: one shakes on the day before each breakdown, the other always runs quietly.
    rows, events = [], []
    for day in range(days):
        at = dt.datetime(2026, 1, 1, 8, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        shakes = day % 5 in (1, 3)
        rows.append({"timestamp": at, "vibration_mm_s": 9.0 if shakes else 2.0, "machine_state": "Running"})
        rows.append({"timestamp": at, "vibration_mm_s": 2.0, "machine_state": "Running", "line_id": "Line-B"})
        if shakes:
            events.append({"event_id": f"E{day}", "reason": "unplanned", "start_time": at + dt.timedelta(days=1)})
    return readings(spark, rows), maintenance(spark, events)


def test_breakdown_risk_learns_from_sensors_and_not_from_the_future(spark, scratch):
    rows, log = _risk_inputs(spark)
    since = dt.date(2026, 2, 1)
    found = breakdown_risk.breakdown_risk_forecast(rows, log, since, f"{scratch}/all").collect()
    assert len(found) == 2 * 9 and all(r.date >= since for r in found)
    risky = [r.breakdown_risk for r in found if r.breakdown_next_day]
    assert min(risky) > 0.5 > max(r.breakdown_risk for r in found if not r.breakdown_next_day)

    last = dt.date(2026, 2, 3)
    known = [rows.filter(F.to_date("timestamp") <= F.lit(last)), log.filter(F.to_date("start_time") <= F.lit(last))]
    again = breakdown_risk.breakdown_risk_forecast(*known, since, f"{scratch}/known").collect()
    expected = {(r.date, r.line_id): pytest.approx(r.breakdown_risk) for r in found if r.date <= last}
    assert {(r.date, r.line_id): r.breakdown_risk for r in again} == expected


def test_breakdown_risk_without_history(spark, scratch):
    rows, log = _risk_inputs(spark, days=2)
    found = breakdown_risk.breakdown_risk_forecast(rows, log.limit(0), dt.date(2026, 1, 1), scratch).collect()
    assert len(found) == 4 and all(0 <= r.breakdown_risk <= 1 for r in found)


def test_production_forecast_is_whole_and_ignores_the_future(spark, scratch):
    days = [ts("2026-03-02 08:00") + dt.timedelta(days=i) for i in range(18)]
    made = [{"timestamp": t, "produced_qty": 50 if t.weekday() == 6 else 100} for t in days]
    rows = readings(spark, made + [{"timestamp": days[0], "line_id": "silent"}, {"timestamp": days[15], "line_id": "new", "produced_qty": 1}])
    first = dt.date(2026, 3, 16)
    found = {(r.line_id, r.date.weekday()): (r.forecast_produced, r.actual_produced) for r in daily_output.production_forecast(rows, first, f"{scratch}/a").collect()}
    assert len(found) == 14 and {line for line, _ in found} == {"Line-A", "silent"}
    assert found["Line-A", 0] == (pytest.approx(100), 100) and found["Line-A", 5] == (pytest.approx(100), None)
    assert 50 < found["Line-A", 6][0] < 100
    assert found["silent", 0] == (pytest.approx(100), None)
    past = daily_output.production_forecast(rows.filter(F.to_date("timestamp") < F.lit(first)), first, f"{scratch}/b").collect()
    assert {(r.line_id, r.date.weekday()): r.forecast_produced for r in past} == {k: pytest.approx(v[0]) for k, v in found.items()}


def test_files_become_a_fact_whatever_their_order_and_however_often(spark, scratch, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet").select("feed", "file_name", "line_no", "line")
    names = [r.file_name for r in table.filter("feed = 'production'").select("file_name").distinct().collect()]
    header = table.filter(F.col("file_name") == sorted(names)[0]).filter("line_no = 1").first().line
    fields = header.count(",")

    def line(made):
        return f"2026-04-01 08:00:00,F,L,Shift-1,P,W,1,{made}" + "," * (fields - 7)

    # Made-up files: the same reading three times, a short line, a blank one and a file with a wrong header.
    extra = [("a.csv", 1, header), ("a.csv", 2, line(1)), ("b.csv", 1, header), ("b.csv", 2, line(9)), ("b.csv", 3, line(2)),
             ("b.csv", 4, "2026-04-01 09:00:00,F"), ("b.csv", 5, ""), ("c.csv", 1, "x" + header), ("c.csv", 2, line(7))]
    lines = table.unionByName(spark.createDataFrame([("production", *r) for r in extra], table.schema))
    run = landing.publish_fact_from_files(lines, scratch)
    fact = spark.read.parquet(run.parquet_path)
    assert fact.filter("factory_id = 'F'").first().total_produced == 2
    before = sorted(map(str, fact.collect()))
    again = landing.publish_fact_from_files(lines.repartition(5, "line"), scratch)
    assert again.counts == run.counts
    assert sorted(map(str, spark.read.parquet(again.parquet_path).collect())) == before
    for feed in run.classified:
        data_lines = lines.filter((F.col("feed") == feed) & (F.col("line_no") > 1)).count()
        assert run.counts[f"{feed}_valid"] + run.counts[f"{feed}_rejected"] == data_lines
    rejected = quarantine.read_rejects(spark, run.classified).filter("file_name IN ('b.csv', 'c.csv')")
    assert sorted((r.file_name, r.line_no) for r in rejected.collect()) == [("b.csv", 4), ("b.csv", 5), ("c.csv", 2)]
