"""The shift fact and its parts on small made-up frames with results worked out by hand."""

from __future__ import annotations

import pytest
from frames import maintenance, readings, roster, ts

from shiftlake import schemas
from shiftlake.operators import facts, reports


# A press that runs in the morning and at night and a mill that runs in the afternoon.
def _plant_day(spark):
    press = {"line_id": "Press-1", "operator_id": "OP-31"}
    return readings(
        spark,
        [
            {**press, "timestamp": ts("2026-04-07 07:15"), "produced_qty": 64, "scrap_qty": 4, "oee": 0.6},
            {**press, "timestamp": ts("2026-04-07 12:45"), "produced_qty": 36, "scrap_qty": 1, "oee": 0.8},
            {**press, "timestamp": ts("2026-04-07 23:05"), "shift": "Shift-3", "produced_qty": 40, "scrap_qty": 10,
             "oee": 0.5, "operator_id": "OP-32"},
            {"timestamp": ts("2026-04-07 17:30"), "line_id": "Mill-7", "shift": "Shift-2", "produced_qty": 12,
             "scrap_qty": 0, "oee": 0.9},
        ],
    )


def _press_repairs(spark):
    return maintenance(
        spark,
        [
            {"event_id": "R-1", "line_id": "Press-1", "start_time": ts("2026-04-07 13:10"), "downtime_min": 45, "cost_eur": 120.5},
            {"event_id": "R-2", "line_id": "Press-1", "start_time": ts("2026-04-07 22:40"), "downtime_min": 15, "cost_eur": 79.5},
        ],
    )


def _by_grain(df):
    return {(r.line_id, r.shift): r for r in df.collect()}


def test_fact_grain_columns_and_hand_worked_values(spark):
    fact = facts.build_shift_fact(_plant_day(spark), _press_repairs(spark))
    assert fact.columns == schemas.FACT_COLUMNS
    assert [(f.name, f.dataType) for f in fact.schema] == [(f.name, f.dataType) for f in schemas.FACT]
    rows = _by_grain(fact)
    assert set(rows) == {("Press-1", "Shift-1"), ("Press-1", "Shift-3"), ("Mill-7", "Shift-2")}
    morning, night, mill = rows["Press-1", "Shift-1"], rows["Press-1", "Shift-3"], rows["Mill-7", "Shift-2"]
    assert (morning.total_produced, morning.total_scrap, morning.scrap_rate) == (100, 5, 0.05)
    assert (night.total_produced, night.scrap_rate, mill.scrap_rate) == (40, 0.25, 0.0)
    # Mean OEE times the share of good units.
    assert [r.efficiency_score for r in (morning, night, mill)] == pytest.approx([0.7 * 0.95, 0.5 * 0.75, 0.9])
    # Both shifts of the press carry its whole day's maintenance, the mill had none.
    totals = [(r.total_downtime_min, r.maintenance_events, r.total_maintenance_cost_eur) for r in (morning, night, mill)]
    assert totals == [(60, 2, 200.0), (60, 2, 200.0), (0, 0, 0.0)]


def test_no_maintenance_gives_three_zeros(spark):
    fact = facts.build_shift_fact(_plant_day(spark), maintenance(spark, []))
    for r in fact.collect():
        assert (r.total_downtime_min, r.maintenance_events, r.total_maintenance_cost_eur) == (0, 0, 0.0)


def test_zero_negative_and_unknown_production(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "line_id": "L0", "produced_qty": 0, "scrap_qty": 0, "oee": 0.5},
            {"timestamp": ts("2026-03-02 08:00"), "line_id": "L1", "produced_qty": -5, "scrap_qty": 1, "oee": 0.5},
            {"timestamp": ts("2026-03-02 08:00"), "line_id": "L2", "produced_qty": 10, "scrap_qty": None, "oee": 0.5},
            {"timestamp": ts("2026-03-02 08:00"), "line_id": "L3", "produced_qty": None, "scrap_qty": 3, "oee": 0.5},
        ],
    )
    rows = {r.line_id: r for r in facts.build_shift_fact(df, maintenance(spark, [])).collect()}
    assert (rows["L0"].scrap_rate, rows["L0"].efficiency_score) == (0.0, 0.5)
    assert (rows["L1"].scrap_rate, rows["L1"].efficiency_score) == (0.0, 0.5)
    assert (rows["L2"].scrap_rate, rows["L2"].efficiency_score) == (None, None)
    assert (rows["L3"].total_produced, rows["L3"].scrap_rate) == (None, 0.0)


def test_missing_values_count_as_zero_in_means_but_not_in_range(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "oee": 0.8, "temperature_c": 40.0},
            {"timestamp": ts("2026-03-02 09:00"), "oee": None, "temperature_c": None, "produced_qty": 100},
        ],
    )
    (r,) = facts.build_shift_fact(df, maintenance(spark, [])).collect()
    assert (r.avg_oee, r.min_oee, r.max_oee, r.avg_temperature_c, r.total_produced) == (0.4, 0.8, 0.8, 20.0, 100)
    (s,) = facts.shift_means_skip_null(df).collect()
    assert (s.avg_oee, s.avg_temperature_c, s.avg_oee_calculated) == (0.8, 40.0, None)


def test_nan_propagates_into_means_and_ranks_highest(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "oee": 0.5, "performance": float("nan")},
            {"timestamp": ts("2026-03-02 09:00"), "oee": float("nan")},
        ],
    )
    (r,) = facts.build_shift_fact(df, maintenance(spark, [])).collect()
    assert r.min_oee == 0.5 and r.max_oee != r.max_oee and r.avg_oee_calculated != r.avg_oee_calculated


def test_one_event_three_shifts_repeats_the_day_totals(spark):
    df = readings(
        spark,
        [{"timestamp": ts(f"2026-03-02 {h}:00"), "shift": s} for h, s in (("07", "Shift-1"), ("15", "Shift-2"), ("23", "Shift-3"))],
    )
    events = maintenance(spark, [{"event_id": "E1", "start_time": ts("2026-03-02 10:00"), "downtime_min": 30, "cost_eur": 9.5}])
    fact = facts.build_shift_fact(df, events)
    assert [(r.total_downtime_min, r.maintenance_events) for r in fact.collect()] == [(30, 1)] * 3
    check = reports.maintenance_overcount_check(fact, events).collect()
    assert [(c.shift_rows, c.fact_events_sum, c.true_events) for c in check] == [(3, 3, 1)]


def test_event_is_charged_to_its_start_date_and_lost_without_readings(spark):
    df = readings(spark, [{"timestamp": ts("2026-03-02 23:50"), "shift": "Shift-3"}])
    events = maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-02 23:46"), "end_time": ts("2026-03-03 00:31"), "downtime_min": 45},
            {"event_id": "E2", "start_time": ts("2026-03-05 10:00"), "downtime_min": 15, "cost_eur": 1.0},
            {"event_id": None, "start_time": ts("2026-03-02 10:00"), "downtime_min": 15},
        ],
    )
    (r,) = facts.build_shift_fact(df, events).collect()
    assert (r.total_downtime_min, r.maintenance_events, r.total_maintenance_cost_eur) == (45, 1, 0.0)
    lost = reports.maintenance_without_production(events, df).collect()
    assert [(str(x.date), x.maintenance_events, x.total_downtime_min) for x in lost] == [("2026-03-05", 1, 15)]


def test_night_shift_spans_two_calendar_dates(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 23:00"), "shift": "Shift-3"},
            {"timestamp": ts("2026-03-03 01:00"), "shift": "Shift-3"},
        ],
    )
    dates = sorted(str(r.date) for r in facts.build_shift_fact(df, maintenance(spark, [])).collect())
    assert dates == ["2026-03-02", "2026-03-03"]


def test_null_key_parts_form_groups_and_never_match_maintenance(spark):
    df = readings(
        spark,
        [
            {"timestamp": None, "shift": None},
            {"timestamp": ts("2026-03-02 08:00"), "factory_id": None},
        ],
    )
    events = maintenance(spark, [{"event_id": "E1", "start_time": ts("2026-03-02 09:00"), "downtime_min": 5}])
    rows = facts.build_shift_fact(df, events).collect()
    assert len(rows) == 2
    assert all(r.maintenance_events == 0 for r in rows)


def test_roster_changes_no_value_even_with_repeated_ids(spark):
    people = roster(
        spark,
        [
            {"operator_id": "OP-32", "name": "A", "updated_at": ts("2026-01-01 00:00")},
            {"operator_id": "OP-32", "name": "B", "updated_at": ts("2026-02-01 00:00")},
            {"operator_id": None, "name": "C"},
        ],
    )
    plain = facts.build_shift_fact(_plant_day(spark), _press_repairs(spark))
    enriched = facts.build_shift_fact(_plant_day(spark), _press_repairs(spark), people)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, enriched.collect()))
    joined = facts.enrich_with_roster(_plant_day(spark), people)
    assert joined.count() == 5  # OP-32 matches two roster rows; unknown operators are kept


def test_shift_attribution_is_additive_across_shifts(spark):
    events = maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-02 05:59"), "downtime_min": 15, "cost_eur": 1.0},
            {"event_id": "E2", "start_time": ts("2026-03-02 06:00"), "downtime_min": 30, "cost_eur": None},
            {"event_id": "E3", "start_time": ts("2026-03-02 21:59"), "downtime_min": None, "cost_eur": 2.0},
            {"event_id": "E4", "start_time": ts("2026-03-02 22:00"), "downtime_min": -15, "cost_eur": 4.0},
        ],
    )
    by_shift = {r.shift: r for r in facts.shift_maintenance_attribution(events).collect()}
    assert {s: r.maintenance_events for s, r in by_shift.items()} == {"Shift-3": 2, "Shift-1": 1, "Shift-2": 1}
    (day,) = facts.maintenance_daily_rollup(events).collect()
    assert sum(r.total_downtime_min for r in by_shift.values()) == day.total_downtime_min == 30
    assert sum(r.total_maintenance_cost_eur for r in by_shift.values()) == day.total_maintenance_cost_eur == 7.0


def test_fact_preview_orders_by_grain_with_nulls_first(spark):
    df = readings(
        spark,
        [{"timestamp": ts(f"2026-03-0{d} 08:00"), "line_id": f"L{d}"} for d in range(2, 9)] + [{"timestamp": None}],
    )
    preview = facts.fact_preview(facts.build_shift_fact(df, maintenance(spark, []))).collect()
    assert len(preview) == 5
    assert preview[0].date is None
    assert [str(r.date) for r in preview[1:]] == ["2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05"]
