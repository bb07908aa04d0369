"""Key filters, deduplication and row flags on small made-up frames."""

from __future__ import annotations

import math

from frames import maintenance, readings, ts

from shiftlake.operators import quality


def test_one_reading_is_left_of_each_key(spark):
    # A reading sent three times, one of another line at the same second, and a later one.
    second = ts("2026-04-09 16:20:31")
    df = readings(
        spark,
        [
            *({"timestamp": second, "reading_seq": 40, "scrap_qty": 7} for _ in range(3)),
            {"timestamp": second, "line_id": "Line-K", "scrap_qty": 8},
            {"timestamp": ts("2026-04-09 16:20:32"), "scrap_qty": 9},
        ],
    )
    assert sorted(r.scrap_qty for r in quality.dedup_readings(df).collect()) == [7, 8, 9]


def test_latest_version_wins_whatever_the_partitioning(spark):
    rows = [
        {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 1, "received_at": ts("2026-03-02 08:00"), "produced_qty": 1},
        {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 7, "received_at": ts("2026-03-04 08:00"), "produced_qty": 2},
        {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 5, "received_at": ts("2026-03-04 08:00"), "produced_qty": 3},
        {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 3, "received_at": ts("2026-03-03 08:00"), "produced_qty": 4},
    ]
    df = readings(spark, rows)
    for n in (1, 3, 7):
        shuffled = df.repartition(n).orderBy("reading_seq", ascending=n % 2 == 0)
        winners = quality.dedup_latest_readings(shuffled).collect()
        assert [(r.reading_seq, r.produced_qty) for r in winners] == [(7, 2)]


def test_dedup_is_idempotent_and_keeps_all_columns(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 1},
            {"timestamp": ts("2026-03-02 08:00"), "reading_seq": 2},
            {"timestamp": None},
        ],
    )
    once = quality.dedup_latest_readings(df)
    twice = quality.dedup_latest_readings(once)
    assert once.columns == df.columns
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_incomplete_keys_are_dropped_but_empty_strings_are_kept(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-02 08:00"), "line_id": ""},
            {"timestamp": None},
            {"timestamp": ts("2026-03-02 08:00"), "factory_id": None},
        ],
    )
    assert quality.require_reading_key(df).count() == 1


def test_event_without_start_time_survives_the_id_filter(spark):
    df = maintenance(spark, [{"event_id": "E1", "start_time": None}, {"event_id": None}])
    assert [r.event_id for r in quality.require_event_id(df).collect()] == ["E1"]


def test_oee_is_the_product_of_its_factors(spark):
    # Halves and quarters multiply exactly; a missing factor counts as 0, and 1 is no upper bound.
    factors = {(0.5, 0.5, 0.5): 0.125, (0.25, 2.0, 0.75): 0.375, (1.0, 1.5, 1.0): 1.5, (0.5, 0.5, None): 0.0}
    df = readings(spark, [dict(zip(("availability", "performance", "quality"), f)) for f in factors])
    got = [r.oee_calculated for r in quality.standardize_oee(df).orderBy("reading_seq").collect()]
    assert got == list(factors.values())


def test_fast_line_flag_starts_just_above_the_limit(spark):
    expected = {1.2: False, math.nextafter(1.2, 2): True, 0.0: False, 40.0: True, float("inf"): True}
    df = readings(spark, [{"performance": p} for p in [*expected, None, float("nan")]])
    got = [r.is_high_performance for r in quality.flag_high_performance(df).orderBy("reading_seq").collect()]
    assert got == [*expected.values(), False, True]


def test_flags_on_empty_input_keep_their_columns(spark):
    df = readings(spark, [])
    out = quality.standardize_oee(df)
    assert {"oee_calculated", "is_high_performance"} <= set(out.columns)
    assert out.count() == 0


def test_oee_mismatch(spark):
    df = readings(
        spark,
        [
            {"oee": 1.0, "availability": 1.0, "performance": 1.25, "quality": 1.0},
            {"oee": 0.5, "availability": 0.5, "performance": 1.0, "quality": 1.0},
            {"oee": None, "availability": 0.5, "performance": 1.0, "quality": 1.0},
            {"oee": 0.5, "availability": 0.5, "performance": float("nan"), "quality": 1.0},
        ],
    )
    got = [r.is_oee_mismatch for r in quality.flag_oee_mismatch(df).orderBy("reading_seq").collect()]
    assert got == [True, False, False, True]


def test_negative_quantity_ignores_nulls(spark):
    df = readings(
        spark,
        [
            {"produced_qty": -1},
            {"planned_qty": None, "produced_qty": None, "scrap_qty": None, "defects_count": None},
            {"defects_count": -3, "produced_qty": 5},
            {"produced_qty": 0},
        ],
    )
    got = [r.has_negative_qty for r in quality.flag_negative_quantity(df).orderBy("reading_seq").collect()]
    assert got == [True, False, True, False]


def test_invalid_interval(spark):
    df = maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-02 10:00"), "end_time": ts("2026-03-02 09:45")},
            {"event_id": "E2", "start_time": ts("2026-03-02 10:00"), "end_time": ts("2026-03-02 10:00")},
            {"event_id": "E3", "start_time": ts("2026-03-02 10:00"), "end_time": None},
        ],
    )
    got = {r.event_id: r.is_invalid_interval for r in quality.flag_invalid_interval(df).collect()}
    assert got == {"E1": True, "E2": False, "E3": False}


def test_unplanned_reason_matches_any_case_and_never_null(spark):
    reasons = ["Unplanned Breakdown", "unplanned stop", "  UNPLANNED BREAKDOWN ", "Planned Maintenance", None]
    df = maintenance(spark, [{"event_id": f"E{i}", "reason": r} for i, r in enumerate(reasons)])
    got = sorted(r.event_id for r in quality.match_unplanned_reason(df).collect())
    assert got == ["E0", "E1", "E2"]


def test_outliers_global_and_by_line(spark):
    rows = [{"temperature_c": 20.0, "vibration_mm_s": 1.0, "line_id": "Line-A"} for _ in range(30)]
    rows += [{"temperature_c": 500.0, "vibration_mm_s": 1.0, "line_id": "Line-A"}]
    rows += [{"temperature_c": float("nan"), "vibration_mm_s": None, "line_id": "Line-A"}]
    rows += [{"temperature_c": 999.0, "vibration_mm_s": 5.0, "line_id": "Line-B"}]  # single-row group
    rows += [{"temperature_c": 7.0, "vibration_mm_s": 2.0, "line_id": None}] * 2  # zero deviation
    df = readings(spark, rows)
    by_line = {
        r.reading_seq: r.is_outlier
        for r in quality.flag_outliers(df, by=["factory_id", "line_id"]).collect()
    }
    assert by_line[31] is True
    assert sum(by_line.values()) == 1
    glob = quality.flag_outliers(df).collect()
    assert len(glob) == len(rows)
    assert not any(r.is_outlier for r in glob if r.temperature_c is not None and math.isnan(r.temperature_c))


def test_silver_tables(spark):
    df = readings(
        spark,
        [
            {"timestamp": ts("2026-03-01 23:30"), "performance": 1.3, "reading_seq": 1},
            {"timestamp": ts("2026-03-01 23:30"), "performance": 1.0, "reading_seq": 2},
        ],
    )
    (row,) = quality.silver_readings(df).collect()
    assert (row.reading_seq, row.is_high_performance, str(row.date), row.hour, row.day_of_week) == (
        2, False, "2026-03-01", 23, 1,
    )
    events = maintenance(
        spark,
        [
            {"event_id": "E1", "cost_eur": 10.0, "downtime_min": 15, "updated_at": ts("2026-03-02 00:00")},
            {"event_id": "E1", "cost_eur": -5.0, "downtime_min": 15, "updated_at": ts("2026-03-03 00:00")},
        ],
    )
    (ev,) = quality.silver_maintenance(events).collect()
    assert (ev.cost_eur, ev.has_valid_measures, ev.is_invalid_interval) == (-5.0, False, False)
