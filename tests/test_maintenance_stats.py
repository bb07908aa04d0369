"""Maintenance statistics and the business questions on small made-up logs."""

from __future__ import annotations

import math

import duckdb
from frames import maintenance, ts

from shiftlake.operators import maintenance as stats
from shiftlake.operators.facts import maintenance_daily_rollup
from shiftlake.plans import jobs


def _log(spark):
    return maintenance(
        spark,
        [
            {"event_id": "E1", "reason": "Unplanned Breakdown", "downtime_min": 15, "cost_eur": 100.005},
            {"event_id": "E2", "reason": "unplanned stop", "downtime_min": 30, "cost_eur": 200.0},
            {"event_id": "E3", "reason": "Planned Maintenance", "downtime_min": 30, "cost_eur": -1.0},
            {"event_id": None, "reason": "UNPLANNED BREAKDOWN", "downtime_min": 60, "cost_eur": 10.0},
            {"event_id": "E5", "reason": None, "downtime_min": None, "cost_eur": 5.0},
            {"event_id": "E6", "reason": "Unplanned Breakdown", "downtime_min": -15, "cost_eur": None},
            {"event_id": "E1", "reason": "Unplanned Breakdown", "downtime_min": 15, "cost_eur": 100.005},
        ],
    )


def test_summary_uses_rows_with_both_measures_valid(spark):
    (r,) = stats.maintenance_summary(_log(spark)).collect()
    # Valid rows: E1, E2, NULL id, E1 again -> downtime 15, 30, 60, 15.
    assert r.total_maintenance_cost_eur == 410.01
    assert r.total_downtime_minutes == 120
    assert r.total_maintenance_events == 3
    assert r.unplanned_breakdowns == 4
    assert r.avg_downtime_minutes == 30.0
    assert r.median_downtime_minutes == 22.5
    assert r.downtime_stddev_minutes == 21.21


def test_business_questions_each_check_only_their_own_measure(spark):
    log = _log(spark)
    assert stats.business_total_cost(log).first()[0] == 415.01
    assert stats.business_total_downtime(log).first()[0] == 150
    assert stats.business_event_count(log).first()[0] == 7
    assert stats.business_breakdown_count(log).first()[0] == 3
    assert stats.business_mean_downtime(log).first()[0] == 30.0
    (row,) = stats.business_questions(log).collect()
    assert tuple(row) == (415.01, 150, 7, 3, 30.0)


def test_statistics_on_tiny_inputs(spark):
    one = maintenance(spark, [{"event_id": "E1", "reason": "x", "downtime_min": 15, "cost_eur": 1.0}])
    (r,) = stats.maintenance_summary(one).collect()
    assert (r.median_downtime_minutes, r.downtime_stddev_minutes) == (15.0, None)
    (e,) = stats.maintenance_summary(maintenance(spark, [])).collect()
    assert (e.total_maintenance_events, e.unplanned_breakdowns) == (0, 0)
    assert (e.total_maintenance_cost_eur, e.total_downtime_minutes, e.median_downtime_minutes) == (None, None, None)
    assert stats.business_event_count(maintenance(spark, [])).first()[0] == 0


def test_summary_by_line_and_sql_report_agree_with_the_summary(spark):
    log = _log(spark)
    (line,) = stats.maintenance_summary_by_line(log).collect()
    (whole,) = stats.maintenance_summary(log).collect()
    assert tuple(line)[2:] == tuple(whole)
    (report,) = stats.maintenance_summary_sql(log, "test_events").collect()
    assert report.events_loaded == 7
    assert tuple(report)[1:] == tuple(whole)


def test_approximate_quantiles_are_values_of_the_group(spark):
    rows = [{"event_id": f"E{i}", "downtime_min": 15 * (1 + i % 12), "cost_eur": 1.0} for i in range(500)]
    (q,) = stats.approx_downtime_quantiles_by_line(maintenance(spark, rows)).collect()
    values = sorted(15 * (1 + i % 12) for i in range(500))
    n = len(values)
    assert q.valid_events == n
    for got, p in ((q.approx_median_downtime, 0.5), (q.approx_p90_downtime, 0.9)):
        exact_rank = -(-int(p * n * 100) // 100)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= -(-n // 100)


def test_daily_rollup_keeps_negatives_and_counts_ids(spark):
    log = maintenance(
        spark,
        [
            {"event_id": "E1", "start_time": ts("2026-03-02 10:00"), "downtime_min": -15, "cost_eur": -2.0},
            {"event_id": None, "start_time": ts("2026-03-02 11:00"), "downtime_min": 30, "cost_eur": None},
            {"event_id": "E3", "start_time": None, "downtime_min": 5, "cost_eur": 1.0},
        ],
    )
    rows = {str(r.date): r for r in maintenance_daily_rollup(log).collect()}
    assert (rows["2026-03-02"].total_downtime_min, rows["2026-03-02"].maintenance_events) == (15, 1)
    assert rows["2026-03-02"].total_maintenance_cost_eur == -2.0
    assert rows["None"].maintenance_events == 1


def test_approximate_quantiles_on_the_tables_stay_within_one_percent_of_rank(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    got = {(r.factory_id, r.line_id): r for r in jobs.approx_downtime_quantiles_by_line(spark, tables_dir).collect()}
    values: dict = {}
    rows = duckdb.sql(
        f"SELECT factory_id, line_id, downtime_min FROM '{tables_dir}/maintenance_log.parquet' "
        "WHERE cost_eur >= 0 AND downtime_min >= 0"
    ).fetchall()
    for factory, line, minutes in rows:
        values.setdefault((factory, line), []).append(minutes)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].valid_events == n
        for q, p in ((got[key].approx_median_downtime, 0.5), (got[key].approx_p90_downtime, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= math.ceil(0.01 * n)
