"""Every job with a fixed answer against its expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_rows, spark_rows

from shiftlake.expected_sql import load
from shiftlake.plans import reporting

REPORTS = [
    "breakdown_gap_distribution",
    "breakdown_sensor_history",
    "defect_pareto",
    "fact_restatements",
    "line_day_energy",
    "line_maintenance_time",
    "line_stoppage_log",
    "maintenance_due_check",
    "oee_loss_breakdown",
    "shift_oee_trend",
    "spare_part_usage",
    "weekly_plant_report",
    "work_order_fulfilment",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REPORTS)
def test_report_matches_expected_sql(spark, data_dir, folder, job):
    tables_dir = f"{data_dir}/{folder}"
    actual = spark_rows(getattr(reporting, job)(spark, tables_dir))
    assert_same_rows(actual, duck_rows(load(job), tables_dir))
