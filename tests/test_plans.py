"""Physical-plan properties of the jobs: JVM-only expressions, no pair-producing joins,
filters and column pruning at the scan, pre-shuffle deduplication, and single scans."""

from __future__ import annotations

import pytest

from shiftlake.plans import jobs
from shiftlake.session import use_job_settings

LAZY_JOBS = [
    "require_reading_key", "dedup_readings", "dedup_latest_readings", "dedup_latest_maintenance",
    "dedup_latest_roster", "oee_calculated", "flag_high_performance", "calendar_parts",
    "flag_oee_mismatch", "flag_negative_quantity", "flag_invalid_interval", "flag_outliers",
    "flag_outliers_by_line", "filter_valid_measures", "match_unplanned_reason",
    "shift_quantity_totals", "shift_zero_filled_means", "shift_means_skip_null", "shift_oee_range",
    "shift_kpis", "maintenance_daily_rollup", "shift_maintenance_attribution", "attach_maintenance",
    "enrich_with_roster", "shift_fact_table", "cleaned_fact", "fact_preview",
    "maintenance_summary", "maintenance_summary_by_line", "approx_downtime_quantiles_by_line",
    "business_questions", "reading_quality_report", "maintenance_quality_report",
    "readings_without_roster", "maintenance_without_production", "maintenance_overcount_check",
    "operator_performance", "machine_state_profile", "unplanned_breakdown_mtbf",
    "downtime_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, data_dir, job):
    plan = _plan(getattr(jobs, job)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job} plans {node}"


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.dedup_latest_readings(spark, f"{data_dir}/sf0.001"))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("row_number(), 1, Partial" in line for line in lines[exchange:])
    assert any("row_number(), 1, Final" in line for line in lines[:exchange])
    assert plan.count("Exchange hashpartitioning") == 1


def test_fact_reads_only_needed_columns_and_pushes_key_filters(spark, data_dir):
    plan = _plan(jobs.cleaned_fact(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "line_readings" in line and "FileScan" in line)
    assert "IsNotNull(timestamp)" in scan and "IsNotNull(line_id)" in scan
    for unused in ("product_id", "downtime_reason", "energy_kwh", "workorder_status"):
        assert unused not in scan
    assert "operator_roster" not in plan


def test_maintenance_summary_is_one_scan_of_four_columns(spark, data_dir):
    plan = _plan(jobs.maintenance_summary(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1
    read_schema = scans[0].split("ReadSchema: ")[1]
    assert read_schema.count(":") == 4


def test_table_wide_outlier_statistics_are_one_subquery(spark, data_dir):
    plan = jobs.flag_outliers(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("scalar-subquery#") == 1


def test_roster_enrichment_broadcasts_the_roster(spark, data_dir):
    plan = _plan(jobs.enrich_with_roster(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_line_statistics_are_broadcast_without_shuffling_readings(spark, data_dir):
    plan = _plan(jobs.flag_outliers_by_line(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_jobs_give_tasks_small_inputs_unless_the_session_sets_its_own(spark):
    split, shuffled = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    session.conf.set(shuffled, "8m")
    use_job_settings(session)
    assert (session.conf.get(split), session.conf.get(shuffled)) == ("32m", "8m")
