"""Reports and forecasts over a folder of stored tables, each a function of (spark, tables_dir).

They read the tables as :mod:`shiftlake.plans.jobs` does. Trained models go to a fresh folder of the
session's shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftlake import schemas
from shiftlake.forecasting import breakdown_risk, daily_output
from shiftlake.operators import breakdowns, performance, stoppages, upkeep
from shiftlake.plans import landing
from shiftlake.session import run_folder, use_job_settings
from shiftlake.sources import tables

# Line-days from this date on are scored by a model that learns from the earlier ones.
RISK_SINCE = dt.date(2026, 3, 22)
# First date of the week that the production forecast covers.
FORECAST_FROM = dt.date(2026, 3, 23)
# Due dates before this one are overdue unless maintenance has come.
REPORT_DATE = dt.date(2026, 3, 30)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.line_readings(use_job_settings(spark), tables_dir)


def _maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.maintenance_log(use_job_settings(spark), tables_dir)


def breakdown_sensor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vibration and temperature in the 24 hours before each unplanned breakdown."""
    return breakdowns.breakdown_sensor_history(
        _readings(spark, tables_dir), _maintenance(spark, tables_dir), run_folder(spark, "breakdown_sensor_history")
    )


def breakdown_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of the time between unplanned breakdowns per line."""
    return breakdowns.breakdown_gap_distribution(_maintenance(spark, tables_dir))


def breakdown_risk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of an unplanned breakdown on the day after each recent line-day."""
    return breakdown_risk.breakdown_risk_forecast(
        _readings(spark, tables_dir),
        _maintenance(spark, tables_dir),
        RISK_SINCE,
        run_folder(spark, "breakdown_risk_forecast"),
    )


def production_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected output of each line on each day of the coming week."""
    return daily_output.production_forecast(
        _readings(spark, tables_dir), FORECAST_FROM, run_folder(spark, "production_forecast")
    )


def line_stoppage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each line stopped, when it ran again, for how long and why."""
    return stoppages.line_stoppage_log(_readings(spark, tables_dir))


def shift_oee_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OEE of each shift against the same line and shift over the seven days before."""
    return performance.shift_oee_trend(_readings(spark, tables_dir))


def oee_loss_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each line loses its OEE."""
    return performance.oee_loss_breakdown(_readings(spark, tables_dir))


def defect_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect types of each product by number of defects, with running share."""
    return performance.defect_pareto(_readings(spark, tables_dir))


def work_order_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each work order's plan was made in good quality."""
    return performance.work_order_fulfilment(_readings(spark, tables_dir))


def line_day_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per good unit of each line and day against the line's usual figure."""
    return performance.line_day_energy(_readings(spark, tables_dir))


def weekly_plant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly production and maintenance per plant, with a company row."""
    return performance.weekly_plant_report(_readings(spark, tables_dir), _maintenance(spark, tables_dir))


def fact_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift figures as known the next morning against the final ones."""
    return performance.fact_restatements(_readings(spark, tables_dir))


def spare_part_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spare parts that maintenance used in each plant."""
    return upkeep.spare_part_usage(_maintenance(spark, tables_dir))


def line_maintenance_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes that each line was under maintenance per day, overlaps counted once."""
    return upkeep.line_maintenance_time(_maintenance(spark, tables_dir))


def maintenance_due_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether planned maintenance came by the due date of each event."""
    return upkeep.maintenance_due_check(_maintenance(spark, tables_dir), REPORT_DATE)


def raw_files_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the lines of all landed files and publish the shift fact from the valid ones."""
    lines = tables.landing_files(use_job_settings(spark), tables_dir)
    run = landing.publish_fact_from_files(lines, run_folder(spark, "raw_files_to_fact"))
    return spark.read.schema(schemas.FACT).parquet(run.parquet_path)
