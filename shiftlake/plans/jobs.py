"""Runnable jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a DataFrame. Jobs that publish files write them
under a fresh folder of the session's shared checkpoint root (``spark.checkpoint.dir``) and
return the published rows read back. All jobs compute calendar dates in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftlake import schemas
from shiftlake.operators import facts, maintenance, quality, reports
from shiftlake.plans import etl, incremental, upsert
from shiftlake.session import run_folder, use_job_settings
from shiftlake.sources import quarantine, sinks, tables
from shiftlake.streaming import jobs as streaming

# Readings received before this instant form the first load of the incremental job.
INCREMENTAL_CUTOFF = dt.datetime(2026, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return tables.line_readings(spark, tables_dir)


def _maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return tables.maintenance_log(spark, tables_dir)


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return tables.operator_roster(spark, tables_dir)


# ---------------------------------------------------------------------------------------------
# Validation and deduplication
# ---------------------------------------------------------------------------------------------


def require_reading_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose timestamp, factory_id and line_id are all present, unchanged."""
    return quality.require_reading_key(_readings(spark, tables_dir))


def require_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance rows that carry an event_id, unchanged (repeats kept)."""
    return quality.require_event_id(_maintenance(spark, tables_dir))


def require_operator_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows that carry an operator_id, unchanged (repeats kept)."""
    return quality.require_operator_id(_roster(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole reading per natural key, chosen repeatably (the latest version)."""
    return quality.dedup_readings(_readings(spark, tables_dir))


def dedup_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each reading: latest received_at, then larger reading_seq."""
    return quality.dedup_latest_readings(_readings(spark, tables_dir))


def dedup_latest_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest export of each maintenance event by updated_at."""
    return quality.dedup_latest_maintenance(_maintenance(spark, tables_dir))


def dedup_latest_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record of each operator by updated_at."""
    return quality.dedup_latest_roster(_roster(spark, tables_dir))


def filter_valid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance rows whose cost and downtime are present and non-negative."""
    return quality.filter_valid_measures(_maintenance(spark, tables_dir))


def match_unplanned_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance rows whose reason mentions 'unplanned' in any letter case."""
    return quality.match_unplanned_reason(_maintenance(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Row-level metrics and flags
# ---------------------------------------------------------------------------------------------


def oee_calculated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed OEE (availability x performance x quality) next to the reported value."""
    return quality.with_oee_calculated(_readings(spark, tables_dir)).select(
        "reading_seq", "oee", "availability", "performance", "quality", "oee_calculated"
    )


def flag_high_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast-line flag per reading: performance above 1.2."""
    return quality.flag_high_performance(_readings(spark, tables_dir)).select(
        "reading_seq", "performance", "is_high_performance"
    )


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date, hour and weekday (1 = Sunday) of each reading."""
    return quality.with_calendar_parts(_readings(spark, tables_dir)).select(
        "reading_seq", "timestamp", "date", "hour", "day_of_week"
    )


def flag_oee_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose reported OEE differs from the recomputed one by more than 0.01."""
    return quality.flag_oee_mismatch(_readings(spark, tables_dir)).select(
        "reading_seq", "oee", "oee_calculated", "is_oee_mismatch"
    )


def flag_negative_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in which any quantity is negative."""
    return quality.flag_negative_quantity(_readings(spark, tables_dir)).select(
        "reading_seq", *schemas.QUANTITY_COLUMNS, "has_negative_qty"
    )


def flag_invalid_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance events that end before they start."""
    return quality.flag_invalid_interval(_maintenance(spark, tables_dir)).select(
        "event_id", "start_time", "end_time", "is_invalid_interval"
    )


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature or vibration more than three deviations from the table-wide mean."""
    readings = _readings(spark, tables_dir).select("reading_seq", *schemas.SENSOR_COLUMNS)
    return quality.flag_outliers(readings)


def flag_outliers_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature or vibration more than three deviations from the line's mean."""
    readings = _readings(spark, tables_dir).select(
        "reading_seq", *schemas.LINE, *schemas.SENSOR_COLUMNS
    )
    path = f"{run_folder(spark, 'flag_outliers_by_line')}/statistics"
    quality.outlier_statistics(readings, schemas.LINE).write.parquet(path)
    return quality.flag_outliers(readings, by=schemas.LINE, statistics=spark.read.parquet(path))


# ---------------------------------------------------------------------------------------------
# Shift roll-ups and the fact table
# ---------------------------------------------------------------------------------------------


def shift_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produced, scrap and defect totals per date, factory, line and shift."""
    return facts.shift_quantity_totals(_readings(spark, tables_dir))


def shift_zero_filled_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shift means of OEE, recomputed OEE and sensors, missing values as zero."""
    return facts.shift_zero_filled_means(_readings(spark, tables_dir))


def shift_means_skip_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shift means of OEE, recomputed OEE and sensors over present values only."""
    return facts.shift_means_skip_null(_readings(spark, tables_dir))


def shift_oee_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest reported OEE per shift group."""
    return facts.shift_oee_range(_readings(spark, tables_dir))


def shift_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrap rate and efficiency score per shift group."""
    return facts.shift_kpis(_readings(spark, tables_dir))


def maintenance_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True maintenance downtime, event count and cost per start date and line."""
    return facts.maintenance_daily_rollup(_maintenance(spark, tables_dir))


def shift_maintenance_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance charged to the shift in which each event starts."""
    return facts.shift_maintenance_attribution(_maintenance(spark, tables_dir))


def attach_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shift group with its line-day's maintenance totals (zero when none)."""
    groups = (
        facts.with_shift_date(_readings(spark, tables_dir))
        .select(*schemas.SHIFT_GRAIN)
        .distinct()
    )
    daily = facts.maintenance_daily_rollup(_maintenance(spark, tables_dir))
    return facts.attach_maintenance(groups, daily).select(
        *schemas.SHIFT_GRAIN, *facts.MAINTENANCE_TOTALS
    )


def enrich_with_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with roster attributes of their operator, unmatched readings kept."""
    return facts.enrich_with_roster(_readings(spark, tables_dir), _roster(spark, tables_dir)).select(
        "reading_seq", "factory_id", "line_id", "operator_id", "name", "skill_level", "team", "hourly_rate_eur"
    )


def shift_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold step alone: every reading as given, no cleaning."""
    return facts.build_shift_fact(_readings(spark, tables_dir), _maintenance(spark, tables_dir))


def cleaned_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact's rows, as a lazy plan (no files written)."""
    return incremental.clean_fact(_readings(spark, tables_dir), _maintenance(spark, tables_dir))


def fact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the cleaned fact in grain order."""
    return facts.fact_preview(cleaned_fact(spark, tables_dir))


def maintenance_overcount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line-day, how often the fact repeats the day's maintenance totals."""
    return reports.maintenance_overcount_check(
        cleaned_fact(spark, tables_dir), _maintenance(spark, tables_dir)
    )


def _run_etl(spark: SparkSession, tables_dir: str, name: str, roster: DataFrame | None = None) -> etl.EtlRun:
    return etl.run_shift_fact_etl(
        _readings(spark, tables_dir), _maintenance(spark, tables_dir), run_folder(spark, name), roster=roster
    )


def shift_fact_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job and return the published Parquet fact."""
    run = _run_etl(spark, tables_dir, "shift_fact_etl", _roster(spark, tables_dir))
    return spark.read.schema(schemas.FACT).parquet(run.parquet_path)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job and return its stage counts as one row."""
    run = _run_etl(spark, tables_dir, "stage_counts")
    return etl.stage_counts_frame(spark, run.counts)


def fact_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job and return its single CSV file read back."""
    run = _run_etl(spark, tables_dir, "fact_csv_export")
    return sinks.read_single_csv(spark, run.csv_path)


def fact_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact twice to the same folder; the second write replaces the first."""
    path = f"{run_folder(spark, 'fact_parquet_export')}/fact"
    for _ in range(2):
        sinks.write_parquet(cleaned_fact(spark, tables_dir), path)
    return spark.read.schema(schemas.FACT).parquet(path)


def fact_parquet_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned fact partitioned by date and return it read back."""
    path = f"{run_folder(spark, 'fact_parquet_by_date')}/fact"
    sinks.write_partitioned(cleaned_fact(spark, tables_dir), path, ["date"])
    return sinks.read_fact(spark, path)


def incremental_fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact, refresh the dates touched by late readings, return it."""
    path = f"{run_folder(spark, 'incremental_fact_refresh')}/fact"
    incremental.incremental_fact_refresh(
        _readings(spark, tables_dir), _maintenance(spark, tables_dir), path, INCREMENTAL_CUTOFF
    )
    return sinks.read_fact(spark, path)


# ---------------------------------------------------------------------------------------------
# Cleaned tables and upserts
# ---------------------------------------------------------------------------------------------


def silver_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned reading table and return it."""
    path = f"{run_folder(spark, 'silver_readings')}/silver_readings"
    sinks.write_parquet(quality.silver_readings(_readings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def silver_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned maintenance table and return it."""
    path = f"{run_folder(spark, 'silver_maintenance')}/silver_maintenance"
    sinks.write_parquet(quality.silver_maintenance(_maintenance(spark, tables_dir)), path)
    return spark.read.parquet(path)


def maintenance_log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge maintenance exports day by day into a current-state table; return it."""
    root = f"{run_folder(spark, 'maintenance_log_upsert')}/maintenance_current"
    table = upsert.upsert_by_export_date(spark, _maintenance(spark, tables_dir), root)
    current = table.current()
    return spark.createDataFrame([], schemas.MAINTENANCE_LOG) if current is None else current


# ---------------------------------------------------------------------------------------------
# Maintenance statistics
# ---------------------------------------------------------------------------------------------


def maintenance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven maintenance statistics over events with valid cost and downtime."""
    return maintenance.maintenance_summary(_maintenance(spark, tables_dir))


def maintenance_summary_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven maintenance statistics per factory and line."""
    return maintenance.maintenance_summary_by_line(_maintenance(spark, tables_dir))


def approx_downtime_quantiles_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of downtime per line."""
    return maintenance.approx_downtime_quantiles_by_line(_maintenance(spark, tables_dir))


def total_maintenance_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost of valid maintenance events, rounded to cents."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.total_cost())


def total_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total downtime minutes of valid maintenance events."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.total_downtime())


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid maintenance events that carry an event_id."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.count_event_ids())


def count_unplanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid maintenance events whose reason mentions 'unplanned'."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.count_unplanned())


def mean_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean downtime of valid maintenance events, rounded to 2 decimals."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.mean_downtime())


def median_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median downtime of valid maintenance events."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.median_downtime())


def stddev_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of valid downtime, rounded to 2 decimals."""
    return maintenance.valid_statistic(_maintenance(spark, tables_dir), maintenance.stddev_downtime())


def business_total_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total maintenance cost over events with a valid cost."""
    return maintenance.business_total_cost(_maintenance(spark, tables_dir))


def business_total_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total downtime over events with a valid downtime."""
    return maintenance.business_total_downtime(_maintenance(spark, tables_dir))


def business_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of maintenance rows, unfiltered."""
    return maintenance.business_event_count(_maintenance(spark, tables_dir))


def business_breakdown_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose reason is exactly 'Unplanned Breakdown'."""
    return maintenance.business_breakdown_count(_maintenance(spark, tables_dir))


def business_mean_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean downtime over events with a valid downtime."""
    return maintenance.business_mean_downtime(_maintenance(spark, tables_dir))


def business_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five maintenance business questions in one row, by SQL over a named view."""
    return maintenance.business_questions(_maintenance(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per line-day of readings."""
    return reports.reading_quality_report(_readings(spark, tables_dir))


def maintenance_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts of the maintenance log per line."""
    return reports.maintenance_quality_report(_maintenance(spark, tables_dir))


def readings_without_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator ids on readings with no roster entry, with their reading counts."""
    return reports.readings_without_roster(_readings(spark, tables_dir), _roster(spark, tables_dir))


def operator_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output, scrap rate and mean OEE per operator, with their roster record."""
    return reports.operator_performance(_readings(spark, tables_dir), _roster(spark, tables_dir))


def machine_state_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per machine state and their share of each line-day."""
    return reports.machine_state_profile(_readings(spark, tables_dir))


def unplanned_breakdown_mtbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours between unplanned breakdowns per line, on each event's latest export."""
    return reports.unplanned_breakdown_mtbf(_maintenance(spark, tables_dir))


def downtime_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line-day, readings in state Down next to maintenance events and minutes."""
    return reports.downtime_reconciliation(_readings(spark, tables_dir), _maintenance(spark, tables_dir))


def maintenance_without_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-days with maintenance but no readings, which the fact cannot carry."""
    return reports.maintenance_without_production(
        _maintenance(spark, tables_dir), _readings(spark, tables_dir)
    )


# ---------------------------------------------------------------------------------------------
# Landing lines
# ---------------------------------------------------------------------------------------------


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landing line; write typed valid rows and rejects; return the rejects."""
    use_job_settings(spark)
    lines = tables.landing_files(spark, tables_dir)
    paths = quarantine.write_quarantine(lines, run_folder(spark, "quarantine_invalid_rows"))
    return quarantine.read_rejects(spark, paths)


# ---------------------------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------------------------


def _stream_source(tables_dir: str, name: str) -> str:
    # A glob, because Spark's file stream source needs a folder or a pattern: this matches the
    # table whether it is stored as one Parquet file or as a folder of part files.
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"


def streaming_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings into the cleaned reading table and return the table."""
    use_job_settings(spark)
    work = run_folder(spark, "streaming_silver_upsert")
    query = streaming.start_silver_upsert(
        spark, _stream_source(tables_dir, "line_readings"), f"{work}/silver", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streaming.read_silver(spark, f"{work}/silver")


def streaming_shift_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings into per-shift totals over latest versions; return them."""
    use_job_settings(spark)
    work = run_folder(spark, "streaming_shift_totals")
    query = streaming.start_shift_totals(
        spark, _stream_source(tables_dir, "line_readings"), work, f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streaming.read_shift_totals(spark, work)


def streaming_maintenance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream maintenance exports into line-day totals; return the totals."""
    use_job_settings(spark)
    work = run_folder(spark, "streaming_maintenance_rollup")
    query = streaming.start_maintenance_rollup(
        spark, _stream_source(tables_dir, "maintenance_log"), work, f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streaming.read_maintenance_rollup(spark, work)


def streaming_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings into the status board of all lines; return the board."""
    use_job_settings(spark)
    work = run_folder(spark, "streaming_line_status")
    query = streaming.start_line_status(
        spark, _stream_source(tables_dir, "line_readings"), work, f"{work}/checkpoint"
    )
    query.awaitTermination()
    return streaming.read_line_status(spark, work)
