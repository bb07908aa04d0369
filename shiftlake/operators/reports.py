"""Data-quality and reconciliation reports over the raw and published tables.

Counts that involve "rows minus distinct keys" are computed in two aggregation levels: first
per key (partial aggregation before the shuffle, no skew because natural keys are fine
grained), then per report group over the much smaller per-key rows. No group's raw rows are
ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import (
    dedup_latest_maintenance,
    dedup_latest_readings,
    dedup_latest_roster,
    require_event_id,
    require_reading_key,
)


def _flag_count(flag) -> F.Column:
    return F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per UTC line-day of readings with a complete key: rows, duplicate rows (rows minus
    distinct natural keys), fast, OEE-mismatched, negative-quantity and missing-OEE rows."""
    per_key = (
        require_reading_key(readings)
        .withColumn("date", m.calendar_date("timestamp"))
        .groupBy("date", *schemas.READING_KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            _flag_count(m.is_high_performance()).alias("hp"),
            _flag_count(F.col("oee").isNotNull() & m.is_oee_mismatch("oee", m.oee_product())).alias("mm"),
            _flag_count(m.any_negative(schemas.QUANTITY_COLUMNS)).alias("neg"),
            _flag_count(F.col("oee").isNull()).alias("nulloee"),
        )
    )
    return per_key.groupBy(*schemas.LINE_DAY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"),
        F.sum("hp").cast("bigint").alias("high_performance_rows"),
        F.sum("mm").cast("bigint").alias("oee_mismatch_rows"),
        F.sum("neg").cast("bigint").alias("negative_qty_rows"),
        F.sum("nulloee").cast("bigint").alias("null_oee_rows"),
    )


def maintenance_quality_report(maintenance: DataFrame) -> DataFrame:
    """Per factory and line over all maintenance rows: missing ids, repeated ids (rows with an
    id minus distinct ids), bad intervals, and negative or missing downtime and cost."""
    per_id = maintenance.groupBy(*schemas.LINE, "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        _flag_count(m.ends_before_start()).alias("bad_interval"),
        _flag_count(F.col("downtime_min") < 0).alias("neg_dt"),
        _flag_count(F.col("downtime_min").isNull()).alias("null_dt"),
        _flag_count(F.col("cost_eur") < 0).alias("neg_cost"),
        _flag_count(F.col("cost_eur").isNull()).alias("null_cost"),
    )
    has_id = F.col("event_id").isNotNull()
    return per_id.groupBy(*schemas.LINE).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(~has_id, F.col("n")).otherwise(0)).cast("bigint").alias("null_event_id_rows"),
        F.sum(F.when(has_id, F.col("n") - 1).otherwise(0)).cast("bigint").alias("repeated_id_rows"),
        F.sum("bad_interval").cast("bigint").alias("invalid_interval_rows"),
        F.sum("neg_dt").cast("bigint").alias("negative_downtime_rows"),
        F.sum("null_dt").cast("bigint").alias("null_downtime_rows"),
        F.sum("neg_cost").cast("bigint").alias("negative_cost_rows"),
        F.sum("null_cost").cast("bigint").alias("null_cost_rows"),
    )


def readings_without_roster(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Operator ids on readings that match no roster entry, with how many readings carry each.

    Readings are counted per operator first (partial aggregation absorbs a busy operator),
    then the small per-operator result is anti-joined to the roster's ids.
    """
    counts = (
        readings.filter(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    known = roster.filter(F.col("operator_id").isNotNull()).select("operator_id")
    return counts.join(known, on="operator_id", how="left_anti")


def maintenance_without_production(maintenance: DataFrame, readings: DataFrame) -> DataFrame:
    """Line-days with maintenance (id and start present) but no reading with a complete key:
    the maintenance the shift fact cannot carry."""
    events = (
        maintenance.filter(F.col("event_id").isNotNull() & F.col("start_time").isNotNull())
        .withColumn("date", m.calendar_date("start_time"))
        .groupBy(*schemas.LINE_DAY)
        .agg(
            F.count(F.lit(1)).alias("maintenance_events"),
            F.sum(F.coalesce(F.col("downtime_min").cast("bigint"), F.lit(0))).alias("total_downtime_min"),
            F.sum(m.zero_if_null("cost_eur")).alias("total_maintenance_cost_eur"),
        )
    )
    produced = (
        require_reading_key(readings)
        .select(m.calendar_date("timestamp").alias("date"), *schemas.LINE)
        .distinct()
    )
    return events.join(produced, on=schemas.LINE_DAY, how="left_anti")


def maintenance_overcount_check(fact: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per line-day of the fact: shift rows, the fact's summed event counts and the true event
    count. The fact repeats line-day totals on each shift, so
    fact_events_sum = shift_rows x true_events."""
    per_day = fact.groupBy(*schemas.LINE_DAY).agg(
        F.count(F.lit(1)).alias("shift_rows"),
        F.sum("maintenance_events").cast("bigint").alias("fact_events_sum"),
    )
    true_events = (
        require_event_id(maintenance)
        .withColumn("date", m.calendar_date("start_time"))
        .groupBy(*schemas.LINE_DAY)
        .agg(F.count(F.lit(1)).alias("true_events"))
    )
    return per_day.join(true_events, on=schemas.LINE_DAY, how="left").withColumn(
        "true_events", F.coalesce("true_events", F.lit(0).cast("bigint"))
    )


def operator_performance(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Per operator on the cleaned readings: readings run, units produced and scrapped, scrap
    rate, mean reported OEE (missing values skipped) and fast-line readings, with the
    operator's latest roster record (name, team, skill level; NULL when not on the roster).

    Readings are aggregated per operator first, with partial aggregation absorbing a busy
    operator, and only then joined to the one-row-per-operator roster.
    """
    per_operator = (
        dedup_latest_readings(readings)
        .filter(F.col("operator_id").isNotNull())
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("produced_qty").cast("bigint").alias("total_produced"),
            F.sum("scrap_qty").cast("bigint").alias("total_scrap"),
            F.avg("oee").alias("avg_oee"),
            _flag_count(m.is_high_performance()).alias("high_performance_rows"),
        )
        .withColumn("scrap_rate", m.scrap_rate())
    )
    people = dedup_latest_roster(roster).select("operator_id", "name", "team", "skill_level")
    return per_operator.join(people, on="operator_id", how="left").select(
        "operator_id", "name", "team", "skill_level", "readings", "total_produced",
        "total_scrap", "scrap_rate", "avg_oee", "high_performance_rows",
    )


def machine_state_profile(readings: DataFrame) -> DataFrame:
    """Per UTC line-day of the cleaned readings and machine state: readings in that state and
    their share of the line-day's readings (a missing state is its own group).

    The share's denominator is a window over the aggregated rows of a line-day (at most a
    handful of states each), never over raw readings.
    """
    per_state = (
        dedup_latest_readings(readings)
        .withColumn("date", m.calendar_date("timestamp"))
        .groupBy(*schemas.LINE_DAY, "machine_state")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    day = Window.partitionBy(*schemas.LINE_DAY)
    return per_state.withColumn(
        "share_of_day", F.col("readings") / F.sum("readings").over(day)
    )


def unplanned_breakdown_mtbf(maintenance: DataFrame) -> DataFrame:
    """Mean time between unplanned breakdowns per line, on each event's latest export.

    An unplanned breakdown is an event whose reason mentions 'unplanned' in any case and
    whose start is known. The mean gap between consecutive breakdowns equals
    (last start - first start) / (count - 1), so it is an aggregate with partial aggregation
    rather than a window that would gather a busy line's events into one task. NULL for a
    line with a single breakdown.
    """
    events = dedup_latest_maintenance(maintenance).filter(
        m.mentions_unplanned() & F.col("start_time").isNotNull()
    )
    per_line = events.groupBy(*schemas.LINE).agg(
        F.count(F.lit(1)).alias("unplanned_breakdowns"),
        F.min("start_time").alias("first_breakdown"),
        F.max("start_time").alias("last_breakdown"),
    )
    span_hours = (
        F.unix_micros(F.col("last_breakdown")) - F.unix_micros(F.col("first_breakdown"))
    ) / F.lit(3_600_000_000.0)
    return per_line.withColumn(
        "mean_hours_between",
        F.when(F.col("unplanned_breakdowns") > 1, span_hours / (F.col("unplanned_breakdowns") - 1)),
    )


def downtime_reconciliation(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per UTC line-day, readings reported in state Down next to the maintenance log.

    Cleaned readings give the line-day's readings and those in state 'Down'; maintenance
    rows with an event_id and a start give the events and downtime minutes charged to that
    start date (missing minutes as 0). A full outer join of the two line-day aggregates keeps
    days seen by only one side: down readings with no maintenance point at downtime the
    maintenance system never recorded, maintenance without readings at lines not reporting.
    """
    produced = (
        dedup_latest_readings(readings)
        .withColumn("date", m.calendar_date("timestamp"))
        .groupBy(*schemas.LINE_DAY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _flag_count(F.col("machine_state") == F.lit("Down")).alias("down_readings"),
        )
    )
    maintained = (
        maintenance.filter(F.col("event_id").isNotNull() & F.col("start_time").isNotNull())
        .withColumn("date", m.calendar_date("start_time"))
        .groupBy(*schemas.LINE_DAY)
        .agg(
            F.count(F.lit(1)).alias("maintenance_events"),
            F.sum(F.coalesce(F.col("downtime_min").cast("bigint"), F.lit(0))).alias("maintenance_downtime_min"),
        )
    )
    joined = produced.join(maintained, on=schemas.LINE_DAY, how="full_outer")
    return joined.select(
        *schemas.LINE_DAY,
        F.coalesce("readings", F.lit(0).cast("bigint")).alias("readings"),
        F.coalesce("down_readings", F.lit(0).cast("bigint")).alias("down_readings"),
        F.coalesce("maintenance_events", F.lit(0).cast("bigint")).alias("maintenance_events"),
        F.coalesce("maintenance_downtime_min", F.lit(0).cast("bigint")).alias("maintenance_downtime_min"),
    )
