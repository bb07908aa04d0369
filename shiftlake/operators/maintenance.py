"""Maintenance statistics: the seven-figure summary and the five business questions.

Each statistic is an aggregate expression, so any combination of them runs as one scan
with partial aggregation (``count``, ``sum``, ``avg``, ``stddev_samp`` in a hash aggregate;
the exact median in an object hash aggregate whose buffer holds one count per distinct
downtime value, which stays small for integer minutes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import filter_valid_measures

# Relative accuracy parameter of the approximate quantiles: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def total_cost() -> Column:
    """Total cost, rounded half-up to cents."""
    return F.round(F.sum("cost_eur"), 2).alias("total_maintenance_cost_eur")


def total_downtime() -> Column:
    """Total downtime minutes."""
    return F.sum(F.col("downtime_min").cast("bigint")).alias("total_downtime_minutes")


def count_event_ids() -> Column:
    """Rows that carry an event_id (repeated ids count each time)."""
    return F.count("event_id").alias("total_maintenance_events")


def count_unplanned() -> Column:
    """Rows whose reason mentions 'unplanned' in any letter case."""
    return F.count_if(m.mentions_unplanned()).alias("unplanned_breakdowns")


def mean_downtime(name: str = "avg_downtime_minutes") -> Column:
    """Mean downtime, rounded half-up to 2 decimals."""
    return F.round(F.avg("downtime_min"), 2).alias(name)


def median_downtime() -> Column:
    """Exact median: the middle value, or the midpoint of the two middle values."""
    return F.median("downtime_min").cast("double").alias("median_downtime_minutes")


def stddev_downtime() -> Column:
    """Sample standard deviation (divisor n - 1); NULL for a single row."""
    return F.round(F.stddev_samp("downtime_min"), 2).alias("downtime_stddev_minutes")


def summary_columns() -> list[Column]:
    """The seven summary statistics as aggregate expressions."""
    return [
        total_cost(),
        total_downtime(),
        count_event_ids(),
        count_unplanned(),
        mean_downtime(),
        median_downtime(),
        stddev_downtime(),
    ]


def maintenance_summary(maintenance: DataFrame) -> DataFrame:
    """Seven statistics in one row over events with valid cost and downtime.

    Empty input gives zero counts and NULL for the rest.
    """
    return filter_valid_measures(maintenance).agg(*summary_columns())


def maintenance_summary_by_line(maintenance: DataFrame) -> DataFrame:
    """The seven summary statistics per factory and line (lines with a valid event only)."""
    return filter_valid_measures(maintenance).groupBy(*schemas.LINE).agg(*summary_columns())


def valid_statistic(maintenance: DataFrame, stat: Column) -> DataFrame:
    """One summary statistic, in one row, over events with valid cost and downtime."""
    return filter_valid_measures(maintenance).agg(stat)


def approx_downtime_quantiles_by_line(
    maintenance: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of valid downtime per line.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    across partitions, so a very large or skewed line never needs its values in one place.
    The results are values present in the group.
    """
    q = F.percentile_approx("downtime_min", [0.5, 0.9], accuracy)
    return (
        filter_valid_measures(maintenance)
        .groupBy(*schemas.LINE)
        .agg(F.count(F.lit(1)).alias("valid_events"), q.alias("__q"))
        .select(
            *schemas.LINE,
            "valid_events",
            F.col("__q")[0].cast("int").alias("approx_median_downtime"),
            F.col("__q")[1].cast("int").alias("approx_p90_downtime"),
        )
    )


# ---------------------------------------------------------------------------------------------
# The five business questions. Each checks only its own measure, unlike the summary.
# ---------------------------------------------------------------------------------------------


def business_total_cost(maintenance: DataFrame) -> DataFrame:
    """Question 1: total cost over events with a valid cost."""
    return maintenance.filter(m.non_negative("cost_eur")).agg(total_cost())


def business_total_downtime(maintenance: DataFrame) -> DataFrame:
    """Question 2: total downtime over events with a valid downtime."""
    return maintenance.filter(m.non_negative("downtime_min")).agg(total_downtime())


def business_event_count(maintenance: DataFrame) -> DataFrame:
    """Question 3: number of rows, unfiltered."""
    return maintenance.agg(F.count(F.lit(1)).alias("total_maintenance_events"))


def business_breakdown_count(maintenance: DataFrame) -> DataFrame:
    """Question 4: rows whose reason is exactly 'Unplanned Breakdown'."""
    return maintenance.agg(F.count_if(m.is_unplanned_breakdown()).alias("unplanned_breakdowns"))


def business_mean_downtime(maintenance: DataFrame) -> DataFrame:
    """Question 5: mean downtime over events with a valid downtime, 2 decimals."""
    return maintenance.filter(m.non_negative("downtime_min")).agg(
        mean_downtime("avg_downtime_minutes_per_event")
    )


# One statement answers all five questions from a single scan; each answer keeps its own
# filter through an aggregate FILTER clause. ``{table}`` is the name the rows are exposed under.
BUSINESS_QUESTIONS_SQL = """
SELECT
  ROUND(SUM(cost_eur) FILTER (WHERE cost_eur >= 0), 2)         AS total_maintenance_cost_eur,
  SUM(CAST(downtime_min AS BIGINT)) FILTER (WHERE downtime_min >= 0) AS total_downtime_minutes,
  COUNT(*)                                                     AS total_maintenance_events,
  COUNT_IF(reason = 'Unplanned Breakdown')                     AS unplanned_breakdowns,
  ROUND(AVG(downtime_min) FILTER (WHERE downtime_min >= 0), 2) AS avg_downtime_minutes_per_event
FROM {table}
"""


def business_questions(maintenance: DataFrame, table: str = "maintenance_events") -> DataFrame:
    """Answer the five business questions in one row by SQL over a named view."""
    maintenance.createOrReplaceTempView(table)
    spark = maintenance.sparkSession
    out = spark.sql(BUSINESS_QUESTIONS_SQL.format(table=table))
    return out.select(
        F.col("total_maintenance_cost_eur").cast("double"),
        F.col("total_downtime_minutes").cast("bigint"),
        F.col("total_maintenance_events").cast("bigint"),
        F.col("unplanned_breakdowns").cast("bigint"),
        F.col("avg_downtime_minutes_per_event").cast("double"),
    )


# The reporting job's statement: the summary plus the number of rows loaded, one scan.
SUMMARY_REPORT_SQL = """
SELECT
  COUNT(*) AS events_loaded,
  ROUND(SUM(cost_eur) FILTER (WHERE {valid}), 2)               AS total_maintenance_cost_eur,
  SUM(CAST(downtime_min AS BIGINT)) FILTER (WHERE {valid})     AS total_downtime_minutes,
  COUNT(event_id) FILTER (WHERE {valid})                       AS total_maintenance_events,
  COUNT_IF(({valid}) AND lower(reason) LIKE '%unplanned%')     AS unplanned_breakdowns,
  ROUND(AVG(downtime_min) FILTER (WHERE {valid}), 2)           AS avg_downtime_minutes,
  CAST(MEDIAN(downtime_min) FILTER (WHERE {valid}) AS DOUBLE)  AS median_downtime_minutes,
  ROUND(STDDEV_SAMP(downtime_min) FILTER (WHERE {valid}), 2)   AS downtime_stddev_minutes
FROM {table}
""".replace("{valid}", "cost_eur >= 0 AND downtime_min >= 0")


def maintenance_summary_sql(maintenance: DataFrame, table: str = "maintenance_events") -> DataFrame:
    """Rows loaded and the seven summary statistics, in one row, by SQL over a named view."""
    maintenance.createOrReplaceTempView(table)
    return maintenance.sparkSession.sql(SUMMARY_REPORT_SQL.format(table=table))
