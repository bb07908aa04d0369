"""Validation, deduplication and flagging of the raw feeds.

All operators are lazy ``DataFrame -> DataFrame`` functions that keep every column they do
not own, so they accept column subsets and compose with ``DataFrame.transform``. Flags never
drop rows; filters are plain predicates that Catalyst pushes into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m

# Distance from the mean, in sample standard deviations, beyond which a sensor value is an outlier.
OUTLIER_Z = 3.0


# ---------------------------------------------------------------------------------------------
# Key filters
# ---------------------------------------------------------------------------------------------


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows in which every column of ``columns`` is present (empty strings are kept)."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def require_reading_key(readings: DataFrame) -> DataFrame:
    """Readings with a complete natural key: timestamp, factory_id and line_id."""
    return require_not_null(readings, schemas.READING_KEY)


def require_event_id(maintenance: DataFrame) -> DataFrame:
    """Maintenance rows that carry an event_id (a missing start time does not remove a row)."""
    return require_not_null(maintenance, schemas.EVENT_KEY)


def require_operator_id(roster: DataFrame) -> DataFrame:
    """Roster rows that carry an operator_id."""
    return require_not_null(roster, schemas.OPERATOR_KEY)


def filter_valid_measures(maintenance: DataFrame) -> DataFrame:
    """Events whose cost and downtime are both present and non-negative (zero is valid)."""
    return maintenance.filter(m.valid_measures())


def match_unplanned_reason(maintenance: DataFrame) -> DataFrame:
    """Events whose reason mentions 'unplanned' in any letter case."""
    return maintenance.filter(m.mentions_unplanned())


# ---------------------------------------------------------------------------------------------
# Deduplication
# ---------------------------------------------------------------------------------------------


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by`` (descending, NULLs last).

    Spark plans ``row_number() == 1`` as a window group limit on both sides of the shuffle:
    each task keeps only its local winner per key before rows move, so even a key repeated
    millions of times (a redelivery storm) reaches the reducer as one row per map task.
    Callers choose an order that is total within a key (or under which tied rows are
    identical), which makes the survivor independent of partitioning and reruns.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    rank = "__version_rank"
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) == 1).drop(rank)


def dedup_latest_readings(readings: DataFrame) -> DataFrame:
    """One reading per natural key: latest received_at, ties broken by larger reading_seq.

    Rows sharing a reading_seq are exact redeliveries, so the choice is repeatable.
    Idempotent.
    """
    return latest_per_key(require_reading_key(readings), schemas.READING_KEY, schemas.READING_VERSION)


def dedup_readings(readings: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """One whole reading per natural key after dropping incomplete keys.

    Any row of a key is acceptable, but the choice must be stable; by default the latest
    version wins, which is the same rule as :func:`dedup_latest_readings`. Pass another
    total order through ``order_by`` if the table carries a different version column.
    """
    return latest_per_key(
        require_reading_key(readings), schemas.READING_KEY, order_by or schemas.READING_VERSION
    )


def dedup_latest_maintenance(maintenance: DataFrame) -> DataFrame:
    """The latest export of each event (rows equal in event_id and updated_at are copies)."""
    return latest_per_key(require_event_id(maintenance), schemas.EVENT_KEY, schemas.EVENT_VERSION)


def dedup_latest_roster(roster: DataFrame) -> DataFrame:
    """The latest record of each operator (rows equal in operator_id and updated_at are copies)."""
    return latest_per_key(require_operator_id(roster), schemas.OPERATOR_KEY, schemas.OPERATOR_VERSION)


# ---------------------------------------------------------------------------------------------
# Row flags
# ---------------------------------------------------------------------------------------------


def with_oee_calculated(readings: DataFrame) -> DataFrame:
    """Add oee_calculated = availability x performance x quality (missing factor = 0.0)."""
    return readings.withColumn("oee_calculated", m.oee_product())


def flag_high_performance(
    readings: DataFrame, threshold: float = m.HIGH_PERFORMANCE_THRESHOLD
) -> DataFrame:
    """Add is_high_performance: performance strictly above ``threshold``."""
    return readings.withColumn("is_high_performance", m.is_high_performance("performance", threshold))


def standardize_oee(readings: DataFrame) -> DataFrame:
    """Add oee_calculated and is_high_performance in one projection."""
    return readings.withColumns(
        {"oee_calculated": m.oee_product(), "is_high_performance": m.is_high_performance()}
    )


def with_calendar_parts(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add date, hour and day_of_week of ``ts`` (session time zone; jobs run in UTC)."""
    return readings.withColumns(m.calendar_parts(ts))


def flag_oee_mismatch(readings: DataFrame, tolerance: float = m.OEE_TOLERANCE) -> DataFrame:
    """Add oee_calculated and is_oee_mismatch (|oee - oee_calculated| > tolerance)."""
    return readings.withColumn("oee_calculated", m.oee_product()).withColumn(
        "is_oee_mismatch", m.is_oee_mismatch("oee", "oee_calculated", tolerance)
    )


def flag_negative_quantity(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add has_negative_qty: any quantity column below zero."""
    return readings.withColumn("has_negative_qty", m.any_negative(columns or schemas.QUANTITY_COLUMNS))


def flag_invalid_interval(
    events: DataFrame, start: str = "start_time", end: str = "end_time"
) -> DataFrame:
    """Add is_invalid_interval: the event ends strictly before it starts."""
    return events.withColumn("is_invalid_interval", m.ends_before_start(start, end))


def _outlier_expr(value: Column, mean: Column, stddev: Column, z: float) -> Column:
    # A NULL or NaN value, or a zero or undefined deviation, never flags.
    clean = m.nan_to_null(value)
    return F.coalesce(
        F.when(stddev > 0, F.abs(clean - mean) / stddev > F.lit(z)), F.lit(False)
    )


def _sensor_statistics(columns: list[str]) -> list[Column]:
    stats = []
    for c in columns:
        clean = m.nan_to_null(c)
        stats += [F.avg(clean).alias(f"__mean_{c}"), F.stddev_samp(clean).alias(f"__sd_{c}")]
    return stats


def outlier_statistics(readings: DataFrame, by: list[str], columns: list[str] | None = None) -> DataFrame:
    """Mean and sample deviation of ``columns`` for each group, as :func:`flag_outliers` takes them."""
    return readings.groupBy(*by).agg(*_sensor_statistics(columns or schemas.SENSOR_COLUMNS))


def flag_outliers(
    readings: DataFrame,
    columns: list[str] | None = None,
    z: float = OUTLIER_Z,
    by: list[str] | None = None,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Add is_outlier: any of ``columns`` more than ``z`` sample deviations from its mean.

    Means and deviations skip NULL and NaN. Without ``by`` they are table-wide and enter the
    row expression as one scalar subquery (a single partial/final aggregate, no join and no
    single-partition window). With ``by`` they are computed per group by a partial
    aggregate and joined back on the group columns with NULL-safe equality; the statistics
    side has one row per group, so adaptive execution broadcasts it when it is small and
    splits skewed partitions otherwise. Pass ``statistics`` (:func:`outlier_statistics`, saved and
    read back) to let Spark know that size before it shuffles any reading.
    """
    columns = columns or schemas.SENSOR_COLUMNS
    if not by:
        names = [f"__{kind}_{c}" for c in columns for kind in ("mean", "sd")]
        scalar = readings.agg(*_sensor_statistics(columns)).select(F.struct(*names)).scalar()
        # Bind the subquery's struct to one column first, so the plan evaluates it once
        # instead of once per statistic referenced.
        with_stats = readings.withColumn("__stats", scalar)
        flags = [
            _outlier_expr(
                F.col(c), F.col(f"__stats.__mean_{c}"), F.col(f"__stats.__sd_{c}"), z
            )
            for c in columns
        ]
        return with_stats.withColumn("is_outlier", reduce(lambda a, b: a | b, flags)).drop(
            "__stats"
        )

    group_stats = outlier_statistics(readings, by, columns) if statistics is None else statistics
    renamed = group_stats.select(
        *[F.col(c).alias(f"__by_{c}") for c in by],
        *[F.col(n) for n in group_stats.columns if n.startswith("__")],
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in by])
    joined = readings.join(renamed, cond, "left")
    flags = [
        _outlier_expr(F.col(c), F.col(f"__mean_{c}"), F.col(f"__sd_{c}"), z) for c in columns
    ]
    out = joined.withColumn("is_outlier", reduce(lambda a, b: a | b, flags))
    return out.drop(*renamed.columns)


# ---------------------------------------------------------------------------------------------
# Cleaned (silver) tables
# ---------------------------------------------------------------------------------------------


def silver_readings(readings: DataFrame) -> DataFrame:
    """Cleaned readings: complete key, latest version per key, calculated OEE, fast-line flag
    and calendar parts. One row per natural key."""
    return (
        dedup_latest_readings(readings)
        .transform(standardize_oee)
        .transform(with_calendar_parts)
    )


def enrich_silver_readings(readings: DataFrame) -> DataFrame:
    """The columns silver_readings adds, applied to rows that are already cleaned."""
    return readings.transform(standardize_oee).transform(with_calendar_parts)


def silver_maintenance(maintenance: DataFrame) -> DataFrame:
    """Cleaned maintenance: one current version per event, flagged for bad intervals and bad
    measures. parts_used stays as given (NULL means no parts were needed)."""
    return dedup_latest_maintenance(maintenance).withColumns(
        {"is_invalid_interval": m.ends_before_start(), "has_valid_measures": m.valid_measures()}
    )
