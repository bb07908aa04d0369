"""Unplanned breakdowns: how sensors behaved before them, and how far apart they are.

A breakdown is an event whose reason mentions 'unplanned' and whose start is known, on the
event's latest export. Neither report hands a busy line to one task: readings are first summed
over minutes and hours, and neighbouring breakdowns are found within days and then between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import dedup_latest_maintenance, dedup_latest_readings
from shiftlake.sources import sinks

MINUTE = 60_000_000
HOUR = 60 * MINUTE
#: Sensors that the history reports, with the stem of their output columns.
SENSORS = ["vibration_mm_s", "temperature_c"]


def unplanned_breakdowns(maintenance: DataFrame) -> DataFrame:
    """The latest version of each unplanned breakdown with a known start."""
    return dedup_latest_maintenance(maintenance).filter(m.mentions_unplanned() & F.col("start_time").isNotNull())


# ---------------------------------------------------------------------------------------------
# Sensors before a breakdown
# ---------------------------------------------------------------------------------------------


def _measures_of_rows() -> list[Column]:
    each = [F.count(F.lit(1)).alias("readings")]
    for c in SENSORS:
        each += [F.count(c).alias(f"n_{c}"), F.sum(c).alias(f"sum_{c}"), F.max(c).alias(f"max_{c}")]
    return each


def _measures_of_sums() -> list[Column]:
    each = [F.sum("readings").alias("readings")]
    for c in SENSORS:
        each += [F.sum(f"n_{c}").alias(f"n_{c}"), F.sum(f"sum_{c}").alias(f"sum_{c}"), F.max(f"max_{c}").alias(f"max_{c}")]
    return each


def _numbers(first: Column, end: Column) -> Column:
    # first, first + 1 ... end - 1; no numbers when end is not above first.
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _places(unit: str, numbers: Column) -> Column:
    return F.transform(numbers, lambda x: F.struct(F.lit(unit).alias("unit"), x.alias("place")))


def _up(micros: Column, unit: int) -> Column:
    return F.ceil(micros / unit)


def _down(micros: Column, unit: int) -> Column:
    return F.floor(micros / unit)


def breakdown_sensor_history(readings: DataFrame, maintenance: DataFrame, work_dir: str, hours: int = 24) -> DataFrame:
    """Per breakdown, the line's vibration and temperature in the ``hours`` before its start
    (included) up to the start (excluded), next to the line's usual means.

    A reading counts in every window that holds it. To join each reading with each such window would
    cost the product of the two on a busy line. So readings are summed over minutes and those
    over hours, and a window is put together from its whole hours, the whole minutes left at its
    ends, and single readings only in a minute that it cuts. That is at most some 140
    rows a window, however often a line reports. Breakdowns that start together share a window.

    The sums over minutes are saved in ``work_dir``, so that readings are cleaned once.
    """
    if hours < 1:
        raise ValueError("a window takes at least one hour")
    spark = readings.sparkSession
    at = F.unix_micros("timestamp")
    clean = dedup_latest_readings(readings).select(
        *schemas.LINE, at.alias("at"), _down(at, MINUTE).alias("place"), *SENSORS
    )
    saved = sinks.write_parquet(clean.groupBy(*schemas.LINE, "place").agg(*_measures_of_rows()), f"{work_dir}/minutes")
    minutes = spark.read.parquet(saved)
    per_hour = minutes.groupBy(*schemas.LINE, F.floor(F.col("place") / 60).alias("place")).agg(*_measures_of_sums())
    sums = minutes.withColumn("unit", F.lit("minute")).unionByName(per_hour.withColumn("unit", F.lit("hour")))

    breakdowns = unplanned_breakdowns(maintenance).select("event_id", *schemas.LINE, "start_time")
    windows = breakdowns.select(*schemas.LINE, "start_time").distinct()
    end = F.unix_micros("start_time")
    begin = end - hours * HOUR
    first_hour, last_hour = _up(begin, HOUR), _down(end, HOUR)
    at_ends = F.concat(_numbers(_up(begin, MINUTE), first_hour * 60), _numbers(last_hour * 60, _down(end, MINUTE)))
    pieces = windows.select("*", F.inline(F.concat(_places("hour", _numbers(first_hour, last_hour)), _places("minute", at_ends))))
    window = [*schemas.LINE, "start_time"]
    before = pieces.join(sums, [*schemas.LINE, "unit", "place"]).groupBy(*window).agg(*_measures_of_sums())

    # Minutes that a window cuts. While breakdowns are logged by the minute there are none.
    cut = windows.filter(end % MINUTE != 0)
    if not cut.isEmpty():
        places = F.explode(F.array(_down(begin, MINUTE), _down(end, MINUTE))).alias("place")
        singles = cut.select("*", begin.alias("begin"), end.alias("end"), places).join(clean, [*schemas.LINE, "place"])
        singles = singles.filter("at >= begin AND at < end").groupBy(*window).agg(*_measures_of_rows())
        before = before.unionByName(singles).groupBy(*window).agg(*_measures_of_sums())

    usual = per_hour.groupBy(*schemas.LINE).agg(*_measures_of_sums())
    usual = usual.select(*schemas.LINE, *[_mean(c).alias(f"usual_{c}") for c in SENSORS])
    joined = breakdowns.join(before, window, "left").join(usual, schemas.LINE, "left")
    return joined.select(
        "event_id",
        *schemas.LINE,
        "start_time",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings_before"),
        *[column for c in SENSORS for column in (_mean(c).alias(f"avg_{c}"), F.col(f"max_{c}"))],
        *[f"usual_{c}" for c in SENSORS],
    )


def _mean(sensor: str) -> Column:
    return F.when(F.col(f"n_{sensor}") > 0, F.col(f"sum_{sensor}") / F.col(f"n_{sensor}"))


# ---------------------------------------------------------------------------------------------
# Time between breakdowns
# ---------------------------------------------------------------------------------------------


def breakdown_gap_distribution(maintenance: DataFrame) -> DataFrame:
    """Per line, the exact median and 90th percentile of the hours between one breakdown and the next.

    Gaps inside a day come from a window over that line-day, gaps between days from each day's first
    and last start. The percentiles then take one count for each different gap of a line: gaps in
    whole minutes that add up to the time covered, so even ten years hold some 3,000 of them.
    """
    starts = unplanned_breakdowns(maintenance).groupBy(*schemas.LINE, "start_time").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.withColumn("date", m.calendar_date("start_time"))
    day = Window.partitionBy(*schemas.LINE, "date").orderBy("start_time")
    inside = starts.withColumn("since", F.lag("start_time").over(day))
    # Breakdowns that start together are 0 apart.
    together = inside.filter("n > 1").select(*schemas.LINE, F.lit(0).cast("bigint").alias("gap"), (F.col("n") - 1).alias("n"))
    inside = inside.filter(F.col("since").isNotNull()).select(*schemas.LINE, _micros_between("since", "start_time"), F.lit(1).alias("n"))
    days = starts.groupBy(*schemas.LINE, "date").agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    line = Window.partitionBy(*schemas.LINE).orderBy("date")
    # The line's first day has no day before it: its row, with no gap, counts the first breakdown.
    between = days.withColumn("since", F.lag("last").over(line)).select(*schemas.LINE, _micros_between("since", "first"), F.lit(1).alias("n"))
    gaps = reduce(DataFrame.unionByName, [together, inside, between]).groupBy(*schemas.LINE, "gap").agg(F.sum("n").alias("n"))
    hours = F.col("gap") / F.lit(float(HOUR))
    return gaps.groupBy(*schemas.LINE).agg(
        F.sum("n").cast("bigint").alias("breakdowns"),
        F.percentile(hours, 0.5, F.col("n")).alias("median_gap_hours"),
        F.percentile(hours, 0.9, F.col("n")).alias("p90_gap_hours"),
    )


def _micros_between(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).alias("gap")
