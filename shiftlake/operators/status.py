"""What each line is doing now, since when, on which order, and what it made today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas


def line_day_states(readings: DataFrame) -> DataFrame:
    """How each line-day of deduplicated readings (with their ``date``) ended.

    ``run_since`` is where the run of the last state began within the day, and ``one_run`` says that
    it filled all of the day's readings, so that it may have begun earlier. A missing state is one too.
    """
    day = Window.partitionBy(*schemas.LINE_DAY).orderBy("timestamp")
    began = F.lag("timestamp").over(day).isNull() | ~F.col("machine_state").eqNullSafe(F.lag("machine_state").over(day))
    return readings.withColumn("began", began).groupBy(*schemas.LINE_DAY).agg(
        F.max("timestamp").alias("last_reading_at"),
        F.max_by("machine_state", "timestamp").alias("machine_state"),
        F.max_by("order_id", "timestamp").alias("order_id"),
        F.sum("produced_qty").alias("produced"),
        F.max(F.when(F.col("began"), F.col("timestamp"))).alias("run_since"),
        (F.count_if("began") == 1).alias("one_run"),
    )


def line_status(days: DataFrame) -> DataFrame:
    """One row per line from its :func:`line_day_states`: the last state and when its run began.

    The run began on the last day whose final run did not carry over from the day before it.
    """
    line = Window.partitionBy(*schemas.LINE).orderBy("date")
    before = F.lag(F.struct("machine_state")).over(line)
    carried = F.col("one_run") & before.isNotNull() & before["machine_state"].eqNullSafe(F.col("machine_state"))
    return days.withColumn("carried", carried).groupBy(*schemas.LINE).agg(
        F.max("last_reading_at").alias("last_reading_at"),
        F.max_by("machine_state", "date").alias("machine_state"),
        F.max_by("order_id", "date").alias("order_id"),
        F.max_by("run_since", F.when(~F.col("carried"), F.col("date"))).alias("state_since"),
        F.max_by("produced", "date").alias("produced_today"),
    )
