"""Stoppages: unbroken runs of readings in which a line does not run.

A run can last for months, and a busy line holds a large share of all readings, so a line is never
handed to one task. Runs are found within time slices; only the first and the last run of a slice
can continue beyond it, and these few are then joined over the whole line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.operators.quality import dedup_latest_readings

RUNNING = "Running"
DOWN = "Down"


def _runs_in_slices(readings: DataFrame, slice_hours: int) -> DataFrame:
    # Runs of stopped or running readings within each slice, with the start of the slice's next run.
    place = F.floor(F.unix_seconds("timestamp") / (slice_hours * 3600)).alias("slice")
    rows = readings.select(
        *schemas.LINE, place, "timestamp", (F.col("machine_state") != RUNNING).alias("stopped"), "machine_state", "downtime_reason"
    )
    by_slice = [*schemas.LINE, "slice"]
    in_time = Window.partitionBy(*by_slice).orderBy("timestamp")
    before = F.lag("stopped").over(in_time)
    rows = rows.withColumn("turn", (before.isNull() | (before != F.col("stopped"))).cast("int"))
    rows = rows.withColumn("run", F.sum("turn").over(in_time))
    reason = F.when(F.col("downtime_reason").isNotNull(), F.struct("timestamp", "downtime_reason"))
    runs = rows.groupBy(*by_slice, "run", "stopped").agg(
        F.min("timestamp").alias("stopped_at"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("machine_state") == DOWN).alias("down_readings"),
        F.min(reason).alias("reason"),
    )
    next_run = F.lead("stopped_at").over(Window.partitionBy(*by_slice).orderBy("run"))
    return runs.withColumn("resumed_at", next_run)


def line_stoppage_log(readings: DataFrame, slice_hours: int = 1) -> DataFrame:
    """One row per stoppage: when the line stopped, when it ran again, for how long and why.

    Takes the latest version of each reading and skips those without a machine state. A stoppage ends
    with the line's next running reading, however much later; one that has not ended has neither an
    end nor a duration. The reason is that of its first reading that gives one. ``slice_hours``
    sets how much of a line one task looks at; the result does not depend on it.
    """
    known = dedup_latest_readings(readings).filter(F.col("machine_state").isNotNull())
    runs = _runs_in_slices(known, slice_hours)
    first, last = F.col("run") == 1, F.col("resumed_at").isNull()
    columns = [*schemas.LINE, "stopped_at", "resumed_at", "readings", "down_readings", "reason"]
    within = runs.filter("stopped").filter(~first & ~last).select(*columns)

    # At most two runs for each slice of a line remain. A stopped run that opens its slice goes on
    # with the one that closed the slice before, if that was stopped too.
    line = Window.partitionBy(*schemas.LINE).orderBy("stopped_at")
    edges = runs.filter(first | last).withColumns(
        {
            "resumed_at": F.coalesce("resumed_at", F.lead("stopped_at").over(line)),
            "goes_on": first & F.col("stopped") & F.coalesce(F.lag("stopped").over(line), F.lit(False)),
        }
    )
    edges = edges.withColumn("stoppage", F.count_if(~F.col("goes_on")).over(line)).filter("stopped")
    joined = edges.groupBy(*schemas.LINE, "stoppage").agg(
        F.min("stopped_at").alias("first_stopped_at"),
        F.max_by("resumed_at", "stopped_at").alias("resumed_at"),
        F.sum("readings").alias("readings"),
        F.sum("down_readings").alias("down_readings"),
        F.min("reason").alias("reason"),
    )
    stoppages = within.unionByName(joined.withColumnRenamed("first_stopped_at", "stopped_at").select(*columns))
    minutes = (F.unix_micros("resumed_at") - F.unix_micros("stopped_at")) / F.lit(60_000_000.0)
    return stoppages.select(
        *schemas.LINE,
        "stopped_at",
        "resumed_at",
        minutes.alias("duration_min"),
        "readings",
        "down_readings",
        F.col("reason.downtime_reason").alias("downtime_reason"),
    )
