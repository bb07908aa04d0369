"""Planning of maintenance: spare parts, time under maintenance and due dates.

All of them take the latest version of each event. Where events of a line are compared with one
another, that happens within line-days first, and only a row per line-day is compared further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import dedup_latest_maintenance


def spare_part_usage(maintenance: DataFrame) -> DataFrame:
    """Per plant and spare part: units used, events that used it, unplanned ones among them, last use.

    ``parts_used`` lists parts separated by commas; a part that an event lists twice is two units
    but one event. Units are added up per event first, where the events already lie together.
    """
    events = dedup_latest_maintenance(maintenance)
    listed = events.select(
        "event_id",
        "factory_id",
        F.explode(F.split("parts_used", ",")).alias("part_id"),
        m.mentions_unplanned().alias("unplanned"),
        m.calendar_date("start_time").alias("used_on"),
    ).withColumn("part_id", F.trim("part_id"))
    per_event = listed.filter(F.col("part_id") != "").groupBy("event_id", "factory_id", "part_id", "unplanned", "used_on")
    return per_event.agg(F.count(F.lit(1)).alias("units")).groupBy("factory_id", "part_id").agg(
        F.sum("units").alias("units_used"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("unplanned").alias("unplanned_events"),
        F.max("used_on").alias("last_used"),
    )


def line_maintenance_time(maintenance: DataFrame) -> DataFrame:
    """Per UTC line-day: minutes under maintenance, where overlapping events count once.

    An event counts on each date it touches, with the part that falls on it. Events that
    start together on a line-day become one stretch, up to the latest end, before stretches are
    compared, so a line-day never holds more of them than it has different start times.
    """
    events = dedup_latest_maintenance(maintenance).filter(F.col("end_time") > F.col("start_time"))
    # The end is excluded: an event up to midnight does not touch the next date.
    last = F.to_date(F.timestamp_micros(F.unix_micros("end_time") - 1))
    days = events.select(*schemas.LINE, "start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), last)).alias("date"))
    midnight = F.unix_micros(F.col("date").cast("timestamp"))
    next_midnight = F.unix_micros(F.date_add("date", 1).cast("timestamp"))
    covered = days.select(
        *schemas.LINE_DAY,
        F.greatest(F.unix_micros("start_time"), midnight).alias("start"),
        F.least(F.unix_micros("end_time"), next_midnight).alias("end"),
    )
    stretches = covered.groupBy(*schemas.LINE_DAY, "start").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("end") - F.col("start")).alias("summed"), F.max("end").alias("end")
    )
    earlier = Window.partitionBy(*schemas.LINE_DAY).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    stretches = stretches.withColumn("alone", F.greatest(F.lit(0), F.col("end") - free_from))
    minute = F.lit(60_000_000.0)
    return stretches.groupBy(*schemas.LINE_DAY).agg(
        F.sum("events").alias("events"),
        (F.sum("summed") / minute).alias("summed_min"),
        (F.sum("alone") / minute).alias("maintenance_min"),
    )


def maintenance_due_check(maintenance: DataFrame, report_date: dt.date) -> DataFrame:
    """Per event with a next due date: whether planned maintenance of its line followed in time.

    Events with a reason that does not mention 'unplanned' are planned. The next one of a line is
    looked for on the rest of the day and then on later days, of which a line has one row each.
    """
    events = dedup_latest_maintenance(maintenance).filter(F.col("start_time").isNotNull()).select(
        "event_id", *schemas.LINE, "next_due_date", "start_time", m.calendar_date("start_time").alias("date"),
        F.when(F.col("reason").isNotNull() & ~m.mentions_unplanned(), F.col("start_time")).alias("planned_at"),
    )
    # Latest first, so that the frame grows by a row at a time and its minimum is kept up.
    backwards = Window.partitionBy(*schemas.LINE_DAY).orderBy(-F.unix_micros("start_time"))
    later_today = backwards.rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*schemas.LINE).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*schemas.LINE_DAY).agg(F.min("planned_at").alias("first_planned"))
    days = days.select(*schemas.LINE_DAY, F.min("first_planned").over(later_days).alias("after_today"))
    events = events.withColumn("today", F.min("planned_at").over(later_today)).join(days, schemas.LINE_DAY)
    events = events.filter(F.col("next_due_date").isNotNull()).withColumn("next_planned_at", F.coalesce("today", "after_today"))

    came, due, report = m.calendar_date("next_planned_at"), F.col("next_due_date"), F.lit(report_date)
    status = (
        F.when(came <= due, "on time")
        .when(came > due, "late")
        .when(due < report, "overdue")
        .otherwise("open")
    )
    days_late = F.greatest(F.datediff(F.coalesce(came, report), due), F.lit(0))
    return events.select(
        "event_id", *schemas.LINE, "next_due_date", "next_planned_at", status.alias("status"), days_late.alias("days_late")
    )
