"""Reports on how lines, plants, products and work orders perform.

All of them take the latest version of each reading. Raw readings only ever go through partial
aggregation; windows run over the aggregated rows, of which a line or product has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.facts import with_shift_date
from shiftlake.operators.quality import dedup_latest_maintenance, dedup_latest_readings, require_reading_key


def shift_oee_trend(readings: DataFrame, days: int = 7) -> DataFrame:
    """Each shift's mean OEE next to the mean of the same line and shift over the ``days`` before.

    The baseline goes by the calendar: a date without readings is left out, not replaced by an earlier
    one. An index below 1 marks a shift that did worse than usual.
    """
    shifts = with_shift_date(dedup_latest_readings(readings)).groupBy(*schemas.SHIFT_GRAIN)
    shifts = shifts.agg(F.avg(m.zero_if_null("oee")).alias("avg_oee"))
    before = Window.partitionBy(*schemas.LINE, "shift").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    baseline = F.col("baseline_oee")
    return shifts.withColumn("baseline_oee", F.avg("avg_oee").over(before)).withColumn(
        "oee_index", F.when(baseline != 0, F.col("avg_oee") / baseline)
    )


def oee_loss_breakdown(readings: DataFrame) -> DataFrame:
    """Per line, what keeps its OEE below 1: stops, slow running, bad quality or missing sensor data.

    The calculated OEE and the four losses add up to 1. A reading that lacks a factor (NULL or NaN)
    is lost to missing data as a whole. Lines that run faster than planned have a negative
    performance loss.
    """
    a, p, q = (m.nan_to_null(c) for c in ("availability", "performance", "quality"))
    complete = a.isNotNull() & p.isNotNull() & q.isNotNull()

    def mean(value: Column, name: str) -> Column:
        return F.avg(F.when(complete, value).otherwise(0.0)).alias(name)

    return dedup_latest_readings(readings).groupBy(*schemas.LINE).agg(
        F.count(F.lit(1)).alias("readings"),
        mean(a * p * q, "calculated_oee"),
        mean(1 - a, "availability_loss"),
        mean(a * (1 - p), "performance_loss"),
        mean(a * p * (1 - q), "quality_loss"),
        F.avg(F.when(complete, 0.0).otherwise(1.0)).alias("missing_data_loss"),
    )


def defect_pareto(readings: DataFrame) -> DataFrame:
    """Defect types of each product from the most frequent on, with their share and running share.

    Types with equally many defects are ranked by name, a missing name last.
    """
    counted = dedup_latest_readings(readings).filter(F.col("defects_count") > 0)
    types = counted.groupBy("product_id", "defect_type").agg(F.sum("defects_count").cast("bigint").alias("defects"))
    product = Window.partitionBy("product_id")
    ranked = product.orderBy(F.desc("defects"), F.asc_nulls_last("defect_type"))
    total = F.sum("defects").over(product)
    return types.select(
        "*",
        F.row_number().over(ranked).alias("defect_rank"),
        (F.col("defects") / total).alias("share"),
        (F.sum("defects").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) / total).alias("cumulative_share"),
    )


def work_order_fulfilment(readings: DataFrame) -> DataFrame:
    """Per work order, the plan made in good quality, energy use, time span, product and latest status.

    Product and status are each the last value given, so a reading that lacks one of them does not
    hide what an earlier reading said.
    """
    order = F.struct("timestamp", "reading_seq")

    def last_given(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name)

    def total(name: str, alias: str) -> Column:
        return F.sum(name).alias(alias)

    orders = dedup_latest_readings(readings).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        last_given("product_id"),
        last_given("workorder_status"),
        F.min("timestamp").alias("first_reading_at"),
        F.max("timestamp").alias("last_reading_at"),
        total("planned_qty", "total_planned"),
        total("produced_qty", "total_produced"),
        total("scrap_qty", "total_scrap"),
        total("energy_kwh", "total_energy_kwh"),
    )
    good = F.col("total_produced") - F.col("total_scrap")
    return orders.withColumn("fulfilment", F.when(F.col("total_planned") > 0, good / F.col("total_planned")))


def line_day_energy(readings: DataFrame) -> DataFrame:
    """Energy per good unit of each line and day, the line's median day, and the energy used beyond it.

    Only readings that give energy and both quantities count, so that a missing value shifts neither
    side; those with a negative quantity (counter resets) are left out. Idle readings count, since
    their energy makes nothing. A day without good units has no figure per unit, and all its energy
    is excess. A line that never made a good unit has no usual figure and no excess.
    """
    measured = m.nan_to_null("energy_kwh").isNotNull() & (F.col("produced_qty") >= 0) & (F.col("scrap_qty") >= 0)
    days = dedup_latest_readings(readings).filter(measured).groupBy(m.calendar_date("timestamp").alias("date"), *schemas.LINE)
    days = days.agg(F.sum("energy_kwh").alias("energy_kwh"), F.sum(F.col("produced_qty") - F.col("scrap_qty")).alias("good_units"))
    energy, good = F.col("energy_kwh"), F.col("good_units")
    figures = days.withColumn("kwh_per_unit", F.when(good > 0, energy / good))
    usual = F.median("kwh_per_unit").over(Window.partitionBy(*schemas.LINE))
    return figures.withColumn("usual_kwh_per_unit", usual).withColumn(
        "excess_kwh", energy - F.greatest(good, F.lit(0)) * F.col("usual_kwh_per_unit")
    )


def weekly_plant_report(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Production, scrap, OEE and maintenance per plant and week, with a row for the company.

    The company row of a week has no factory_id. Readings and events are summed per plant first, so
    that grouping sets add only these few rows up to the company. Events without an id or a start are
    left out, and those that repeat count once.
    """
    def week(ts: str) -> Column:
        return F.trunc(m.calendar_date(ts), "week").alias("week_start")

    by_plant = ["week_start", "factory_id"]
    produced = dedup_latest_readings(readings).groupBy(week("timestamp"), "factory_id").agg(
        F.sum("produced_qty").alias("produced"),
        F.sum("scrap_qty").alias("scrap"),
        F.sum(m.zero_if_null("oee")).alias("oee"),
        F.count(F.lit(1)).alias("readings"),
    )
    started = dedup_latest_maintenance(maintenance.filter(F.col("start_time").isNotNull()))
    maintained = started.groupBy(week("start_time"), "factory_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("downtime_min").alias("downtime"),
        F.sum("cost_eur").alias("cost"),
    )
    plants = produced.join(maintained, by_plant, "full_outer")
    week_col, factory = F.col("week_start"), F.col("factory_id")
    zero = F.lit(0).cast("bigint")
    return plants.groupingSets([[week_col, factory], [week_col]], week_col, factory).agg(
        F.sum("produced").alias("total_produced"),
        F.sum("scrap").alias("total_scrap"),
        (F.sum("oee") / F.sum("readings")).alias("avg_oee"),
        m.scrap_rate(F.sum("scrap"), F.sum("produced")).alias("scrap_rate"),
        F.coalesce(F.sum("events"), zero).alias("maintenance_events"),
        F.coalesce(F.sum("downtime"), zero).alias("total_downtime_min"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_maintenance_cost_eur"),
    )


_RESTATED = ["shift", "produced_qty", "scrap_qty", "oee"]


def fact_restatements(readings: DataFrame, known_after_hours: int = 30) -> DataFrame:
    """Shift figures as known the next morning next to the final ones, with what changed them.

    Published figures take the readings received until ``known_after_hours`` after the start of their
    UTC date (by default 06:00 the next day). Both versions of a reading come from one aggregation
    per key. They are then counted apart, since a correction may move a reading to another shift.
    """
    complete = require_reading_key(readings)
    version = F.struct("received_at", "reading_seq", *_RESTATED)
    deadline = F.unix_micros(F.date_trunc("day", "timestamp")) + known_after_hours * 3_600_000_000
    states = complete.groupBy(*schemas.READING_KEY).agg(
        F.max(version).alias("final"),
        F.max(F.when(F.unix_micros("received_at") < deadline, version)).alias("published"),
    )
    late = F.col("published").isNull()
    corrected = ~late & (F.col("published.reading_seq") != F.col("final.reading_seq"))
    either = F.array(
        F.struct(F.lit(True).alias("is_final"), F.col("final").alias("row"), late.alias("late"), corrected.alias("corrected")),
        F.struct(F.lit(False).alias("is_final"), F.col("published").alias("row"), F.lit(False).alias("late"), F.lit(False).alias("corrected")),
    )
    rows = states.select(m.calendar_date("timestamp").alias("date"), *schemas.LINE, F.inline(either))
    rows = rows.filter(F.col("row").isNotNull()).select("date", *schemas.LINE, "is_final", "late", "corrected", "row.*")

    def per_state(aggregate, value: Column, name: str) -> list[Column]:
        published = F.when(~F.col("is_final"), value)
        return [aggregate(published).alias(f"published_{name}"), aggregate(F.when(F.col("is_final"), value)).alias(f"final_{name}")]

    return rows.groupBy(*schemas.SHIFT_GRAIN).agg(
        *per_state(F.sum, F.col("produced_qty"), "produced"),
        *per_state(F.sum, F.col("scrap_qty"), "scrap"),
        *per_state(F.avg, m.zero_if_null("oee"), "avg_oee"),
        F.count_if("late").alias("late_readings"),
        F.count_if("corrected").alias("corrected_readings"),
    )
