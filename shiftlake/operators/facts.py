"""Shift roll-ups, maintenance totals and the date x factory x line x shift fact table.

The fact is one lazy plan: readings are aggregated to the shift grain (partial aggregation
before the shuffle), maintenance is aggregated to the line-day grain, and the two aggregates
are joined. Joining aggregates, never raw rows, keeps the join small and free of skew from a
busy line, and gives every shift the whole line-day's maintenance totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import latest_per_key, require_event_id, require_operator_id

MAINTENANCE_TOTALS = ["total_downtime_min", "maintenance_events", "total_maintenance_cost_eur"]

# Roster attributes carried onto a reading; the roster's home factory, line and shift are not.
ROSTER_ATTRIBUTES = [
    "name",
    "skill_level",
    "certifications",
    "team",
    "hire_date",
    "overtime_eligible",
    "hourly_rate_eur",
    "reliability_score",
]


def with_shift_date(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Re-derive ``date`` from the reading time, replacing any incoming date column."""
    return readings.withColumn("date", m.calendar_date(ts))


def _grouped(readings: DataFrame):
    return with_shift_date(readings).groupBy(*schemas.SHIFT_GRAIN)


def quantity_totals() -> list:
    """Sums of produced, scrap and defects; NULLs skipped, NULL when all are NULL."""
    return [
        F.sum("produced_qty").cast("bigint").alias("total_produced"),
        F.sum("scrap_qty").cast("bigint").alias("total_scrap"),
        F.sum("defects_count").cast("bigint").alias("total_defects"),
    ]


def zero_filled_means() -> list:
    """Unweighted means with a missing value counted as 0.0; NaN propagates."""
    return [
        F.avg(m.zero_if_null("oee")).alias("avg_oee"),
        F.avg(m.oee_product()).alias("avg_oee_calculated"),
        F.avg(m.zero_if_null("temperature_c")).alias("avg_temperature_c"),
        F.avg(m.zero_if_null("vibration_mm_s")).alias("avg_vibration_mm_s"),
        F.avg(m.zero_if_null("pressure_bar")).alias("avg_pressure_bar"),
    ]


def skip_null_means() -> list:
    """Means over present values only; the OEE product only where all factors are present."""
    return [
        F.avg("oee").alias("avg_oee"),
        F.avg(m.oee_product_if_complete()).alias("avg_oee_calculated"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("vibration_mm_s").alias("avg_vibration_mm_s"),
        F.avg("pressure_bar").alias("avg_pressure_bar"),
    ]


def oee_range() -> list:
    """Lowest and highest reported OEE, NULLs skipped (NaN ranks above every number)."""
    return [F.min("oee").alias("min_oee"), F.max("oee").alias("max_oee")]


def shift_quantity_totals(readings: DataFrame) -> DataFrame:
    """Produced, scrap and defect totals per date, factory, line and shift."""
    return _grouped(readings).agg(*quantity_totals())


def shift_zero_filled_means(readings: DataFrame) -> DataFrame:
    """Per-shift means of OEE, calculated OEE and sensors, missing values counted as zero."""
    return _grouped(readings).agg(*zero_filled_means())


def shift_means_skip_null(readings: DataFrame) -> DataFrame:
    """Per-shift means that skip missing values instead of counting them as zero."""
    return _grouped(readings).agg(*skip_null_means())


def shift_oee_range(readings: DataFrame) -> DataFrame:
    """Lowest and highest reported OEE per shift group."""
    return _grouped(readings).agg(*oee_range())


def shift_measures(readings: DataFrame) -> DataFrame:
    """All shift-level production measures of the fact in a single aggregation."""
    return _grouped(readings).agg(*quantity_totals(), *zero_filled_means(), *oee_range())


def maintenance_daily_rollup(maintenance: DataFrame) -> DataFrame:
    """Downtime, event count and cost per start date, factory and line.

    Missing downtime and cost count as 0, negatives are included, and an event that crosses
    midnight counts wholly on its start date. The event count counts non-NULL ids, so a
    repeated row counts again.
    """
    return (
        maintenance.withColumn("date", m.calendar_date("start_time"))
        .groupBy(*schemas.LINE_DAY)
        .agg(
            F.sum(F.coalesce(F.col("downtime_min").cast("bigint"), F.lit(0))).alias("total_downtime_min"),
            F.count("event_id").alias("maintenance_events"),
            F.sum(m.zero_if_null("cost_eur")).alias("total_maintenance_cost_eur"),
        )
    )


def shift_maintenance_attribution(maintenance: DataFrame) -> DataFrame:
    """Maintenance charged to the shift in which each event starts.

    Unlike the fact's line-day totals, these are additive across the shifts of a day: the
    shifts of a line-day sum to :func:`maintenance_daily_rollup` over the same rows.
    """
    events = maintenance.filter(F.col("event_id").isNotNull() & F.col("start_time").isNotNull())
    return (
        events.withColumns(
            {"date": m.calendar_date("start_time"), "shift": m.shift_of_hour(F.hour("start_time"))}
        )
        .groupBy(*schemas.SHIFT_GRAIN)
        .agg(
            F.sum(F.coalesce(F.col("downtime_min").cast("bigint"), F.lit(0))).alias("total_downtime_min"),
            F.count(F.lit(1)).alias("maintenance_events"),
            F.sum(m.zero_if_null("cost_eur")).alias("total_maintenance_cost_eur"),
        )
    )


def attach_maintenance(shift_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Give every shift row its line-day's maintenance totals, 0 when there are none.

    The same totals repeat on every shift of a line-day, so these three columns are not
    additive across shifts; use :func:`maintenance_daily_rollup` for true totals.
    """
    joined = shift_rows.join(daily, on=schemas.LINE_DAY, how="left")
    return joined.withColumns(
        {
            "total_downtime_min": F.coalesce("total_downtime_min", F.lit(0).cast("bigint")),
            "maintenance_events": F.coalesce("maintenance_events", F.lit(0).cast("bigint")),
            "total_maintenance_cost_eur": F.coalesce("total_maintenance_cost_eur", F.lit(0.0)),
        }
    )


def with_shift_kpis(df: DataFrame) -> DataFrame:
    """Add scrap_rate and efficiency_score from the shift totals and reported OEE."""
    return df.withColumn("scrap_rate", m.scrap_rate()).withColumn("efficiency_score", m.efficiency_score())


def shift_kpis(readings: DataFrame) -> DataFrame:
    """Totals, mean reported OEE and the two KPIs per shift group."""
    return _grouped(readings).agg(
        F.sum("produced_qty").cast("bigint").alias("total_produced"),
        F.sum("scrap_qty").cast("bigint").alias("total_scrap"),
        F.avg(m.zero_if_null("oee")).alias("avg_oee"),
    ).transform(with_shift_kpis)


def fact_projection(df: DataFrame) -> DataFrame:
    """Fix the 19 fact columns, their order and their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACT.fields])


def enrich_with_roster(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join of readings to roster attributes on operator_id.

    Unmatched readings keep NULL attributes; a repeated roster id multiplies its readings,
    so pass a deduplicated roster (see :func:`latest_roster`) where totals matter. The
    roster's own factory, line and shift are not carried. Spark broadcasts the roster when
    its size estimate is under the broadcast threshold, and adaptive execution re-checks
    that with runtime sizes.
    """
    attributes = [c for c in ROSTER_ATTRIBUTES if c in roster.columns]
    right = roster.filter(F.col("operator_id").isNotNull()).select("operator_id", *attributes)
    return readings.join(right, on="operator_id", how="left")


def latest_roster(roster: DataFrame) -> DataFrame:
    """One roster row per operator: the latest record."""
    return latest_per_key(require_operator_id(roster), schemas.OPERATOR_KEY, schemas.OPERATOR_VERSION)


def shift_fact_measures(
    readings: DataFrame,
    maintenance: DataFrame,
    roster: DataFrame | None = None,
    extra_measures: list | None = None,
) -> DataFrame:
    """The fact's rows before its final projection, with any ``extra_measures`` aggregated
    per shift group alongside the fact's own (see :func:`build_shift_fact`)."""
    if roster is not None:
        readings = enrich_with_roster(readings, latest_roster(roster))
    measures = _grouped(readings).agg(
        *quantity_totals(), *zero_filled_means(), *oee_range(), *(extra_measures or [])
    )
    daily = maintenance_daily_rollup(require_event_id(maintenance))
    return attach_maintenance(measures, daily).transform(with_shift_kpis)


def build_shift_fact(
    readings: DataFrame, maintenance: DataFrame, roster: DataFrame | None = None
) -> DataFrame:
    """Roll readings up to date x factory x line x shift with maintenance totals and KPIs.

    Readings are taken as given (clean them first for the published fact); NULL key parts
    form their own groups and never match maintenance. Maintenance rows without an event_id
    are ignored; repeated rows count again. Line-days with maintenance but no readings are
    lost (see the maintenance_without_production report).

    ``roster`` is optional and normally omitted: the fact carries no roster column, so the
    join cannot change a value, and Spark cannot drop it on its own because it does not know
    the roster is unique per operator. When given it is reduced to one row per operator
    first, so readings are never multiplied.
    """
    return fact_projection(shift_fact_measures(readings, maintenance, roster))


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in grain order (ascending, NULLs first)."""
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in schemas.SHIFT_GRAIN]).limit(n)
