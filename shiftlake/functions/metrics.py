"""Column expressions for the factory metrics.

Every function returns a Spark ``Column`` built from built-in functions, so it stays inside
whole-stage code generation and can be used in ``select``, ``withColumns``, ``filter`` or
``agg`` alike. Spark orders NaN above every number and treats NaN = NaN as true; the
predicates below rely on that, so a NaN performance counts as "above the threshold".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A fast line: performance strictly above this factor.
HIGH_PERFORMANCE_THRESHOLD = 1.2
# Reported and recomputed OEE may differ by this much before a reading is flagged.
OEE_TOLERANCE = 0.01
# The exact reason text of business question 4.
UNPLANNED_BREAKDOWN = "Unplanned Breakdown"
# Substring, matched case-insensitively, that marks an unplanned stop.
UNPLANNED_WORD = "unplanned"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: ColumnOrName) -> Column:
    """The value, or 0.0 when it is missing. NaN is not missing and passes through."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def oee_product(
    availability: ColumnOrName = "availability",
    performance: ColumnOrName = "performance",
    quality: ColumnOrName = "quality",
) -> Column:
    """availability x performance x quality, a missing factor counting as 0.0; not capped."""
    return zero_if_null(availability) * zero_if_null(performance) * zero_if_null(quality)


def oee_product_if_complete(
    availability: ColumnOrName = "availability",
    performance: ColumnOrName = "performance",
    quality: ColumnOrName = "quality",
) -> Column:
    """The OEE product when all three factors are present, else NULL."""
    a, p, q = _col(availability), _col(performance), _col(quality)
    return F.when(a.isNotNull() & p.isNotNull() & q.isNotNull(), a * p * q)


def above(c: ColumnOrName, threshold: float) -> Column:
    """True when the value is strictly above ``threshold`` (NaN included), false on NULL."""
    return F.coalesce(_col(c) > F.lit(threshold), F.lit(False))


def is_high_performance(
    performance: ColumnOrName = "performance", threshold: float = HIGH_PERFORMANCE_THRESHOLD
) -> Column:
    """Fast-line flag: performance strictly above ``threshold`` (NaN counts, NULL does not)."""
    return above(performance, threshold)


def is_oee_mismatch(
    oee: ColumnOrName = "oee",
    calculated: ColumnOrName = "oee_calculated",
    tolerance: float = OEE_TOLERANCE,
) -> Column:
    """|reported - recomputed| above ``tolerance``; false when the reported OEE is missing."""
    return above(F.abs(_col(oee) - _col(calculated)), tolerance)


def any_negative(columns: list[str]) -> Column:
    """True when any of ``columns`` is below zero; missing values are ignored."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def ends_before_start(start: ColumnOrName = "start_time", end: ColumnOrName = "end_time") -> Column:
    """An interval that ends strictly before it starts; false when either end is missing."""
    return F.coalesce(_col(end) < _col(start), F.lit(False))


def valid_measures(cost: ColumnOrName = "cost_eur", downtime: ColumnOrName = "downtime_min") -> Column:
    """Both cost and downtime present and non-negative."""
    return F.coalesce((_col(cost) >= 0) & (_col(downtime) >= 0), F.lit(False))


def non_negative(c: ColumnOrName) -> Column:
    """Present and at least zero."""
    return F.coalesce(_col(c) >= 0, F.lit(False))


def mentions_unplanned(reason: ColumnOrName = "reason") -> Column:
    """The reason contains 'unplanned' in any letter case; NULL never matches."""
    return F.coalesce(F.lower(_col(reason)).contains(UNPLANNED_WORD), F.lit(False))


def is_unplanned_breakdown(reason: ColumnOrName = "reason") -> Column:
    """The reason is exactly 'Unplanned Breakdown' (case, spaces and suffixes matter)."""
    return F.coalesce(_col(reason) == F.lit(UNPLANNED_BREAKDOWN), F.lit(False))


def calendar_date(ts: ColumnOrName = "timestamp") -> Column:
    """Calendar date of a timestamp in the session time zone (the jobs run in UTC)."""
    return F.to_date(_col(ts))


def calendar_parts(ts: ColumnOrName = "timestamp") -> dict[str, Column]:
    """date, hour (0-23) and day_of_week (1 = Sunday ... 7 = Saturday) of a timestamp."""
    t = _col(ts)
    return {"date": F.to_date(t), "hour": F.hour(t), "day_of_week": F.dayofweek(t)}


def shift_of_hour(hour: ColumnOrName) -> Column:
    """Shift by clock hour: 06-13 Shift-1, 14-21 Shift-2, otherwise Shift-3."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 6) & (h < 14), F.lit("Shift-1"))
        .when((h >= 14) & (h < 22), F.lit("Shift-2"))
        .otherwise(F.lit("Shift-3"))
    )


def scrap_rate(total_scrap: ColumnOrName = "total_scrap", total_produced: ColumnOrName = "total_produced") -> Column:
    """Scrap over production when production is positive, else 0.0.

    Positive production with unknown scrap gives NULL. Not clamped.
    """
    produced = _col(total_produced)
    return F.when(produced > 0, _col(total_scrap) / produced).otherwise(F.lit(0.0))


def efficiency_score(avg_oee: ColumnOrName = "avg_oee", rate: ColumnOrName = "scrap_rate") -> Column:
    """Mean reported OEE discounted by the scrap rate. Not clamped."""
    return _col(avg_oee) * (F.lit(1.0) - _col(rate))


def nan_to_null(c: ColumnOrName) -> Column:
    """NULL where the value is NaN, so statistics skip it."""
    v = _col(c)
    return F.when(~F.isnan(v), v)
