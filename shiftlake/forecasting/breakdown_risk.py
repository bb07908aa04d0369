"""How likely a line is to break down the next day, from its telemetry and history.

A logistic regression over line-days. What a line-day tells is known by its end: the day's sensor means
next to the line's own means of the week before, how much of the day it was down, and how often it broke
down lately. :func:`train` learns from the line-days before a date and saves the model;
:func:`score` loads it again, so scoring can run daily without training.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.breakdowns import unplanned_breakdowns
from shiftlake.operators.quality import dedup_latest_readings
from shiftlake.sources import sinks

SENSORS = ["vibration_mm_s", "temperature_c", "pressure_bar", "energy_kwh"]
#: Days that a line's own usual values and its number of recent breakdowns go back.
RECENT_DAYS = 7
#: Strength of the penalty on weights, which keeps the risk near the usual rate where a feature tells little.
PENALTY = 0.01

FEATURES = [*SENSORS, *[f"{c}_change" for c in SENSORS], "down_share", "breakdowns_today", "breakdowns_lately"]


def line_days(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """One row per line-day with readings: its features and whether a breakdown starts the next day."""
    clean = dedup_latest_readings(readings).withColumn("date", m.calendar_date("timestamp"))
    days = clean.groupBy(*schemas.LINE_DAY).agg(
        *[F.avg(m.nan_to_null(c)).alias(c) for c in SENSORS],
        F.avg(F.coalesce(F.col("machine_state") == "Down", F.lit(False)).cast("double")).alias("down_share"),
        F.lit(True).alias("reported"),
    )
    broken = unplanned_breakdowns(maintenance).groupBy(m.calendar_date("start_time").alias("date"), *schemas.LINE)
    # Days with breakdowns but no readings count in the history of the days around them.
    days = days.join(broken.agg(F.count(F.lit(1)).alias("breakdowns")), schemas.LINE_DAY, "full_outer")
    line = Window.partitionBy(*schemas.LINE).orderBy(F.unix_date("date"))
    before = line.rangeBetween(-RECENT_DAYS, -1)
    number = F.coalesce("breakdowns", F.lit(0))
    return days.select(
        *schemas.LINE_DAY,
        "reported",
        "down_share",
        *SENSORS,
        *[(F.col(c) - F.avg(c).over(before)).alias(f"{c}_change") for c in SENSORS],
        F.log1p(number).alias("breakdowns_today"),
        F.log1p(F.coalesce(F.sum("breakdowns").over(before), F.lit(0))).alias("breakdowns_lately"),
        (F.coalesce(F.sum("breakdowns").over(line.rangeBetween(1, 1)), F.lit(0)) > 0).alias("breakdown_next_day"),
    ).filter("reported").drop("reported")


def _complete(days: DataFrame, usual: dict[str, float] | None = None) -> DataFrame:
    # A missing sensor value takes the usual one, a missing change none.
    return days.fillna(usual or {}).fillna(0.0, FEATURES)


def train(days: DataFrame, before: dt.date, path: str) -> str:
    """Learn from the line-days before the date ``before`` and save the model at ``path``.

    One made-up line-day of each outcome, with usual values, stands beside the real ones. So a history
    without any breakdown gives a small risk instead of none, and an empty one gives an even risk.
    """
    known = days.filter(F.col("date") < F.lit(before))
    usual = known.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in SENSORS]).first().asDict()
    columns = [*FEATURES, F.col("breakdown_next_day").cast("double").alias("label")]
    outcomes = known.sparkSession.range(2).select(
        *[F.lit(usual.get(c, 0.0)).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label")
    )
    rows = _complete(known, usual).select(*columns).unionByName(outcomes)
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LogisticRegression(regParam=PENALTY, featuresCol="features", labelCol="label", probabilityCol="probability")
    fitted = regression.fit(features.transform(rows))
    PipelineModel([features, fitted]).write().overwrite().save(path)
    known.sparkSession.createDataFrame([usual]).write.mode("overwrite").parquet(f"{path}/usual")
    return path


def score(days: DataFrame, path: str) -> DataFrame:
    """``days`` with breakdown_risk, the probability that the model saved at ``path`` gives."""
    usual = days.sparkSession.read.parquet(f"{path}/usual").first().asDict()
    scored = PipelineModel.load(path).transform(_complete(days, usual))
    return scored.withColumn("breakdown_risk", vector_to_array("probability")[1])


def breakdown_risk_forecast(readings: DataFrame, maintenance: DataFrame, since: dt.date, work_dir: str) -> DataFrame:
    """Risk of a breakdown on the next day for each line-day from ``since`` on, next to what happened.

    The line-days are saved in ``work_dir``, since training reads them many times, and so is the model.
    """
    saved = sinks.write_parquet(line_days(readings, maintenance), f"{work_dir}/line_days")
    days = readings.sparkSession.read.parquet(saved)
    model = train(days, since, f"{work_dir}/model")
    return score(days.filter(F.col("date") >= F.lit(since)), model).select(
        *schemas.LINE_DAY, "breakdown_risk", "breakdown_next_day"
    )
