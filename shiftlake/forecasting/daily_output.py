"""What each line will produce on the coming days, so that planners can promise orders.

The model is a table: for each line and weekday the expected output. That is the median of the
line's daily output, which single bad days hardly move, times what the weekday usually changes. A weekday
seen a few times says little, so its factor is drawn towards 1. :func:`train` saves the table, and
:func:`forecast` reads it for any dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.quality import dedup_latest_readings
from shiftlake.sources import sinks

#: A weekday's own history counts as much as this many days without any effect of the weekday.
CAUTION_DAYS = 12


def daily_output(readings: DataFrame) -> DataFrame:
    """Units produced per line-day; NULL where no reading says."""
    clean = dedup_latest_readings(readings).withColumn("date", m.calendar_date("timestamp"))
    return clean.groupBy(*schemas.LINE_DAY).agg(F.sum("produced_qty").alias("produced"))


def train(output: DataFrame, before: dt.date, path: str) -> str:
    """Learn from the line-days of ``output`` before the date ``before`` and save the model at ``path``.

    A line that never gave a value takes the median of all lines, or 0 where no line gave one.
    """
    known = output.filter(F.col("date") < F.lit(before))
    levels = known.groupBy(*schemas.LINE).agg(F.median("produced").alias("level"))
    usual = levels.select(F.coalesce(F.median("level"), F.lit(0.0))).scalar()
    days = known.join(levels, schemas.LINE).filter("level > 0").groupBy(*schemas.LINE, F.weekday("date").alias("weekday"))
    seen = days.agg(((F.sum(F.col("produced") / F.col("level")) + CAUTION_DAYS) / (F.count("produced") + CAUTION_DAYS)).alias("factor"))
    week = levels.select(*schemas.LINE, F.coalesce("level", usual).alias("level"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    expected = F.col("level") * F.coalesce("factor", F.lit(1.0))
    model = week.join(seen, [*schemas.LINE, "weekday"], "left").select(*schemas.LINE, "weekday", expected.alias("forecast_produced"))
    return sinks.write_parquet(model, path)


def forecast(spark: SparkSession, path: str, first: dt.date, days: int = 7) -> DataFrame:
    """Expected output of each line that the model at ``path`` knows, for ``days`` dates from ``first`` on."""
    dates = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1))))
    coming = spark.range(1).select(dates.alias("date")).withColumn("weekday", F.weekday("date"))
    return spark.read.parquet(path).join(coming, "weekday").select(*schemas.LINE_DAY, "forecast_produced")


def production_forecast(readings: DataFrame, first: dt.date, work_dir: str, days: int = 7) -> DataFrame:
    """Forecast from the history before ``first``, next to what the lines then produced.

    The daily output and the model are saved in ``work_dir``.
    """
    spark = readings.sparkSession
    output = spark.read.parquet(sinks.write_parquet(daily_output(readings), f"{work_dir}/daily_output"))
    expected = forecast(spark, train(output, first, f"{work_dir}/model"), first, days)
    return expected.join(output, schemas.LINE_DAY, "left").withColumnRenamed("produced", "actual_produced")
