"""The batch job: three feeds in, the shift fact table out as Parquet and one CSV.

bronze (declared schemas) -> silver (complete keys, latest reading per key, recomputed OEE)
-> gold (shift fact). The fact plan is evaluated once: it is written to Parquet, and the CSV
is written from that Parquet output rather than by re-running the plan. Stage counts are
gathered with ``Observation`` while the fact is written, not by extra passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.functions import metrics as m
from shiftlake.operators.facts import fact_projection, latest_roster, shift_fact_measures
from shiftlake.operators.quality import dedup_latest_readings, require_event_id
from shiftlake.sources import sinks

STAGE_COUNT_COLUMNS = [
    "readings_loaded",
    "readings_null_key",
    "duplicates_removed",
    "high_performance_rows",
    "fact_rows",
    "events_loaded",
]


@dataclass
class EtlRun:
    """Where one run published its outputs, and the counts observed while it ran."""

    parquet_path: str
    csv_path: str
    counts: dict[str, int]
    roster_path: str | None = None


def _key_incomplete() -> F.Column:
    return F.col("timestamp").isNull() | F.col("factory_id").isNull() | F.col("line_id").isNull()


def observed_fact(
    readings: DataFrame, maintenance: DataFrame
) -> tuple[DataFrame, dict[str, Observation]]:
    """The cleaned shift fact, instrumented with observations of each stage.

    Counts of kept and fast-line readings travel as hidden per-group sums through the
    fact's aggregation and are observed with the fact rows in the write's final stage,
    where Spark applies each task's update once even if earlier stages rerun. The counts of
    the raw scan and of the maintenance rows are observed where those rows are read.
    """
    obs = {name: Observation(name) for name in ("loaded", "events", "fact")}
    loaded = readings.observe(
        obs["loaded"],
        F.count(F.lit(1)).alias("readings_loaded"),
        F.count_if(_key_incomplete()).alias("readings_null_key"),
    )
    kept = dedup_latest_readings(loaded)
    events = require_event_id(maintenance).observe(
        obs["events"], F.count(F.lit(1)).alias("events_loaded")
    )
    extra = [
        F.count(F.lit(1)).alias("__kept"),
        F.count_if(m.is_high_performance()).alias("__fast"),
    ]
    wide = shift_fact_measures(kept, events, extra_measures=extra).observe(
        obs["fact"],
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("__kept").alias("readings_kept"),
        F.sum("__fast").alias("high_performance_rows"),
    )
    return fact_projection(wide), obs


def stage_counts(obs: dict[str, Observation]) -> dict[str, int]:
    """Counts of a finished run from its observations."""
    loaded, fact = obs["loaded"].get, obs["fact"].get
    complete = loaded["readings_loaded"] - loaded["readings_null_key"]
    return {
        "readings_loaded": int(loaded["readings_loaded"]),
        "readings_null_key": int(loaded["readings_null_key"]),
        "duplicates_removed": int(complete - (fact["readings_kept"] or 0)),
        "high_performance_rows": int(fact["high_performance_rows"] or 0),
        "fact_rows": int(fact["fact_rows"]),
        "events_loaded": int(obs["events"].get["events_loaded"]),
    }


@contextmanager
def keep_empty_branches(spark: SparkSession) -> Iterator[None]:
    """Run every part of a plan, also those that turn out empty.

    Adaptive execution cuts a branch without rows out of the running plan, and with it the
    branch's observation, whose count would then never arrive.
    """
    setting = "spark.sql.adaptive.optimizer.excludedRules"
    before = spark.conf.get(setting, None)
    rules = [before] if before else []
    rules.append("org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation")
    spark.conf.set(setting, ",".join(rules))
    try:
        yield
    finally:
        spark.conf.set(setting, before) if before else spark.conf.unset(setting)


def run_shift_fact_etl(
    readings: DataFrame,
    maintenance: DataFrame,
    out_dir: str,
    roster: DataFrame | None = None,
) -> EtlRun:
    """Build the fact from raw readings and maintenance and publish it.

    Writes ``<out_dir>/fact_parquet`` (Snappy Parquet) and ``<out_dir>/fact_csv`` (one CSV
    file with a header), each replacing its previous output, so a rerun gives identical
    files. Returns the paths and the stage counts.

    The fact carries no roster attribute, so the roster never enters the fact's plan (a join
    there could only cost a shuffle or a broadcast and change nothing). When ``roster`` is
    given, its cleaned form (one latest record per operator) is published beside the fact
    as ``<out_dir>/operators`` for readers who join the two on operator_id.
    """
    out_dir = out_dir.rstrip("/")
    fact, obs = observed_fact(readings, maintenance)
    spark = readings.sparkSession
    with keep_empty_branches(spark):
        parquet_path = sinks.write_parquet(fact, f"{out_dir}/fact_parquet")
    published = spark.read.schema(schemas.FACT).parquet(parquet_path)
    csv_path = sinks.write_single_csv(published, f"{out_dir}/fact_csv")
    roster_path = None
    if roster is not None:
        roster_path = sinks.write_parquet(latest_roster(roster), f"{out_dir}/operators")
    return EtlRun(parquet_path, csv_path, stage_counts(obs), roster_path)


def stage_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The run counts as a one-row DataFrame."""
    schema = ", ".join(f"{c} bigint" for c in STAGE_COUNT_COLUMNS)
    return spark.createDataFrame([tuple(counts[c] for c in STAGE_COUNT_COLUMNS)], schema)
