"""The whole job from the lines of files that plants drop to the published shift fact table.

Every line is checked first. Rejected lines are recorded with their file, line number and reason, and
change nothing else; the fact is built from the valid ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake import schemas
from shiftlake.operators.facts import build_shift_fact
from shiftlake.operators.quality import latest_per_key
from shiftlake.sources import quarantine, sinks

log = logging.getLogger(__name__)


@dataclass
class LandingRun:
    """Where a run put its outputs, and how many rows each stage had."""

    parquet_path: str
    csv_path: str
    #: For each feed the folder of its classified lines, typed where they are valid.
    classified: dict[str, str]
    counts: dict[str, int]


def landed_readings(valid: DataFrame) -> DataFrame:
    """One reading per natural key: that of the last file by name, and there of the last line."""
    return latest_per_key(valid, schemas.READING_KEY, ["file_name", "line_no"])


def publish_fact_from_files(lines: DataFrame, out_dir: str) -> LandingRun:
    """Check ``lines`` (feed, file_name, line_no, line), clean what is valid and publish the fact.

    Writes the fact as ``<out_dir>/fact_parquet`` and as one CSV file in ``<out_dir>/fact_csv``, and the
    checked lines of each feed to ``<out_dir>/checked``. All replace what an earlier run
    left there, so a further run over the same files publishes the same fact.
    """
    spark = lines.sparkSession
    out_dir = out_dir.rstrip("/")
    classified = quarantine.write_quarantine(lines, f"{out_dir}/checked")
    readings = landed_readings(quarantine.read_valid(spark, classified["production"], "production"))
    events = quarantine.read_valid(spark, classified["maintenance"], "maintenance")
    parquet_path = sinks.write_parquet(build_shift_fact(readings, events), f"{out_dir}/fact_parquet")
    fact = spark.read.schema(schemas.FACT).parquet(parquet_path)
    csv_path = sinks.write_single_csv(fact, f"{out_dir}/fact_csv")

    counts = {f"{feed}_{status}": 0 for feed in classified for status in ("valid", "rejected")}
    for feed, path in classified.items():
        by_status = spark.read.schema(quarantine.classified_schema(feed)).parquet(path).groupBy("status")
        counts |= {f"{feed}_{row.status}": row.n for row in by_status.agg(F.count(F.lit(1)).alias("n")).collect()}
    counts |= {"fact_rows": fact.count()}
    for stage, rows in counts.items():
        log.info("%s: %d rows", stage, rows)
    return LandingRun(parquet_path, csv_path, classified, counts)
