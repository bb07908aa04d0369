"""Session settings the jobs rely on, and where they put intermediate output.

Jobs compute calendar dates, hours and shifts in UTC, so they pin the session time zone.
Intermediate and published files of a run go under the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

#: How much of a stored table, and of shuffled rows, one task takes: Spark's own value and the jobs'.
TASK_INPUT = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "32m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "16m"),
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (calendar dates and hours are defined in UTC)."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Settings every job runs with: calendar parts in UTC, and small inputs for each task.

    Deduplication relies on Spark's window group limit, which keeps at most one row per key
    in each task before the shuffle. That sort costs some time when keys rarely repeat, but
    it is what keeps a key redelivered millions of times from landing whole in one task, so
    the jobs leave it on.

    Tasks sort their rows for that and for other windows, and a reading takes over ten times as much
    memory as in its file. So tasks take less input than Spark gives them by default. Sizes that the
    session has set itself stay.
    """
    use_utc(spark)
    for setting, (default, size) in TASK_INPUT.items():
        if spark.conf.get(setting) == default:
            spark.conf.set(setting, size)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the ``spark.checkpoint.dir`` setting. Only when it is unset does the library
    pick one: a folder inside the session's warehouse directory, which a cluster keeps on
    shared storage like its tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
