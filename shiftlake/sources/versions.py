"""Tables published as whole versions, with a commit record per version.

Each attempt to publish a version writes its rows to a folder of its own under ``<root>/data``,
and only then appends a row to ``<root>/commits`` that names the version and the folder. A reader
takes the last commit of the highest version, so it never sees files that are still being written,
and an attempt that fails, also one to publish a committed version again, leaves what is there.

A table has one writer at a time; the writer remembers the version it last committed, so
only its first lookup reads the commit rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.operators.quality import latest_per_key, require_not_null
from shiftlake.sources.sinks import spread_within_partition

#: Files that one version adds to a partition, at most.
FILES_PER_PARTITION = 4

_COMMIT = "version int, folder string, committed_at timestamp"


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


class CommittedVersions:
    """Whole-table versions under ``root``, visible once committed.

    With ``partition_by``, each version has a folder for each value of these columns.
    """

    def __init__(self, spark: SparkSession, root: str, schema=None, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._latest: int | None = None

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits")

    def data_path(self, version: int) -> str:
        """Folder holding the rows of the last commit of ``version``."""
        last = self._commits().filter(F.col("version") == version).orderBy(F.desc("committed_at")).first()
        return self._data(last.folder)

    def _data(self, folder: str) -> str:
        # Named as a partition, so that several versions that have partitions can be read together.
        return f"{self.root}/data/attempt={folder}"

    def latest_version(self) -> int:
        """The highest committed version, or -1 when nothing is committed yet."""
        if self._latest is None:
            try:
                row = self._commits().agg(F.max("version")).first()
            except AnalysisException as err:
                if not _missing(err):
                    raise
                row = None
            self._latest = -1 if row is None or row[0] is None else int(row[0])
        return self._latest

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of ``version`` (default: the latest committed one), None when there is none."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return None
        return self._read([self.data_path(version)])

    def read_from(self, first: int, end: int | None = None) -> DataFrame | None:
        """Rows of the versions from ``first`` on, up to but without ``end``, None when there are none."""
        if self.latest_version() < first:
            return None
        wanted = F.col("version") >= first
        if end is not None:
            wanted &= F.col("version") < end
        folders = self._commits().filter(wanted).groupBy("version").agg(F.max_by("folder", "committed_at").alias("folder")).collect()
        return self._read([self._data(row.folder) for row in folders]) if folders else None

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.option("basePath", f"{self.root}/data").parquet(*paths).drop("attempt")

    def publish(self, df: DataFrame, version: int) -> int:
        """Write ``df`` as ``version`` and commit it."""
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if self.partition_by:
            spread = [c for c in df.columns if c.endswith("_id")]
            writer = spread_within_partition(df, self.partition_by, spread, FILES_PER_PARTITION).write.partitionBy(*self.partition_by)
        writer.parquet(self._data(folder))
        # A one-row frame built by Spark itself: no rows travel from Python.
        record = self.spark.sql(
            "SELECT CAST(:version AS INT) AS version, :folder AS folder, current_timestamp() AS committed_at",
            args={"version": version, "folder": folder},
        )
        record.write.mode("append").parquet(f"{self.root}/commits")
        self._latest = max(version, self.latest_version())
        return version


def partition_filter(columns: list[str], values: list[tuple]) -> Column:
    """Rows whose partition columns equal one of ``values`` (NULL-safe).

    One membership test, however many values there are: a chain of comparisons would outgrow
    the planner's stack after a few hundred dates.
    """
    if not values:
        return F.lit(False)
    listed = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, value)]) for value in values]
    return F.struct(*columns).isin(listed)


class VersionedTable:
    """A current-state table of latest rows per key, stored as committed batches and snapshots.

    Merging a batch commits the batch's own latest row per key and neither reads nor rewrites what is
    stored, so its cost follows the batch and not the history. Readers keep the latest row per key
    over the last snapshot and the batches after it. So

    - a batch merges atomically (it becomes visible only once its commit is recorded), and
    - reapplying a batch produces the same rows (latest-per-key is idempotent).

    ``compact`` writes a new snapshot, to keep reads short. It leaves the older files in place, since a
    reader may still hold them. Columns in ``partition_by`` must be a function of the key.

    With ``arrange_batches=False`` a batch is stored as it comes, with all its versions of a key, and only
    snapshots have folders for ``partition_by``. Merging then shuffles no rows, which suits wide tables:
    readers have to compare versions over all batches anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        order_by: list[str],
        schema=None,
        partition_by: tuple[str, ...] = (),
        arrange_batches: bool = True,
    ):
        folders = partition_by if arrange_batches else ()
        self.batches = CommittedVersions(spark, f"{root.rstrip('/')}/batches", schema, folders)
        # A snapshot has the number of the last batch it holds.
        self.snapshots = CommittedVersions(spark, f"{root.rstrip('/')}/snapshots", schema, partition_by)
        self.keys = keys
        self.order_by = order_by
        self.arrange_batches = arrange_batches

    def latest_version(self) -> int:
        """The number of the last committed batch, or -1 for an empty table."""
        return self.batches.latest_version()

    def current(self, where: Column | None = None) -> DataFrame | None:
        """The latest committed state, None before the first merge.

        ``where`` selects rows by key or partition columns before versions are compared.
        """
        snapshot = self.snapshots.read()
        later = self.batches.read_from(self.snapshots.latest_version() + 1)
        if snapshot is None or later is None:
            rows = later if snapshot is None else snapshot
        else:
            rows = snapshot.unionByName(later)
        if rows is None:
            return None
        return latest_per_key(rows if where is None else rows.filter(where), self.keys, self.order_by)

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` (rows with a NULL key part are rejected); returns its version.

        A stream passes the number of its micro-batch, so that one that runs again replaces itself.
        """
        rows = require_not_null(batch, self.keys)
        if self.arrange_batches:
            rows = latest_per_key(rows, self.keys, self.order_by)
        return self.batches.publish(rows, self.latest_version() + 1 if version is None else version)

    def compact(self) -> None:
        """Write the current state as a snapshot, so that reads no longer go through its batches."""
        if self.latest_version() > self.snapshots.latest_version():
            self.snapshots.publish(self.current(), self.latest_version())
