"""Writers for published tables.

All writers use Spark's committers and never move rows through the driver. A rerun removes the
previous output before it writes, so a run that fails leaves none; publish to a new folder, or as
a committed version (:mod:`shiftlake.sources.versions`), where readers must always find one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake import schemas


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> str:
    """Replace ``path`` with ``df`` as compressed Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def write_single_csv(df: DataFrame, path: str) -> str:
    """Replace ``path`` with exactly one CSV data file (with a header) for BI tools.

    ``repartition(1)`` keeps the upstream plan parallel and funnels only the finished rows
    through the single writing task; use it for small published tables such as the fact.
    Dates are written as yyyy-MM-dd, NULL as an empty field, and text keeps its spaces
    (a shift spelled with a trailing space stays its own group).
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )
    return path


def read_single_csv(spark: SparkSession, path: str, schema=schemas.FACT) -> DataFrame:
    """Read a CSV written by :func:`write_single_csv` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "\u0001")  # Only a field without quotes is NULL; "" is empty text.
        .csv(path)
    )


def spread_within_partition(
    df: DataFrame, partition_by: list[str], spread_by: list[str], files_per_partition: int
) -> DataFrame:
    """Deal rows to tasks by their partition columns and a small salt from finer columns.

    A partition value is written by at most ``files_per_partition`` tasks (so it gets few
    files), and a value holding a large share of the rows is still split over that many tasks.
    Unlike range partitioning, hashing needs no sampling pass over the input.
    """
    if not spread_by or files_per_partition <= 1:
        return df.repartition(*partition_by)
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(files_per_partition))
    return df.repartition(*partition_by, salt)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    spread_by: list[str] | None = None,
    dynamic: bool = False,
    compression: str = "snappy",
    files_per_partition: int = 4,
) -> str:
    """Write ``df`` as Parquet with one folder per value of ``partition_by``.

    Rows of one partition value are spread by ``spread_by`` (default: factory and line)
    over at most ``files_per_partition`` writer tasks. With ``dynamic=False`` the whole
    output is replaced. With ``dynamic=True`` only the partitions present in ``df`` are
    replaced and all others keep their files, which is how an incremental run refreshes the
    dates it touched.
    """
    partition_by = partition_by or ["date"]
    spread_by = spread_by if spread_by is not None else [
        c for c in ("factory_id", "line_id") if c in df.columns
    ]
    writer = (
        spread_within_partition(df, partition_by, spread_by, files_per_partition)
        .write.mode("overwrite")
        .option("compression", compression)
        .partitionBy(*partition_by)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact in its declared column order; Spark reads partition columns last."""
    return spark.read.schema(schemas.FACT).parquet(path).select(*schemas.FACT_COLUMNS)
