"""Quarantine of landing CSV lines: typed valid rows and recorded rejects, never a failed run.

Input is the landing line table (``feed``, ``file_name``, ``line_no`` with 1 = header, and the
raw ``line``), which keeps the line numbers a reject report needs. Each data line is parsed
twice by Spark's own CSV parser (``from_csv``): once as plain strings, to check the field
count, and once with the feed's declared types. A line is rejected, with a reason, when

1. its file's header does not name the feed's columns in order,
2. it has the wrong number of fields,
3. a non-empty field does not parse as its type, or
4. a key field is empty.

Everything runs as column expressions on the executors; the per-file header is attached by
a join with the (one row per file) header table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlake import schemas
from shiftlake.sources.csv_feeds import CSV_OPTIONS

CORRUPT = "__corrupt"

REASON_HEADER = "header does not match the declared columns"
REASON_FIELDS = "wrong number of fields"
REASON_TYPE = "value does not parse as its declared type"
REASON_KEY = "key field is empty"

# The maintenance feed has its own "reason" column, so the reject reason travels under another
# name until the reject list is read back.
REJECT_REASON = "reject_reason"
REJECT_COLUMNS = ["feed", "file_name", "line_no", "line", "reason"]


def _parse_options() -> dict[str, str]:
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    opts.update(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
    return opts


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def _as_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def _names_columns(feed: str) -> F.Column:
    # Whether a line names the feed's columns in order.
    schema = schemas.FEEDS[feed][0]
    header = F.from_csv("line", _with_corrupt(_as_strings(schema)).simpleString(), _parse_options())
    named = [F.coalesce(header[n] == F.lit(n), F.lit(False)) for n in schema.fieldNames()]
    return header[CORRUPT].isNull() & reduce(lambda a, b: a & b, named)


def check_headers(lines: DataFrame) -> DataFrame:
    """(feed, file_name, header_ok): whether each file's first line names its feed's columns in order."""
    right = [(F.col("feed") == F.lit(feed)) & _names_columns(feed) for feed in schemas.FEEDS]
    return lines.filter(F.col("line_no") == 1).select(
        "feed", "file_name", reduce(lambda a, b: a | b, right).alias("header_ok")
    )


def classify_feed_lines(lines: DataFrame, feed: str, headers: DataFrame | None = None) -> DataFrame:
    """Classify the data lines of one feed.

    Returns one row per data line with ``feed, file_name, line_no, line, reject_reason`` (NULL
    for a valid line) followed by the feed's typed columns (NULL on rejected lines). Pass
    ``headers`` (:func:`check_headers`, saved and read back) to let Spark know how small they are
    before it shuffles any line.
    """
    schema, key = schemas.FEEDS[feed]
    names = schema.fieldNames()
    opts = _parse_options()
    text_schema = _with_corrupt(_as_strings(schema)).simpleString()
    typed_schema = _with_corrupt(schema).simpleString()

    feed_lines = lines.filter(F.col("feed") == F.lit(feed))
    headers = check_headers(lines) if headers is None else headers
    headers = headers.filter(F.col("feed") == F.lit(feed)).select("file_name", F.col("header_ok").alias("__header_ok"))

    data = (
        feed_lines.filter(F.col("line_no") > 1)
        .join(headers, on="file_name", how="left")
        .withColumns(
            {
                "__text": F.from_csv("line", text_schema, opts),
                "__typed": F.from_csv("line", typed_schema, opts),
            }
        )
    )
    key_missing = reduce(lambda a, b: a | b, [F.col(f"__typed.{k}").isNull() for k in key])
    reason = (
        F.when(~F.coalesce(F.col("__header_ok"), F.lit(False)), F.lit(REASON_HEADER))
        .when(F.col(f"__text.{CORRUPT}").isNotNull(), F.lit(REASON_FIELDS))
        .when(F.col(f"__typed.{CORRUPT}").isNotNull(), F.lit(REASON_TYPE))
        .when(key_missing, F.lit(REASON_KEY))
    )
    classified = data.withColumn("__reason", reason)
    valid = F.col("__reason").isNull()
    typed = [F.when(valid, F.col(f"__typed.{n}")).alias(n) for n in names]
    return classified.select(
        F.col("feed"),
        "file_name",
        F.col("line_no").cast("int"),
        "line",
        F.col("__reason").alias(REJECT_REASON),
        *typed,
    )


def write_quarantine(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Classify every feed and write it once, partitioned by outcome.

    Each feed lands in ``<out_dir>/<feed>`` partitioned by ``status`` (``valid`` or
    ``rejected``), so the typed table and the reject list are one scan and one write, and
    readers of either side prune the other. Returns feed -> folder.
    """
    paths = {}
    out_dir = out_dir.rstrip("/")
    check_headers(lines).write.mode("overwrite").parquet(f"{out_dir}/headers")
    headers = lines.sparkSession.read.parquet(f"{out_dir}/headers")
    for feed in schemas.FEEDS:
        path = f"{out_dir}/{feed}"
        (
            classify_feed_lines(lines, feed, headers)
            .withColumn("status", F.when(F.col(REJECT_REASON).isNull(), "valid").otherwise("rejected"))
            .write.mode("overwrite")
            .partitionBy("status")
            .parquet(path)
        )
        paths[feed] = path
    return paths


def classified_schema(feed: str) -> T.StructType:
    """Schema of a feed's classified table (status is the partition column)."""
    head = [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField(REJECT_REASON, T.StringType()),
    ]
    return T.StructType(head + schemas.FEEDS[feed][0].fields + [T.StructField("status", T.StringType())])


def _read_classified(spark, path: str, feed: str) -> DataFrame:
    # Declared schema: a feed with no lines leaves a folder with no data files.
    return spark.read.schema(classified_schema(feed)).parquet(path)


def read_valid(spark, path: str, feed: str) -> DataFrame:
    """The typed valid rows of one feed written by :func:`write_quarantine`."""
    names = schemas.FEEDS[feed][0].fieldNames()
    return _read_classified(spark, path, feed).filter(F.col("status") == "valid").select(
        "file_name", "line_no", *names
    )


def read_rejects(spark, paths: dict[str, str]) -> DataFrame:
    """All rejected lines, with their reason, across the feeds written by :func:`write_quarantine`."""
    parts = [
        _read_classified(spark, p, feed)
        .filter(F.col("status") == "rejected")
        .select("feed", "file_name", "line_no", "line", F.col(REJECT_REASON).alias("reason"))
        for feed, p in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
