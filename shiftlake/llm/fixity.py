"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

An archive is a folder of WARC files, each a sequence of records. A file's tree has the records'
digests as leaves; above them, each node covers a range of offsets and hashes what lies below it
in order, sixteen times as wide at each level, up to one root for each file. Two replicas whose
roots agree need no further look; otherwise only branches that differ are followed down to their
records.

Rules for odd rows: a null content counts as empty; a record that only one replica has is
``missing`` or ``extra``; where the bytes between two records are damaged, the first reads on to
the end of the second, so one is ``damaged`` and the other ``missing``; what can't be read of a
compressed file is ``missing``; two empty replicas have nothing to report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlake.session import run_folder

#: Width of the lowest ranges in bytes, as a power of two, and of each level over the one below.
LEAF_BITS, LEVEL_BITS = 16, 4
#: First line of each record, and what ends a record.
VERSION, END = "WARC/1.0\r\n", "\r\n\r\n"


def page_records(pages: DataFrame) -> DataFrame:
    """(record_id, content): pages (page_id, url, html) as WARC records, without the line ends that close them."""
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    header = F.concat(
        F.lit(f"{VERSION}WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return pages.select(F.col("page_id").alias("record_id"), F.concat(header, html).cast("binary").alias("content"))


def write_archive(records: DataFrame, folder: str, compression: str = "none") -> None:
    """Write records (content) as WARC files to a new folder.

    Each partition becomes one file with its records in their order, so no content is moved
    between tasks, and a task that is lost is run again by itself. ``compression`` may be gzip;
    damage to the bytes of a compressed file costs all records after it.
    """
    content = F.coalesce("content", F.lit(b"")).cast("string")
    records.select(content.alias("value")).write.option("lineSep", END).option("compression", compression).text(folder)


def archive_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(file, offset, length, digest) of the records in all WARC files of a folder.

    A record reaches from its first line to that of the next one, so each byte of a file counts
    for one digest. Large files are read in parts by several tasks; a record's offset is the
    length of all before it. ``file`` is the file's name without the id that Spark adds to it
    for each write, and without the suffix of its compression.
    """
    stored = spark.read.option("lineSep", END + VERSION).option("ignoreCorruptFiles", True).text(folder)
    name = F.regexp_replace("_metadata.file_name", r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|\.gz$", "")
    held = stored.select(
        name.alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.octet_length("value").cast("bigint").alias("length"),
        F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.coalesce(F.sum(F.col("length") + len(END + VERSION)).over(before), F.lit(0))
    return held.select("file", F.greatest(ends - len(VERSION), F.lit(0)).alias("offset"), "length", "digest")


def _ordered_hash(*parts: str) -> Column:
    # One hash over all rows of a group in order; a range of offsets bounds their number.
    rows = F.array_sort(F.collect_list(F.struct(*parts)))
    return F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(":", *[r[p] for p in parts])), ","), 256)


def hash_tree(leaves: DataFrame, levels: int) -> DataFrame:
    """(level, file, range, hash) of all nodes above the leaves; the top level is one root for each file."""
    first = F.shiftright("offset", LEAF_BITS).alias("range")
    nodes = [leaves.groupBy("file", first).agg(_ordered_hash("offset", "length", "digest").alias("hash"))]
    for _ in range(levels - 1):
        above = F.shiftright("range", LEVEL_BITS).alias("above")
        node = nodes[-1].groupBy("file", above).agg(_ordered_hash("range", "hash").alias("hash"))
        nodes.append(node.withColumnRenamed("above", "range"))
    return reduce(DataFrame.union, (n.select(F.lit(i).alias("level"), "*") for i, n in enumerate(nodes)))


def _different(mine: DataFrame, theirs: DataFrame, keys: list[str], value: str) -> DataFrame:
    other = theirs.withColumnRenamed(value, "other")
    return mine.join(other, keys, "full").filter(~F.col(value).eqNullSafe(F.col("other")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status, expected, found): records of ``replica`` that differ from ``original``.

    Both have file, offset, length and digest, as ``archive_digests`` gives them. ``status`` is
    damaged, missing or extra; ``expected`` and ``found`` are the digests.
    """
    spark = original.sparkSession
    folder = run_folder(spark, "fixity")
    leaves = []
    for name, records in (("original", original), ("replica", replica)):
        records.write.parquet(f"{folder}/{name}")
        leaves.append(spark.read.parquet(f"{folder}/{name}"))
    end = leaves[0].union(leaves[1]).agg(F.max("offset")).first()[0] or 0
    levels = 1 + max(0, -(-(int(end).bit_length() - LEAF_BITS) // LEVEL_BITS))
    trees = []
    for name, held in zip(("original", "replica"), leaves):
        hash_tree(held, levels).write.parquet(f"{folder}/{name}-tree")
        trees.append(spark.read.parquet(f"{folder}/{name}-tree"))
    branch = None
    for level in reversed(range(levels)):
        nodes = [tree.filter(F.col("level") == level).select("file", "range", "hash") for tree in trees]
        if branch is not None:
            above = F.shiftright("range", LEVEL_BITS)
            nodes = [n.withColumn("above", above).join(branch, ["file", "above"], "left_semi").drop("above") for n in nodes]
        branch = _different(*nodes, ["file", "range"], "hash").select("file", F.col("range").alias("above"))
    below = F.shiftright("offset", LEAF_BITS)
    records = [held.withColumn("above", below).join(branch, ["file", "above"], "left_semi") for held in leaves]
    listed = [
        r.groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest"))
        for r in records
    ]
    status = F.when(F.col("digest").isNull(), "extra").when(F.col("other").isNull(), "missing").otherwise("damaged")
    return _different(*listed, ["file", "offset"], "digest").select(
        "file", "offset", status.alias("status"), F.col("digest").alias("expected"), F.col("other").alias("found")
    )
