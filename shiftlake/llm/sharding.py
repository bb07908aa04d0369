"""Sharding by size: documents in ranges of a key, each shard holding the same share of bytes.

The key is a hash of the text, so equal texts stand side by side. Splitters come from a sample
in which a document appears in proportion to its size; their quantiles cut the keys into
ranges of about equal bytes. A range that turns out overfull, as one with a text copied very
often does, is subdivided by a second hash, that of the document's id. Exact running sizes
inside the ranges then give each document its place in the whole, and with it its shard.

Rules for odd rows: a null text has size 1, like an empty one; repeated rows each get a slot of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.session import run_folder

SHARDS = 8
#: Rows that one task orders at a time, and the least number of ranges for each shard.
ROWS_PER_RANGE = 1_000_000
RANGES_PER_SHARD = 8
#: Sampled keys for each range.
KEYS_PER_RANGE = 100


def _share(*cols: str) -> Column:
    # A number from 0 up to 1, fixed by the values of the columns.
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / (1 << 40)


def _range_of(key: Column, splitters: list[int]) -> Column:
    # The number of splitters up to the key. They are searched in two steps, block and place,
    # which keeps the work for a row at the square root of their number.
    block = max(1, int(len(splitters) ** 0.5))
    blocks = [splitters[i : i + block] for i in range(0, len(splitters), block)]
    if not blocks:
        return F.lit(0)
    heads = F.array(*[F.lit(b[0]) for b in blocks])
    held = F.array(*[F.array(*map(F.lit, b)) for b in blocks])
    at = F.size(F.filter(heads, lambda s: s <= key))
    inside = F.size(F.filter(F.element_at(held, at), lambda s: s <= key))
    return F.when(at == 0, 0).otherwise((at - 1) * block + inside)


def shard_by_size(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one. Shards differ in their total size by about one
    document at most. ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-rows // ROWS_PER_RANGE))

    sampled = keyed.filter(_share("doc_id", "key") * total < F.col("size") * (ranges * KEYS_PER_RANGE))
    cuts = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    splitters = sampled.agg(F.percentile_approx("key", cuts, F.lit(100 * ranges))).first()[0] or []
    ranged = keyed.withColumn("range", _range_of(F.col("key"), sorted(set(splitters))))

    usual = max(1, 2 * rows // ranges)
    counts = ranged.groupBy("range").agg(F.ceil(F.count("*") / usual).alias("parts"))
    ranged = ranged.join(F.broadcast(counts), "range")
    ranged = ranged.withColumn("part", F.floor(_share("doc_id") * F.col("parts"))).drop("parts")

    ahead = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranged.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    begins = begins.select(
        "range",
        "part",
        F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    placed = (
        ranged.withColumns({"running": F.sum("size").over(inside), "row": F.count("*").over(inside) - 1})
        .join(F.broadcast(begins), ["range", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("row")).alias("place"),
        )
    )
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
