"""Repeated passages: every byte covered by a long enough string that also starts elsewhere.

Suffixes are compared by their first ``length`` bytes. As in sorting with a difference cover, a sample of
positions is named first and the others are compared through it; unlike there, the sample is chosen by
content and names are hashes, so nothing is sorted alphabetically. Each position is represented by the
smallest hashed substring of ``length // 2`` bytes in its string. Equal strings are then
represented at equal offsets whatever stands around them, and neighbours nearly always share
their representative. One name stands for a whole stretch of positions:

1. Stretches are grouped by the name of their representative and by the name of all their bytes.
   Where all bytes are shared, every position in the stretch repeats.
2. Where only the representative and what stands on one side of it are shared, one copy of each different
   stretch is taken apart into its positions, and these are compared by the name of their own string.

Rules for odd rows: a null or empty text has no bytes; a text shorter than ``length`` has no
repeats; a repeated row repeats the whole text; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.words import Texts, map_slices, mix, prefix_sums
from shiftlake.session import run_folder

LENGTH = 400


def _names(texts: Texts, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    # 64-bit names of the strings at the given positions, equal where the strings are.
    sums, factors = prefix_sums(texts.data)
    return mix((sums[start + length] - sums[start]) * factors[start])


def _representatives(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    # For each position the place and value of the smallest name inside its string.
    size = length // 2
    value = _names(texts, np.arange(len(texts.data) - size + 1), size)
    place, reach, window = np.arange(len(value)), 1, length - size + 1
    while reach < window:
        step = min(reach, window - reach)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.where(later, value[step:], value[:-step])
        reach += step
    return place, value


def _stretches(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = Texts.of(batch.column("text"))
    start = np.zeros(0, np.int64)
    if len(texts.data) >= length:
        place, value = _representatives(texts, length)
        row = np.searchsorted(texts.bounds, np.arange(len(place)), side="right") - 1
        whole = np.arange(len(place)) + length <= texts.bounds[row + 1]
        new = np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))
        start = np.flatnonzero(new & whole)
    if not len(start):
        return pa.RecordBatch.from_pylist([], schema=_stretch_schema(batch))
    # A stretch ends before the next one, or where its text has no room for another string.
    last = np.minimum(np.append(np.flatnonzero(new), len(place))[np.cumsum(new)[start]], texts.bounds[row[start] + 1] - length + 1)
    count = last - start
    # A string reaches at least half of what its representative leaves free to one side of it. Stretches
    # with repeats thus share the representative with so many bytes before it, or after it.
    size = length // 2
    half = -(-(length - size) // 2)
    first = place[start]
    # The first `turn` positions of a stretch have that many bytes before it, the others after it.
    turn = np.clip(first - half + 1 - start, 0, count)
    no_left, no_right = turn == 0, turn == count
    left = _names(texts, np.where(no_left, 0, first - half), np.where(no_left, 0, size + half))
    right = _names(texts, np.where(no_right, 0, first), np.where(no_right, 0, size + half))
    columns = [
        batch.column("text_id").take(pa.array(row[start])),
        pa.array(start - texts.bounds[row[start]]),
        pa.array(count),
        pa.array(turn),
        pa.array(value[start].view(np.int64)),
        pa.array(_names(texts, start, count + length - 1).view(np.int64)),
        # Compared only under one representative, so a short name will do.
        pa.array(left.astype(np.uint32).view(np.int32), mask=no_left),
        pa.array(right.astype(np.uint32).view(np.int32), mask=no_right),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_stretch_schema(batch))


def _stretch_schema(batch: pa.RecordBatch) -> pa.Schema:
    numbers = [(name, pa.int64()) for name in ("start", "count", "turn", "cover", "whole")]
    return pa.schema([batch.schema.field("text_id"), *numbers, ("left", pa.int32()), ("right", pa.int32())])


def _positions(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    # The positions of the stretches listed with each text, by the name of their string.
    texts = Texts.of(batch.column("text"))
    listed = batch.column("stretches")
    row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(listed).to_numpy())
    fields = listed.flatten().flatten()
    start, count, single = (f.to_numpy(zero_copy_only=False) for f in fields)
    each = np.repeat(np.arange(len(row)), count)
    offset = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
    names = _names(texts, texts.bounds[row[each]] + offset, length).view(np.int64)
    # The place is only wanted where it may yet turn out to repeat.
    known = ~single[each].astype(bool)
    text_id = batch.column("text_id").to_numpy()[row[each]]
    columns = [pa.array(names), pa.array(text_id, mask=known), pa.array(offset, mask=known)]
    return pa.RecordBatch.from_arrays(columns, ["name", "text_id", "start"])


def _with_ids(docs: DataFrame) -> DataFrame:
    # Ids may be missing or repeated: rows are known by a hash of id and text, and only equal rows share it.
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_positions(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_id, start, count): ``count`` positions from byte ``start`` on whose string of ``length``
    bytes also starts elsewhere in ``docs`` (doc_id, text).

    ``text_id`` is ``xxhash64(doc_id, text)``. Keys found to be shared are saved before rows are selected by
    them: Spark then knows their size, and either hands them to all tasks or splits the frequent ones.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = _with_ids(docs).select("text_id", "text").filter(F.octet_length("text") >= length)
    schema = "text_id bigint, start bigint, count bigint, turn bigint, cover bigint, whole bigint, left int, right int"
    stretches = saved(map_slices(texts, "text", lambda batch: _stretches(batch, length), schema), "stretches")

    # Most representatives stand alone; only the stretches of the others are looked at again.
    shared = saved(stretches.groupBy("cover").agg(F.count("*").alias("n")).filter("n > 1").select("cover"), "shared")
    stretches = stretches.join(shared, "cover", "left_semi")
    # Equal stretches have equal representatives, and their own name spreads frequent ones over tasks.
    first = F.min(F.struct("text_id", "start", "count", "turn", "cover", "left", "right")).alias("first")
    kinds = saved(stretches.groupBy("whole").agg(F.count("*").alias("n"), first), "kinds")
    repeated = stretches.join(saved(kinds.filter("n > 1").select("whole"), "alike"), "whole", "left_semi")

    # Different stretches repeat in part only where they share a side of their representative, and then
    # only in the positions on that side.
    start, count, turn = (F.col(f"first.{c}") for c in ("start", "count", "turn"))
    parts = F.array(
        F.struct(F.col("first.left").alias("side"), start.alias("start"), turn.alias("count")),
        F.struct(F.col("first.right").alias("side"), (start + turn).alias("start"), (count - turn).alias("count")),
    )
    sides = kinds.select("first.text_id", "first.cover", (F.col("n") == 1).alias("single"), F.inline(parts)).filter("side IS NOT NULL")
    common_sides = sides.groupBy("cover", "side").agg(F.count("*").alias("n")).filter("n > 1").select("cover", "side")
    apart = sides.join(saved(common_sides, "sides"), ["cover", "side"], "left_semi")
    listed = apart.groupBy("text_id").agg(F.collect_list(F.struct("start", "count", "single")).alias("stretches"))
    taken = texts.join(saved(listed, "listed"), "text_id")
    schema = "name bigint, text_id bigint, start bigint"
    positions = saved(map_slices(taken, "text", lambda batch: _positions(batch, length), schema), "positions")
    common = positions.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1")
    found = positions.filter("text_id IS NOT NULL").join(common, "name", "left_semi")
    return repeated.select("text_id", "start", "count").union(found.select("text_id", "start", F.lit(1).cast("bigint").alias("count")))


def _cut(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = Texts.of(batch.column("text"))
    listed = pa.compute.fill_null(batch.column("found"), [])
    row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(listed).to_numpy())
    start, count = (f.to_numpy(zero_copy_only=False) for f in listed.flatten().flatten())
    depth = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(depth, texts.bounds[row] + start, 1)
    np.add.at(depth, texts.bounds[row] + start + count + length - 1, -1)
    removed = np.append(np.cumsum(depth)[:-1] > 0, False)
    edge = np.zeros(len(removed), bool)
    edge[texts.bounds] = True
    begins = removed & (edge | np.append(True, ~removed[:-1]))
    bounds = texts.bounds
    gone, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (removed, begins))
    kept = [texts.data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(gone), pa.array(spans), pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` has the remaining bytes (binary, as a cut may fall inside a character), ``n_spans``
    is the number of runs of removed bytes. All copies of a passage are removed.
    """
    found = repeated_positions(docs, length)
    found = found.groupBy("text_id").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return map_slices(_with_ids(docs).join(found, "text_id", "left"), "text", lambda batch: _cut(batch, length), schema)
