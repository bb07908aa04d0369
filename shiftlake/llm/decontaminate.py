"""Benchmark decontamination: find passages of evaluation items inside training documents.

A prefix-filtered set join. Every window of ``window`` consecutive item words is a set of word
shingles; a document contains the window only if it contains all of them, so one shingle is a
sufficient prefix, and the rarest one in the corpus gives the fewest candidates. Documents are
looked up by that shingle alone. A candidate then has to leave room for the window inside the
document (length and position bounds) and to match it word for word.

Rules for odd rows: a null or empty text has no words and is never contaminated; an item with
fewer words than a window is one window of its own length; an item without words is ignored;
repeated document rows each get their own result, and repeated item rows count as one item. An
empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.words import WORD_CHARACTERS, Texts, Words, lower_ascii, map_slices, runs_of
from shiftlake.session import run_folder

WINDOW = 10
SHINGLE = 5
#: Benchmark text held by each task at a time; a larger benchmark is matched block by block.
BLOCK_BYTES = 8 << 20
#: Places in documents that are compared with windows at a time.
CANDIDATES = 1 << 18

_FOUND = "hits array<struct<start:bigint,end:bigint>>, items array<string>"


def word_runs(batch: pa.RecordBatch, column: str) -> Words:
    """Lower-cased words (ASCII letters and digits, and all beyond ASCII) of a text column."""
    texts = Texts.of(batch.column(column))
    return Words.of(Texts(lower_ascii(texts.data), texts.bounds), WORD_CHARACTERS)


@dataclass
class Windows:
    """Different windows of benchmark items: window ``k`` is ``length[k]`` words from word ``at[k]``,
    and occurs in items ``items[first[k]]`` to ``items[first[k + 1]]``."""

    words: Words
    hashes: np.ndarray
    names: list[str]
    at: np.ndarray
    length: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Windows:
        """All windows of a table of (item_id, text)."""
        columns = [items.column(c).combine_chunks() for c in ("item_id", "text")]
        batch = pa.RecordBatch.from_arrays(columns, ["item_id", "text"])
        words = word_runs(batch, "text")
        length = np.minimum(words.counts, window)
        each = np.where(length > 0, words.counts - length + 1, 0)
        item = np.repeat(np.arange(len(each)), each)
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + words.first[item]
        hashes, length = words.hashes(), length[item]
        whole = np.zeros(len(at), np.uint64)
        for n in np.unique(length):
            whole[length == n] = runs_of(hashes, int(n))[at[length == n]]
        # Windows that read alike are looked for once, however often an item or the benchmark repeats them.
        order = np.lexsort((item, length, whole))
        new = np.append(True, (whole[order][1:] != whole[order][:-1]) | (length[order][1:] != length[order][:-1]))[: len(order)]
        one = order[new]
        bounds = np.append(np.flatnonzero(new), len(order))
        return cls(words, hashes, batch.column("item_id").to_pylist(), at[one], length[one], bounds, item[order])

    def items_of(self, row: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and an item, from pairs of a row and a window."""
        pairs = np.unique(row * len(self.at) + which) if len(row) else np.zeros(0, np.int64)
        row, which = np.divmod(pairs, max(len(self.at), 1))
        size = self.first[which + 1] - self.first[which]
        return np.repeat(row, size), self.items[_spans(self.first[which], size)]


class ShingleTable:
    """Finds which values of a long array are among a set of known shingles."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.known & np.uint64(0xFFFFF)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the known values, and the place of each in ``known``."""
        maybe = np.flatnonzero(self.seen[values & np.uint64(0xFFFFF)])
        place = np.searchsorted(self.known, values[maybe])
        place[place == len(self.known)] = 0
        right = self.known[place] == values[maybe]
        return maybe[right], place[right]


def _shingles(windows: Windows, shingle: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    # By shingle length: the windows that use it, and the hashes of their shingles (a row each).
    out = {}
    for length in np.unique(windows.length):
        size = min(int(length), shingle)
        runs = runs_of(windows.hashes, size)
        which = np.flatnonzero(windows.length == length)
        out[int(length)] = which, runs[windows.at[which][:, None] + np.arange(length - size + 1)]
    return out


def _count_shingles(docs: DataFrame, tables: dict[int, ShingleTable]) -> dict[int, np.ndarray]:
    # How often each benchmark shingle occurs in the whole corpus, added up by Spark.
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = word_runs(batch, "text").hashes()
        sizes, places, counts = [], [], []
        for size, table in tables.items():
            place, n = np.unique(table.find(runs_of(hashes, size))[1], return_counts=True)
            sizes.append(np.full(len(place), size))
            places.append(place)
            counts.append(n)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).astype(np.int64)) for x in (sizes, places, counts)], ["size", "place", "n"]
        )

    found = map_slices(docs.select("text"), "text", count, "size bigint, place bigint, n bigint")
    totals = {size: np.zeros(len(table.known), np.int64) for size, table in tables.items()}
    counts = found.groupBy("size", "place").agg(F.sum("n").alias("n")).toArrow()
    sizes, places, n = (counts.column(c).to_numpy() for c in ("size", "place", "n"))
    for size in totals:
        totals[size][places[sizes == size]] = n[sizes == size]
    return totals


@dataclass
class Prefixes:
    """For one shingle length: the rarest shingle of each window, sorted for look-up."""

    table: ShingleTable
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, shingle: np.ndarray, window: np.ndarray, offset: np.ndarray) -> Prefixes:
        """Windows grouped by their prefix shingle."""
        order = np.argsort(shingle, kind="stable")
        table = ShingleTable(shingle)
        first = np.searchsorted(shingle[order], table.known)
        return cls(table, np.append(first, len(order)), window[order], offset[order])

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word index where a window would start, and that window; some ``CANDIDATES`` at a time."""
        at, place = self.table.find(runs)
        each = self.first[place + 1] - self.first[place]
        part = np.cumsum(each) // CANDIDATES
        for cut in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            entry = _spans(self.first[place[cut]], each[cut])
            yield np.repeat(at[cut], each[cut]) - self.offset[entry], self.window[entry]


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    # All indexes of several ranges, one after the other.
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def _same_words(doc: Words, at: np.ndarray, windows: Windows, which: np.ndarray) -> np.ndarray:
    # Whether the words from index `at` on are, byte for byte, those of the window.
    length = windows.length[which]
    mine, theirs = _spans(at, length), _spans(windows.at[which], length)
    pair = np.repeat(np.arange(len(at)), length)
    n, m = doc.end[mine] - doc.start[mine], windows.words.end[theirs] - windows.words.start[theirs]
    differs = np.zeros(len(at), bool)
    differs[pair[n != m]] = True
    same = ~differs[pair]
    mine, theirs, n, pair = mine[same], theirs[same], n[same], pair[same]
    unequal = doc.data[_spans(doc.start[mine], n)] != windows.words.data[_spans(windows.words.start[theirs], n)]
    differs[np.repeat(pair, n)[unequal]] = True
    return ~differs


def _matcher(held: Broadcast) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def match(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, prefixes = held.value
        words = word_runs(batch, "text")
        hashes, rows = words.hashes(), words.rows
        hits, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, prefix in prefixes.items():
            for at, which in prefix.candidates(runs_of(hashes, size)):
                fits = (at >= 0) & (at + windows.length[which] <= len(rows))
                at, which = at[fits], which[fits]
                fits = rows[at] == rows[at + windows.length[which] - 1]
                at, which = at[fits], which[fits]
                right = _same_words(words, at, windows, which)
                hits.append(at[right])
                found.append(which[right])
        at, which = np.concatenate(hits), np.concatenate(found)
        return _with_found(batch, words, rows, at, windows.length[which], windows.items_of(rows[at], which), windows.names)

    return match


def _with_found(batch, words, rows, at, length, found, names) -> pa.RecordBatch:
    # Hit words as maximal ranges within each row, and the distinct items of each row.
    depth = np.zeros(len(rows) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + length, -1)
    hit = np.cumsum(depth)[:-1] > 0
    new_row = np.zeros(len(rows) + 1, bool)
    new_row[words.first] = True
    before, after = np.append(False, hit[:-1]), np.append(hit[1:], False)
    start = np.flatnonzero(hit & (new_row[:-1] | ~before))
    end = np.flatnonzero(hit & (new_row[1:] | ~after)) + 1
    base = words.first[rows[start]]
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
    n_items = len(names) + 1
    pairs = np.unique(found[0] * n_items + found[1])
    bounds = np.arange(batch.num_rows + 1)
    columns = {
        "n_words": pa.array(words.counts.astype(np.int64)),
        "hits": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), spans),
        "items": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(pairs, bounds * n_items).astype(np.int32)),
            pa.array([names[i] for i in pairs % n_items], pa.string()),
        ),
    }
    kept = {c: batch.column(c) for c in batch.schema.names if c not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shingle: int = SHINGLE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(doc_id, n_words, n_hit, hits, items) for each row of ``docs`` (doc_id, text).

    ``hits`` are the word ranges covered by a benchmark window, ``n_hit`` the words in them and
    ``items`` the ids of the items found, sorted as strings. ``benchmark`` has item_id and text.
    Tasks hold ``block_bytes`` of benchmark text at a time; a larger benchmark takes one pass
    over the documents for each block, and the findings are put together.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id")
    items = benchmark.select(named, "text").filter(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = docs.select(
        "doc_id",
        "text",
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("all_hits"),
        F.array().cast("array<string>").alias("all_items"),
    )
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = Windows.of(part.toArrow(), window)
        held = spark.sparkContext.broadcast((windows, _rarest_prefixes(docs, windows, shingle)))
        found = map_slices(found, "text", _matcher(held), f"{columns}, n_words bigint, {_FOUND}").select(
            "doc_id",
            "text",
            F.concat("all_hits", "hits").alias("all_hits"),
            F.concat("all_items", "items").alias("all_items"),
            "n_words",
        )
        if block < blocks - 1:
            path = run_folder(spark, "benchmark-block")
            found.drop("n_words").write.parquet(path)
            found = spark.read.parquet(path)
    return found.select(
        "doc_id",
        "n_words",
        _covered("all_hits").alias("n_hit"),
        F.col("all_hits").alias("hits"),
        F.array_sort(F.array_distinct("all_items")).alias("items"),
    )


def _covered(ranges: str) -> Column:
    # Words in the union of the ranges, which may overlap when they come from several blocks.
    return F.aggregate(
        F.array_sort(ranges),
        F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda acc, r: F.struct(
            F.greatest(acc["upto"], r["end"]).alias("upto"),
            (acc["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(acc["upto"], r["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def _rarest_prefixes(docs: DataFrame, windows: Windows, shingle: int) -> dict[int, Prefixes]:
    by_length = _shingles(windows, shingle)
    tables = {}
    for size in {min(length, shingle) for length in by_length}:
        known = [runs.ravel() for length, (_, runs) in by_length.items() if min(length, shingle) == size]
        tables[size] = ShingleTable(np.concatenate(known))
    totals = _count_shingles(docs, tables) if tables else {}
    parts: dict[int, list] = {}
    for length, (which, runs) in by_length.items():
        size = min(length, shingle)
        often = totals[size][np.searchsorted(tables[size].known, runs)]
        offset = np.argmin(often, axis=1)
        parts.setdefault(size, []).append((runs[np.arange(len(which)), offset], which, offset))
    return {size: Prefixes.of(*map(np.concatenate, zip(*found))) for size, found in parts.items()}
