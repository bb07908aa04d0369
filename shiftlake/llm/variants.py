"""Spelling variants: words that differ by one letter, grouped under the most frequent one.

A dictionary of trie-node pairs. Every prefix of a word is a node of the trie of all words, and every
suffix one of the trie of the reversed words. Each word is filed under the pairs (prefix node, suffix
node) that it leaves when one letter is skipped, and under those that it splits into. Then

- two words filed under one pair with a letter skipped differ by that letter, and
- a word that splits into the pair is a word with that letter deleted.

So exact neighbours meet at equal pairs of integers, and no pair is ever compared otherwise. The words
at one pair differ in a single letter, so there are never more of them than letters in the alphabet,
whatever the size of the corpus.

A node's number is the 64-bit hash of its path, which every task works out alike without a shared
table. A wrong neighbour would take two such numbers that collide at once.

Rules for odd rows: a null or empty text has no words; repeated rows count again; an empty table gives
an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.words import Texts, Words, lower_ascii, map_joined, map_slices, mix, prefix_sums
from shiftlake.session import run_folder

#: Words shorter than this are left out: among them most neighbours are words of their own.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A word is a variant of a neighbour that is so many times as frequent.
RATIO = 10

SKIPPED, FIRST_OF_RUN = 1, 2
_PAIRS = "before bigint, after bigint, entry bigint"


# ---------------------------------------------------------------------------------------------
# Words
# ---------------------------------------------------------------------------------------------


def letter_runs(batch: pa.RecordBatch, column: str) -> Words:
    """Lower-cased runs of ASCII letters and of the letters from U+00C0 to U+00FF."""
    texts = Texts.of(batch.column(column))
    data = lower_ascii(texts.data)
    # The latter are the byte 0xC3 and any byte after it.
    accent = data == 0xC3
    inside = ((data >= 97) & (data <= 122)) | accent
    inside[1:] |= accent[:-1]
    return Words.inside(Texts(data, texts.bounds), inside)


def count_letters(words: Words) -> np.ndarray:
    """Code points of each word."""
    total = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    return total[words.end] - total[words.start]


def count_words(docs: DataFrame, respell: Callable[[pa.Array, Words, np.ndarray], dict[int, str]] | None = None) -> DataFrame:
    """(word, n) for the runs of letters in all texts of ``docs`` (doc_id, text).

    ``respell`` may change words before they are counted: it takes the ids of the rows, their words and
    the indexes of the long enough ones, and returns new spellings by index.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = letter_runs(batch, "text")
        long = np.flatnonzero(count_letters(words) >= MIN_LETTERS)
        new = respell(batch.column("doc_id"), words, long) if respell else {}
        kept = long[~np.isin(long, np.fromiter(new, np.int64, len(new)))]
        _, first, n = np.unique(words.hashes()[kept], return_index=True, return_counts=True)
        found = pa.concat_arrays([words.array(kept[first]), pa.array(list(new.values()), pa.string())])
        return pa.RecordBatch.from_arrays([found, pa.array(np.append(n, np.ones(len(new), np.int64)))], ["word", "n"])

    counted = map_slices(docs.select("doc_id", "text"), "text", count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.length("word") >= MIN_LETTERS)


# ---------------------------------------------------------------------------------------------
# Neighbours
# ---------------------------------------------------------------------------------------------


def _node_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    # The pairs of each word; an entry is the word's place with two marks below it.
    texts = Texts.of(batch.column("word"))
    place = batch.column("place").to_numpy()
    sums, factors = prefix_sums(np.append(texts.data, np.zeros(1, np.uint8)))

    def node(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * factors[start]).view(np.int64)

    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    row = np.searchsorted(texts.bounds, at, side="right") - 1
    first, end = texts.bounds[row], texts.bounds[row + 1]
    following = np.append(at[1:], len(texts.data))
    # Skipping any letter of a run gives the same word, so only the first of a run stands for it.
    letter = node(at, following)
    repeats = np.append(False, (letter[1:] == letter[:-1]) & (row[1:] == row[:-1]))
    before = node(first, at)
    skipped = (before, node(following, end), place[row] * 4 + SKIPPED + np.where(repeats, 0, FIRST_OF_RUN))
    split = (before, node(at, end), place[row] * 4)
    whole = (node(texts.bounds[:-1], texts.bounds[1:]), np.zeros(len(place), np.int64), place * 4)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(skipped, split, whole)], ["before", "after", "entry"])


def _neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
    # For each entry of whole groups, sorted by pair: how many neighbours it has there, and the first.
    before, after, entry = (batch.column(c).to_numpy() for c in ("before", "after", "entry"))
    new = np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1]))
    size = np.diff(np.append(np.flatnonzero(new), len(new)))
    shared = np.repeat(size > 1, size)
    entry, group = entry[shared], np.cumsum(new[shared]) - 1
    order = np.lexsort((entry, group))
    entry, group = entry[order], group[order]
    place, skipped, one_less = entry >> 2, entry & SKIPPED > 0, entry & FIRST_OF_RUN > 0
    found = [_among(group, place, skipped, skipped), _among(group, place, one_less, ~skipped), _among(group, place, ~skipped, one_less)]
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "n_near", "near"])


def _among(group: np.ndarray, place: np.ndarray, who: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
    # For each entry in `who`: the entries in `others` of its group but itself, and the first of them.
    n_groups = group[-1] + 1 if len(group) else 0
    listed = np.flatnonzero(others)
    bounds = np.searchsorted(group[listed], np.arange(n_groups + 1))
    of = group[who]
    mine = others[who]
    n = bounds[of + 1] - bounds[of] - mine
    first = bounds[of]
    held = np.append(place[listed], [-1, -1])
    # An entry that comes first itself has the second as its neighbour.
    near = np.where(mine & (held[first] == place[who]), held[first + 1], held[first])
    found = n > 0
    return place[who][found], n[found], near[found]


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Sorted batches cut between pairs, so that each group is looked at whole.
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if held is None else pa.concat_batches([held, batch])
        before, after = (batch.column(c).to_numpy() for c in ("before", "after"))
        last = int(np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1])))[-1])
        held = batch.slice(last)
        if last:
            yield _neighbours(batch.slice(0, last))
    if held is not None:
        yield _neighbours(held)


def neighbours(words: DataFrame) -> DataFrame:
    """(place, n_near, near) for each word of ``words`` (word, place) that has a neighbour.

    ``n_near`` is the number of words that differ from it by one inserted, deleted or replaced letter,
    and ``near`` the lowest place among them.
    """
    pairs = map_joined(words.select("word", "place"), "word", _node_pairs, _PAIRS)
    sorted_pairs = pairs.repartition("before", "after").sortWithinPartitions("before", "after")
    found = sorted_pairs.mapInArrow(_by_group, "place bigint, n_near bigint, near bigint")
    return found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


# ---------------------------------------------------------------------------------------------
# Groups
# ---------------------------------------------------------------------------------------------


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n), which are distinct.

    ``form`` is the word's most frequent neighbour, if that is ``ratio`` times as frequent, and ``root``
    is where forms lead in the end. Of equally frequent neighbours the first in code-point order counts.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    folder = run_folder(spark, "variants")
    # Places go from the most frequent word on, so the lowest place is the neighbour to choose.
    placed = words.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{folder}/words")
    placed = spark.read.parquet(f"{folder}/words")
    near = placed.join(neighbours(placed), "place", "left")
    best = placed.select(F.col("place").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(best, "near", "left").withColumn("is_variant", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    # Each step leads to a word at least `ratio` times as frequent, and each round doubles the steps.
    steps = near.filter("is_variant").select("word", F.col("form").alias("root"))
    most = near.agg(F.max("n")).first()[0] or 1
    longest = max(1, math.ceil(math.log(most, ratio)))
    for number in range(math.ceil(math.log2(longest)) + 1):
        steps.write.parquet(f"{folder}/steps-{number}")
        steps = spark.read.parquet(f"{folder}/steps-{number}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return near.join(steps, "word", "left").select(
        "word",
        F.when(F.col("is_variant"), F.col("form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("is_variant"), F.col("form_n")).alias("form_n"),
    )


# ---------------------------------------------------------------------------------------------
# Made-up misspellings
# ---------------------------------------------------------------------------------------------

_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = np.where(_CRC_TABLE & 1, (_CRC_TABLE >> 1) ^ np.uint32(0xEDB88320), _CRC_TABLE >> 1)


def crc32(start: np.ndarray, words: Words, which: np.ndarray) -> np.ndarray:
    """CRC-32 of each word at ``which``, carried on from the checksums in ``start``."""
    at, end = words.start[which], words.end[which]
    crc = ~start.astype(np.uint32)
    left = np.arange(len(which))
    while len(left):
        crc[left] = _CRC_TABLE[(crc[left] ^ words.data[at[left]]) & 0xFF] ^ (crc[left] >> 8)
        at[left] += 1
        left = left[at[left] < end[left]]
    return ~crc


def drop_letters(every: int) -> Callable[[pa.Array, Words, np.ndarray], dict[int, str]]:
    """A ``respell`` for :func:`count_words` that makes misspellings, so that variants can be tried out.

    One word in ``every`` loses a letter. The checksum of the row's id and the word, joined by a colon,
    decides which word and which letter, so the same text always gets the same misspellings.
    """
    def respell(ids: pa.Array, words: Words, long: np.ndarray) -> dict[int, str]:
        heads = np.array([zlib.crc32(f"{i}:".encode()) for i in ids.to_pylist()], np.uint32)
        h = crc32(heads[words.rows[long]], words, long)
        hit = h % every == 0
        letters = zip(long[hit].tolist(), h[hit].tolist(), words.strings(long[hit]))
        return {i: w[: k % len(w)] + w[k % len(w) + 1 :] for i, k, w in letters}

    return respell
