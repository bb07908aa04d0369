"""Quality rules: statistics of a document's words and lines, judged by fixed rules and a forest.

Two plain rules reject texts that are too short or mostly repeat themselves. The other
statistics are judged together by an isolation forest: trees of random splits, in which unusual
rows end up alone after few splits. How short a mean path is too short is set on labelled rows.
Every labelled row counts, however many there are: each is dealt to at least one of the trees, which grow
apart from each other, and the threshold is read off the scores of all of them.

Rules for odd rows: a null text counts as empty; a text without words has all statistics zero
and fails the base rule; repeated rows each get their own result; without any labelled row the
forest rejects nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.words import NON_SPACE, Texts, Words, byte_class, map_slices, mix, runs_of
from shiftlake.session import run_folder

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Where rows are few, each is dealt to several trees, so that a tree has about ROWS_PER_TREE or more.
TREES, ROWS_PER_TREE = 100, 128
#: Splits between a tree's root and its leaves, at most.
DEPTH = 8
#: Scores are kept to this many places, so that all of them can be counted by value.
SCORE_PLACES = 4
#: How much a lost good document weighs against a bad one that stays.
GOOD_WEIGHT = 5

_SYMBOLS = byte_class(lambda b: chr(b) in "#*$%&|<>")
_LINE = byte_class(lambda b: b != 10)
_CAPITALS = byte_class(lambda b: 65 <= b <= 90)
_MARKS = byte_class(lambda b: 33 <= b < 127 and not chr(b).isalnum())
_CHARACTER = byte_class(lambda b: not 128 <= b < 192)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_marks",
)


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    # The number of different values in each row.
    _, first = np.unique(mix(values + rows.astype(np.uint64)), return_index=True)
    return np.bincount(rows[first], minlength=n)


def count_features(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = Words.of(texts, NON_SPACE)
    rows, hashes, n = words.rows, words.hashes(), len(texts.bounds) - 1

    def bytes_in(members: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(members[texts.data]))[texts.bounds])

    lines = Words.of(texts, _LINE)
    full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_rows = lines.rows[full]
    n_lines = np.bincount(line_rows, minlength=n)

    windows = runs_of(hashes, 3)
    inside = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.zeros(0, np.int64)
    _, which, often = np.unique(
        mix(windows[inside] + rows[inside].astype(np.uint64)), return_inverse=True, return_counts=True
    )
    repeated = np.zeros(len(rows), bool)
    again = inside[often[which] > 1]
    for step in range(3):
        repeated[again + step] = True
    return {
        "n_words": words.counts,
        "word_chars": bytes_in(NON_SPACE & _CHARACTER),
        "n_symbols": bytes_in(_SYMBOLS),
        "n_dup_lines": n_lines - _distinct(line_rows, lines.hashes()[full], n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "n_distinct_words": _distinct(rows, hashes, n),
        "n_capitals": bytes_in(_CAPITALS),
        "n_marks": bytes_in(_MARKS),
    }


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, the counts in ``COUNTS``) for each row of ``docs`` (doc_id, text)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = count_features(Texts.of(batch.column("text")))
        columns = [batch.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return map_slices(docs.select("doc_id", "text"), "text", work, schema)


def rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The forest's features, a row for each document: counts in relation to its length.

    Repeated words have their plain rule; repeated lines and digits are common in good texts.
    """
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    # Texts repeat common words the more the longer they are; the power makes up for that.
    variety = counts["n_distinct_words"] / words**0.85
    of_words = [counts[c] / words for c in ("word_chars", "n_symbols")]
    return np.column_stack([*of_words, counts["n_capitals"] / chars, counts["n_marks"] / chars, variety])


def grow_tree(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree's split features, cuts and path lengths by node, split at random until rows are alone."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (DEPTH + 1) - 1
    feature, cut, path = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
    waiting = [(0, 0, rows)]
    while waiting:
        node, level, held = waiting.pop()
        low, high = (held.min(axis=0), held.max(axis=0)) if len(held) else (np.zeros(1), np.zeros(1))
        open_features = np.flatnonzero(high > low)
        if level == DEPTH or not len(open_features):
            path[node] = level + _mean_path(len(held))
            _copy_down(path, node, level)
            continue
        f = rng.choice(open_features)
        feature[node], cut[node] = f, rng.uniform(low[f], high[f])
        left = held[:, f] < cut[node]
        waiting += [(2 * node + 1, level + 1, held[left]), (2 * node + 2, level + 1, held[~left])]
    return feature, cut, path / max(_mean_path(len(rows)), 1e-9)


def _copy_down(path: np.ndarray, node: int, level: int) -> None:
    # Every row takes the same number of steps, so a leaf hands its value down.
    first = last = node
    for _ in range(level, DEPTH):
        first, last = 2 * first + 1, 2 * last + 2
        path[first : last + 1] = path[node]


@dataclass
class IsolationForest:
    """Random binary trees as arrays: a tree's node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray

    @classmethod
    def grow(cls, counted: DataFrame) -> IsolationForest:
        """Trees over all rows of ``counted`` (doc_id and the counts), each grown by a task of its own."""
        copies = max(1, math.ceil(TREES * ROWS_PER_TREE / max(1, counted.count())))
        copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        dealt = counted.select("doc_id", *COUNTS, copy.alias("copy"))
        # One row's copies go to trees that follow each other, so no tree holds a row twice.
        dealt = dealt.select(F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(TREES)).alias("tree"), *COUNTS)

        def work(table: pa.Table) -> pa.Table:
            rows = rates({c: table.column(c).to_numpy() for c in COUNTS})
            number = table.column("tree")[0].as_py()
            feature, cut, path = grow_tree(rows, number)
            return pa.table({"tree": [number], "feature": [feature], "cut": [cut], "path": [path]})

        schema = "tree bigint, feature array<bigint>, cut array<double>, path array<double>"
        trees = sorted(dealt.groupBy("tree").applyInArrow(work, schema).collect())
        return cls(*(np.array([tree[part] for tree in trees]) for part in ("feature", "cut", "path")))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, the higher the sooner a row is alone."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] >= cut[node])
            total += path[node]
        return np.round(2.0 ** (-total / max(1, len(self.cut))), SCORE_PLACES)


def _mean_path(n: int) -> float:
    # Mean depth at which a search in a random tree of n rows ends.
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def with_anomaly(counted: DataFrame, forest: IsolationForest) -> DataFrame:
    """``counted`` with the forest's score of each row."""

    def work(batches):
        for batch in batches:
            score = forest.score(rates({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "anomaly"])

    return counted.mapInArrow(work, counted.withColumn("anomaly", F.lit(0.0)).schema)


def fit(labelled: DataFrame) -> tuple[IsolationForest, float]:
    """A forest and the score above which a document is rejected.

    ``labelled`` has doc_id, the counts and ``quality`` (1 good, 0 bad). The labels only set the
    threshold: where bad rows caught, less ``GOOD_WEIGHT`` times the good rows lost, are the most,
    both as shares of all labelled rows.
    """
    labelled = labelled.filter("quality IN (0, 1)").select("doc_id", *COUNTS, "quality")
    forest = IsolationForest.grow(labelled)
    by_score = with_anomaly(labelled, forest).groupBy("anomaly").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    found = by_score.toPandas().sort_values("anomaly", ascending=False)
    if found.empty:
        return forest, 1.0
    score, good, bad = (found[c].to_numpy() for c in ("anomaly", "good", "bad"))
    gain = np.cumsum(bad) / max(1, bad.sum()) - GOOD_WEIGHT * np.cumsum(good) / max(1, good.sum())
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return forest, 1.0
    return forest, float(score[best : best + 2].mean()) if best + 1 < len(score) else 0.0


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row's counts, ``base_failed`` (the plain rules), ``anomaly`` (the forest's score) and ``kept``.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "rule-counts")
    document_counts(docs).write.parquet(path)
    counted = spark.read.parquet(path)
    passed = counted.filter(~_base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    forest, most = fit(passed)
    scored = with_anomaly(counted, forest)
    scored = scored.withColumn("base_failed", _base_failed())
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= most))


def _base_failed():
    too_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | too_repetitive
