"""Quality classifier: supervised subword embeddings.

Every hashed word and n-gram has a learned vector; a document is the mean of the vectors of all
its features, and a softmax layer turns the mean into the probability of good quality. Both are
trained together by stochastic gradient descent on labelled documents.

Rules for odd rows: a text without words (null, empty, white space) gets the share of good
documents among the labelled ones; repeated rows get equal scores; without any labelled row all
scores are 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm import subwords
from shiftlake.llm.words import NON_SPACE, Texts, Words, map_slices

#: Labelled documents the model is trained on, at most.
MOST_LABELLED = 3000
DIMENSIONS = 4
EPOCHS = 6
BATCH = 16
RATE = 60.0
#: Training documents whose features are counted together; all features of a text take many
#: times its size.
PART_ROWS = 64


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # Subword features, and one shared by all words that repeat the word before them.
    yield from subwords.features(words)
    hashes, rows = words.hashes(), words.rows
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
    yield np.zeros(len(again), np.int64), again


@dataclass
class Classifier:
    """Weight of each feature for the good class, and the score's constant part.

    After training, a feature acts on the softmax only through its vector's product with the
    output layer, so one number for each feature is kept.
    """

    weight: np.ndarray
    bias: float
    prior: float

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of good quality of each text."""
        n = len(texts.bounds) - 1
        words = Words.of(texts, NON_SPACE).spaced()
        rows, total, count = words.rows, np.zeros(n), np.zeros(n)
        for found, word in _features(words):
            by_word = np.bincount(word, self.weight[found], minlength=len(rows))
            total += np.bincount(rows, by_word, minlength=n)
            count += np.bincount(rows, np.bincount(word, minlength=len(rows)), minlength=n)
        score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))
        return np.where(count > 0, score, self.prior)


def _shares(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # The different features of each text in turn, their shares of it, and their number.
    words, n = Words.of(texts, NON_SPACE).spaced(), len(texts.bounds) - 1
    parts = [(words.rows[word] << subwords.BITS) | found for found, word in _features(words)]
    pairs, count = np.unique(np.concatenate(parts), return_counts=True)
    rows, found = pairs >> subwords.BITS, pairs & ((1 << subwords.BITS) - 1)
    size = np.bincount(rows, count, minlength=n)
    return found.astype(np.int32), (count / size[rows]).astype(np.float32), np.bincount(rows, minlength=n)


def train(texts: Texts, good: np.ndarray, seed: int = 11) -> Classifier:
    """Fit vectors and output layer to texts and their labels."""
    rng = np.random.default_rng(seed)
    n = len(good)
    counted = [_shares(texts.part(row, min(row + PART_ROWS, n))) for row in range(0, n, PART_ROWS)]
    found, share, sizes = map(np.concatenate, zip(*counted))
    bounds = np.append(0, np.cumsum(sizes))
    vectors = rng.normal(0, 0.1, (DIMENSIONS, 1 << subwords.BITS))
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    target = np.column_stack([~good, good])
    steps = EPOCHS * -(-n // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            rate = RATE * (1 - step / steps)
            step += 1
            some = order[at : at + BATCH]
            each = bounds[some + 1] - bounds[some]
            entry = np.repeat(bounds[some] - np.cumsum(each) + each, each) + np.arange(each.sum())
            doc = np.repeat(np.arange(len(some)), each)
            feature, part = found[entry], share[entry]
            mean = np.stack([np.bincount(doc, v[feature] * part, minlength=len(some)) for v in vectors], axis=1)
            logits = mean @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[some]) / len(some)
            for v, slope in zip(vectors, rate * (layer @ error.T)):
                np.subtract.at(v, feature, part * slope[doc])
            layer -= 0.05 * rate * (mean.T @ error)
            bias -= 0.05 * rate * error.sum(axis=0)
    return Classifier((layer[:, 1] - layer[:, 0]) @ vectors, float(bias[1] - bias[0]), float(good.mean()))


def sample_texts(docs: DataFrame, chosen: DataFrame) -> pa.Table:
    """(doc_id, text, and the other columns of ``chosen``) of a small set of documents.

    ``chosen`` must have a bounded number of rows: it is sent to every task, so that the texts
    of all other documents stay where they are.
    """
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    most: int = MOST_LABELLED,
    keep: Sequence[str] = ("doc_id",),
    score_col: str = "score",
) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): the probability of good quality.

    ``keep`` names the columns of ``docs`` that stand beside the score, in place of doc_id alone.
    ``labels`` has doc_id and quality (1 good, 0 bad; other rows are ignored). At most ``most``
    of its rows, chosen by a hash of the id, are used for training.
    """
    known = labels.select("doc_id", "quality").filter("quality IN (0, 1) AND doc_id IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    sample = sample_texts(docs, chosen).sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if sample.num_rows:
        texts = Texts.of(sample.column("text").combine_chunks())
        model = train(texts, sample.column("quality").to_numpy() == 1)
    else:
        model = Classifier(np.zeros(1 << subwords.BITS), 0.0, 0.5)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = held.value.score(Texts.of(batch.column("text")))
        return pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(score)], [*keep, score_col])

    schema = docs.select(*keep, F.lit(None).cast("double").alias(score_col)).schema
    return map_slices(docs.select(*dict.fromkeys([*keep, "text"])), "text", work, schema)
