"""Language identification by word, for texts that may switch between languages.

A linear-chain conditional random field labels every word: its features are the word itself (a
learned lexicon), its affixes and its inner n-grams, and learned transitions make a switch rarer
than going on. Probabilities come from the forward-backward algorithm over the whole text. A
document's language is the one with the highest mean probability over its words.

The field is trained on spans cut from texts of known language and strung together, so that
it sees switches with every word's language known.

Rules for odd rows: a null text, or one without a letter, is ``und`` with score 0; repeated rows
get equal results; without any labelled text every document is ``und``; an empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm import subwords
from shiftlake.llm.quality_classifier import sample_texts
from shiftlake.llm.words import NON_SPACE, Texts, Words, byte_class, lower_ascii, map_slices

UNKNOWN = "und"
#: Training documents of each language, at most.
MOST_PER_LANGUAGE = 150
#: Words of one language in a row in a training chain, and spans in a chain.
SPAN_WORDS, SPANS = (3, 40), 12
EPOCHS, BATCH, RATE = 3, 8, 0.5

_LETTERS = byte_class(lambda b: chr(b).isascii() and chr(b).isalpha())


def _words(texts: Texts) -> Words:
    return Words.of(Texts(lower_ascii(texts.data), texts.bounds), NON_SPACE).spaced()


def forward_backward(
    evidence: np.ndarray, first: np.ndarray, switch: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages and label probabilities of every word.

    ``evidence`` has a row of positive weights for each word, chain ``i`` is words ``first[i]``
    to ``first[i + 1]``, and ``switch`` weighs each pair of labels in a row. Chains advance
    together, the long ones going on alone.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    size, start = size[order], first[:-1][order]
    longest = int(size[0]) if len(size) else 0
    going = np.searchsorted(-size, -np.arange(longest), side="left")
    ahead, back = np.empty_like(evidence), np.ones_like(evidence)
    for step in range(longest):
        at = start[: going[step]] + step
        held = evidence[at] * (ahead[at - 1] @ switch) if step else evidence[at]
        ahead[at] = held / held.sum(axis=1, keepdims=True)
    for step in range(longest - 2, -1, -1):
        at = start[: going[step + 1]] + step
        held = (evidence[at + 1] * back[at + 1]) @ switch.T
        back[at] = held / held.sum(axis=1, keepdims=True)
    chance = ahead * back
    return ahead, back, chance / chance.sum(axis=1, keepdims=True)


@dataclass
class LanguageField:
    """Feature weights (a column for each language) and the weights of label pairs."""

    languages: list[str]
    weights: np.ndarray
    switch: np.ndarray

    def evidence(self, words: Words) -> np.ndarray:
        """The features' say on each word, as positive weights."""
        n = len(words.start)
        total = np.zeros((n, len(self.languages)))
        for found, word in subwords.features(words):
            for label, weight in enumerate(self.weights):
                total[:, label] += np.bincount(word, weight[found], minlength=n)
        return np.exp(total - total.max(axis=1, keepdims=True)) + 1e-12

    def label_words(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """The words of the texts and each word's probability of each language."""
        words = _words(texts)
        if not len(words.start):
            return words, np.zeros((0, len(self.languages)))
        return words, forward_backward(self.evidence(words), words.first, np.exp(self.switch))[2]

    def identify(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """Language and score of each text, ``und`` where it has no letter."""
        words, chance = self.label_words(texts)
        rows, n = words.rows, len(texts.bounds) - 1
        mean = np.stack([np.bincount(rows, c, minlength=n) for c in chance.T], axis=1).astype(float)
        mean /= np.maximum(words.counts, 1)[:, None]
        best = mean.argmax(axis=1)
        spelled = np.diff(np.append(0, np.cumsum(_LETTERS[texts.data]))[texts.bounds]) > 0
        for row in np.flatnonzero(~spelled & (words.counts > 0)):
            held = texts.data[texts.bounds[row] : texts.bounds[row + 1]].tobytes()
            spelled[row] = any(c.isalpha() for c in held.decode("utf-8", "replace"))
        names = [self.languages[i] if known else UNKNOWN for i, known in zip(best, spelled)]
        return names, np.where(spelled, np.minimum(mean[np.arange(n), best], 1.0), 0.0)


def _strung_spans(words: Words, label: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    # Word indexes and labels of training chains, and where each chain begins.
    cuts = np.cumsum(rng.integers(*SPAN_WORDS, len(words.start)))
    cuts = np.unique(np.concatenate([words.first, cuts[cuts < len(words.start)]]))
    spans = rng.permutation(len(cuts) - 1)
    size = np.diff(cuts)[spans]
    order = np.repeat(cuts[spans] - np.cumsum(size) + size, size) + np.arange(size.sum())
    ends = np.cumsum(size)
    return order, label[words.rows[order]], np.append(np.append(0, ends[SPANS - 1 : -1 : SPANS]), ends[-1])


def train(texts: Texts, languages: list[str], label: np.ndarray, seed: int = 5) -> LanguageField:
    """Fit a field to texts; ``label`` is the index of each one's language."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    field = LanguageField(languages, np.zeros((n, 1 << subwords.BITS)), np.zeros((n, n)))
    words = _words(texts)
    if not len(words.start):
        return field
    found, word = map(np.concatenate, zip(*subwords.features(words)))
    found = found[np.argsort(word, kind="stable")]
    begins = np.append(0, np.cumsum(np.bincount(word, minlength=len(words.start))))
    for epoch in range(EPOCHS):
        order, truth, first = _strung_spans(words, label, rng)
        rate = RATE / (1 + epoch)
        for chain in range(0, len(first) - 1, BATCH):
            bounds = first[chain : chain + BATCH + 1]
            some, right = order[bounds[0] : bounds[-1]], truth[bounds[0] : bounds[-1]]
            each = begins[some + 1] - begins[some]
            held = found[np.repeat(begins[some] - np.cumsum(each) + each, each) + np.arange(each.sum())]
            of = np.repeat(np.arange(len(some)), each)
            total = np.stack([np.bincount(of, w[held], minlength=len(some)) for w in field.weights], axis=1)
            evidence = np.exp(total - total.max(axis=1, keepdims=True)) + 1e-12
            switch = np.exp(field.switch)
            ahead, back, chance = forward_backward(evidence, bounds - bounds[0], switch)
            error = chance.copy()
            error[np.arange(len(some)), right] -= 1
            for w, e in zip(field.weights, error.T):
                np.subtract.at(w, held, rate * 0.1 * e[of])
            inner = np.setdiff1d(np.arange(len(some) - 1), bounds[1:-1] - bounds[0] - 1)
            pair = ahead[inner][:, :, None] * switch * (evidence * back)[inner + 1][:, None, :]
            expected = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.subtract.at(expected, (right[inner], right[inner + 1]), 1)
            field.switch -= rate * expected / max(1, len(inner))
    return field


def identify_languages(docs: DataFrame, known: DataFrame, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """(doc_id, language, score) for each row of ``docs`` (doc_id, text).

    ``known`` (doc_id, lang) names the language of some of the documents; at most ``most`` of each
    language, chosen by a hash of the id, are used for training.
    """
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = known.select("doc_id", "lang").filter("lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = known.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most).drop("rank")
    sample = sample_texts(docs, chosen).sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    names = sorted(set(sample.column("lang").to_pylist()))
    label = np.array([names.index(x) for x in sample.column("lang").to_pylist()], np.int64)
    field = train(Texts.of(sample.column("text").combine_chunks()), names, label) if names else None
    held = docs.sparkSession.sparkContext.broadcast(field)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if held.value is None:
            found, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        else:
            found, score = held.value.identify(Texts.of(batch.column("text")))
        columns = [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "language", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, language string, score double"
    return map_slices(docs.select("doc_id", "text"), "text", work, schema)
