"""Byte-pair encoding by automaton: texts to token ids and back.

The automaton reads tokens: an arc leads from a state over every token that may come next in an
encoded text. It starts as one state that every single byte leads back to. Merges are then compiled
one after the other, in their order of priority. The gadget of merge (u, v) gives u a state of its
own, takes the arc over v away from it, and adds the token uv, which is entered wherever u is and
leads where v leads. The finished table has a bit for each state and token: 50,000 merges make
15,000 states, so about 100 MB and three seconds for each Python worker, whatever the texts' size.

A word has exactly one path through the automaton, and so has each of its prefixes. Encoding
follows the table from the state after each prefix and keeps the last arc; decoding emits the
arcs' labels.

Rules for odd rows: a null text encodes like an empty one, to no tokens, and null ids decode to
an empty text; the strings of special tokens in a text become those tokens, as tokenizers do by
default. All columns are kept; one named like the result is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.words import short_batches

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Remembered(dict):
    """Values computed from their keys when they are first asked for."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Automaton:
    """Transitions between tokens, compiled from a list of merges.

    A state is a row of bits: bit ``token & 7`` of byte ``token >> 3`` tells whether an arc over
    ``token`` leaves it. All arcs over a token lead to ``after[token]``; ``start`` is the first state.
    """

    def __init__(self, letters: list[int], merges: list[tuple[int, int, int]]):
        """``letters``: tokens that no merge forms; ``merges``: left, right and formed token, by priority."""
        size = max([*letters, *(formed for _, _, formed in merges)]) + 1
        # Vocabularies need fewer states than a third of their merges; the table grows if one needs more.
        self.arcs = np.zeros((size // 8 + 1, len(merges) // 3 + 1), np.uint8)
        self.target = [-1] * size
        self.states = 1
        self.shared = [len(letters) + 1]  # Tokens that lead to each state; the start counts as one.
        for token in letters:
            self.arcs[token >> 3, 0] |= 1 << (token & 7)
            self.target[token] = 0
        for left, right, formed in merges:
            self._add_gadget(left, right, formed)
        rows = [row.tobytes() for row in np.ascontiguousarray(self.arcs[:, : self.states].T)]
        del self.arcs
        self.start = rows[0]
        self.after = [rows[state] if state >= 0 else b"" for state in self.target]

    def _add_gadget(self, left: int, right: int, formed: int) -> None:
        arcs, state, after = self.arcs, self.target[left], self.target[right]
        if state < 0 or not arcs[right >> 3, state] >> (right & 7) & 1:
            return  # Earlier merges never leave these two side by side.
        if self.shared[state] > 1 or left == right:
            # Of three equal tokens in a row the first two are merged: the merged one keeps the old state.
            if self.states == arcs.shape[1]:
                self.arcs = arcs = np.concatenate([arcs, np.zeros_like(arcs)], axis=1)
            arcs[:, self.states] = arcs[:, state]
            self.shared[state] -= 1
            self.shared.append(1)
            self.target[left] = state = self.states
            self.states += 1
        arcs[right >> 3, state] &= 255 - (1 << (right & 7))
        entered = arcs[left >> 3, : self.states] >> (left & 7) & 1
        arcs[formed >> 3, : self.states] |= entered << (formed & 7)
        self.target[formed] = after
        self.shared[after] += 1


class Tokenizer:
    """Encoder and decoder of a byte-level vocabulary given as a tokenizer JSON file's text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, letters = parsed["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.labels = {i: bytes(letters[c] for c in word) for word, i in vocabulary.items() if word not in special}
        self.labels |= {i: text.encode() for text, i in special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        # Every ending of a token, with the token's id where the ending is a whole token.
        self.endings = {label[k:]: -1 for i, label in self.labels.items() for k in range(1, len(label))}
        self.endings |= {self.labels[i]: i for word, i in vocabulary.items() if word not in special}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORDS)
        self.remembered = _Remembered(lambda word: np.array(self.encode_word(word.encode()), "<u4").tobytes())

    @cached_property
    def automaton(self) -> Automaton:
        """Compiled at the first word, as decoding needs the labels only."""
        formed = {token for _, _, token in self.merges}
        return Automaton([i for i in self.labels if i not in formed], self.merges)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        endings, after = self.endings, self.automaton.after
        last, state = [0] * (len(word) + 1), [self.automaton.start] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = endings[word[start:end]]
                if token >= 0 and state[start][token >> 3] >> (token & 7) & 1:
                    last[end], state[end] = token, after[token]
                    break
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.labels[last[end]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.cut.split(text) if self.cut else [text]
        encoded = (
            self.special[part] if i % 2 else b"".join(map(self.remembered.__getitem__, self.words.findall(part)))
            for i, part in enumerate(parts)
        )
        return b"".join(encoded)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        labels = map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(labels).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The compiled tokenizer, kept by each Python worker for its next tasks."""
    return Tokenizer(definition)


def _mapped(df: DataFrame, source: str, target: str, kind: str, method: str, definition: str) -> DataFrame:
    short_batches(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in df.columns if c != target]
    types = {"string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = getattr(tokenizer(held.value), method)
        empty = "" if method == "encode" else b""
        for batch in batches:
            made = pa.array([work(x.as_py() or empty) for x in batch.column(source)], types[kind])
            columns = [*(batch.column(c) for c in kept), made]
            yield pa.RecordBatch.from_arrays(columns, [*kept, target])

    schema = df.select(*kept, F.lit(None).cast(kind).alias(target)).schema
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, definition: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col`` as binary: little-endian unsigned 32-bit integers.

    ``definition`` is the content of the tokenizer's JSON file.
    """
    return _mapped(df, text_col, ids_col, "binary", "encode", definition)


def decode(df: DataFrame, definition: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of the token ids in ``ids_col``."""
    return _mapped(df, ids_col, text_col, "string", "decode", definition)
