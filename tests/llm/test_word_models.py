"""Spelling variants, fill-in-the-middle examples and text likelihood against plain versions of each."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.llm import infilling, likelihood, variants
from shiftlake.llm.rank_index import RankIndex


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_neighbours_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("aab一丁", k=rng.randint(7, 8))) for _ in range(900)})
    counted = {w: rng.choice([2, 2, 3, 40, 900]) for w in words}
    found = {r.word: tuple(r)[1:] for r in variants.group_variants(spark.createDataFrame(list(counted.items()), "word string, n long")).collect()}
    forms, near = {}, {w: [v for v in words if _near(v, w)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-counted[v], v), default=None)
        if best and counted[best] >= 10 * counted[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    assert len(forms) > 50 and any(forms[w] in forms for w in forms)
    assert found == {w: (forms.get(w), root(w), counted[w], len(near[w]), counted.get(forms.get(w))) for w in words}


def test_words_are_counted_with_their_made_up_misspellings(documents):
    texts = ["Señores, SEÑORES señorés", None, "", "abcdefgh1abcdefgh short", "abcdefgh" * 3000]
    expected = Counter()
    for i, text in enumerate(texts):
        for w in ["señores", "seÑores", "señorés"] if i == 0 else ["abcdefgh"] * 2 if i == 3 else [text] if i == 4 else []:
            h = zlib.crc32(f"{i}:{w}".encode())
            expected[w if h % 2 else w[: h % len(w)] + w[h % len(w) + 1 :]] += 1
    found = variants.count_words(documents(texts), variants.drop_letters(every=2))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 7}


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 10_000, 10_001, 10_002], np.cumsum(np.random.default_rng(1).integers(1, 3000, 5000))])
def test_rank_index_is_exact(values):
    values = np.array(values, np.int64)
    index = RankIndex.fit(values)
    assert (index.values(np.arange(len(values))) == values).all()
    evenly = RankIndex.fit(np.arange(0, 70_000, 7))
    assert len(evenly.first) == 1


def test_infilling_moves_whole_words_and_can_be_undone(documents):
    texts = [None, "", " ", "one", " one  two\n", "a <P> b", *[f"été {'word ' * i}\t中文 end" for i in range(60)]]
    rows = infilling.fill_in_middle(documents(texts), rearranged=100)
    rows = rows.withColumn("text", infilling.restore(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t or "" for t in texts]
    assert [r.n for r in rows[:6]] == [0, 0, 1, 1, 3, 3]
    assert [r.form for r in rows[:2]] == ["plain"] * 2 and rows[5].form == "plain"
    assert {r.form for r in rows[6:]} == {"psm", "spm"}
    for r in rows[6:]:
        middle = r.output.split("<M>")[1]
        assert len(middle) == r.middle_chars and r.text[r.prefix_chars :].startswith(middle)
        assert r.prefix_chars in (0, len(r.text)) or r.text[r.prefix_chars].isspace()


def _pieces(text: str | None):
    before = b"   "
    for word in [*(text or "").lower().split(), "\n"]:
        spelled = word.encode() if word == "\n" else word.encode() + b" "
        yield before + b" " + spelled[:3]
        if len(spelled) > 3:
            yield b" " + spelled
        before = (before + b" " + spelled[:-1])[-3:]


def _log_probability(contexts: dict[bytes, Counter], before: bytes, byte: int) -> float:
    out, excluded = 0.0, set()
    for length in range(len(before), -1, -1):
        left = {b: n for b, n in contexts.get(before[len(before) - length :], {}).items() if b not in excluded}
        if left:
            total = sum(left.values()) + len(left)
            if byte in left:
                return out + math.log10(left[byte] / total)
            out += math.log10(len(left) / total)
            excluded |= set(left)
    return out - math.log10(256 - len(excluded))


@pytest.mark.parametrize("common", [1, 20, 1 << 20])
def test_likelihood_equals_a_byte_by_byte_model(documents, common):
    known = ["the cat sat on the mat", "The cats sat", None, "the the the", "où est le chat"]
    texts = [*known, "the bat sät", "zzz 中", "", "the cat sat on the mat"]
    contexts = defaultdict(Counter)
    for text in known:
        for piece in _pieces(text):
            for i in range(4, len(piece)):
                for length in range(min(i, 5) + 1):
                    contexts[piece[i - length : i]][piece[i]] += 1
    words = Counter(w for t in known for w in [*(t or "").lower().split(), "\n"])
    found = likelihood.log_likelihood(documents(texts), F.col("doc_id") < len(known), common).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        score = sum(_log_probability(contexts, p[max(0, i - 5) : i], p[i]) for p in _pieces(text) for i in range(4, len(p)))
        tokens = [*(text or "").lower().split(), "\n"]
        by_word = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        assert tuple(row)[1:4] == (len(tokens), sum(w in words for w in tokens), words.total())
        assert (row.word_score, row.score) == (pytest.approx(by_word), pytest.approx(score))


def test_empty_tables_and_nothing_to_learn_from(documents):
    none = documents(["x"]).limit(0)
    assert likelihood.log_likelihood(none).count() == infilling.fill_in_middle(none).count() == 0
    assert variants.group_variants(variants.count_words(none)).count() == 0
    (row,) = likelihood.log_likelihood(documents(["ab"]), F.lit(False)).collect()
    assert row.score == pytest.approx(-4 * math.log10(256)) and row.n_known == 0
