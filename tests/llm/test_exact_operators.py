"""Operators with an exact answer, compared with plain restatements of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import shutil
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from shiftlake.llm import bpe, decontaminate, fixity, repeats, sharding, simhash
from shiftlake.llm.graph import connected_components
from shiftlake.llm.queries import tokenizer_definition

# Made-up texts with the cases that break text code: nothing, spaces, long runs, other scripts.
ODD = [None, "", " \t\n", "a", "a" * 3000, "1 " * 2000, "é漢 😀 \u0001 b", "same words here", "same words here"]


def _mixed(seed: int, n: int, words: list[str]) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]


def test_decontamination_equals_a_search_for_every_window(spark, documents):
    rng = random.Random(1)
    items = [*_mixed(2, 8, list("abcdefgh")), "Short One", None, "", "a b"]
    texts = ODD + [" ".join(rng.sample([t for t in items if t], 2)).upper() for _ in range(30)] + _mixed(3, 30, list("ab"))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for text in texts:
        doc, hit, found = words(text), set(), set()
        for item, w in enumerate(map(words, items)):
            size = min(4, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
            for i in range(len(doc)):
                if tuple(doc[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        expected.append((len(doc), len(hit), sorted(found)))
    for block in (1 << 20, 100):
        out = decontaminate.find_contamination(documents(texts), benchmark, window=4, shingle=2, block_bytes=block)
        assert [tuple(r) for r in out.orderBy("doc_id").select("n_words", "n_hit", "items").collect()] == expected
    clean = decontaminate.find_contamination(documents(texts), benchmark.limit(0))
    assert clean.filter("n_hit > 0").count() == 0


def test_tokens_equal_the_tokenizers_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ODD + _mixed(4, 50, ["lllll", "it's", "<|endoftext|>", "2024", "naïve", "====", "\n\n", "ing", "漢字"])
    encoded = bpe.encode(documents(texts), tokenizer_definition())
    rows = bpe.decode(encoded, tokenizer_definition()).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")


def merged_by_priority(word: tuple[int, ...], merges: list[tuple[int, int, int]]) -> list[int]:
    """Tokens of a word by joining pairs from left to right, one merge after the other."""
    tokens = list(word)
    for left, right, formed in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == (left, right):
                tokens[i : i + 2] = [formed]
            i += 1
    return tokens


def accepted(automaton: bpe.Automaton, word: tuple[int, ...], labels: dict[int, tuple[int, ...]], state: bytes):
    """Every path of the word through the automaton from a state on."""
    if not word:
        yield []
    for token, label in labels.items():
        if word[: len(label)] == label and state[token >> 3] >> (token & 7) & 1:
            for rest in accepted(automaton, word[len(label) :], labels, automaton.after[token]):
                yield [token, *rest]


def test_each_word_has_one_path_and_it_is_the_merged_one():
    chance = random.Random(7)
    for _ in range(150):
        letters = chance.randint(1, 3)
        labels, merges = {i: (i,) for i in range(letters)}, []
        for _ in range(chance.randint(0, 9)):
            left, right = chance.choices(list(labels), k=2)
            if labels[left] + labels[right] not in labels.values():
                merges.append((left, right, len(labels)))
                labels[len(labels)] = labels[left] + labels[right]
        automaton = bpe.Automaton(list(range(letters)), merges)
        for length in range(8):
            word = tuple(chance.choices(range(letters), k=length))
            assert list(accepted(automaton, word, labels, automaton.start)) == [merged_by_priority(word, merges)]


def test_simhash_groups_equal_all_pairs_of_fingerprints(documents):
    base = _mixed(5, 1, [f"w{i}" for i in range(500)])[0].split() * 4
    near = [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(0, len(base), 2)]
    texts = ODD + near + _mixed(6, 60, list("abcde"))
    prints = []
    for text in texts:
        w = (re.sub("[A-Z]", lambda m: m[0].lower(), text or "")).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = simhash.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [(r.fingerprint % (1 << 64), r.component_id) for r in rows] == list(zip(prints, group))


def test_long_posting_lists_link_what_all_pairs_link():
    rng = np.random.default_rng(0)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 40, (300, 5)).astype(np.uint64), axis=1)
    prints = np.unique(np.append(flips, flips[:50] ^ np.uint64(0xFFFFF00000)))
    group = simhash._classes(prints, 4)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    reached = near.copy()
    for _ in range(10):
        reached = (reached.astype(int) @ near.astype(int)) > 0
    assert ((group[:, None] == group) == reached).all()


def test_lists_shared_out_over_tasks_keep_all_links(spark):
    # Four classes of fingerprints that share three bytes, and some further apart.
    rng = random.Random(8)
    middles = [0xABCDEF | rng.getrandbits(40) << 24 for _ in range(4)]
    prints = {m ^ 1 << rng.randrange(24, 64) ^ 1 << rng.randrange(24, 64) for m in middles for _ in range(60)}
    prints = sorted(prints | {0xABCDEF | rng.getrandbits(40) << 24 for _ in range(40)})
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    distinct = spark.createDataFrame(rows, "first_id long, fingerprint long")
    for size in (30, 150, 100_000):
        found = {r.node: r.component for r in connected_components(simhash.links(distinct, 4, size)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == group


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(200).selectExpr("id + 1 AS a", "id AS b")
    star = spark.range(1001, 1400).selectExpr("id AS a", "1000L AS b")
    odd = spark.createDataFrame([(5000, 5000), (None, 3), (7, 8), (8, 7)], "a long, b long")
    rows = connected_components(chain.union(star).union(odd)).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 0) for i in range(201)} | {(i, 1000) for i in range(1000, 1400)}
    assert len(rows) == 601


@pytest.mark.parametrize("letters, length", [("ab", 12), ("abcdef ", 10), ("é漢a", 9)])
def test_repeated_bytes_equal_a_count_of_every_string(documents, letters, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices(letters, k=rng.randint(5, 40))) for _ in range(8)]
    texts = ODD + ["".join(rng.choices([*parts, rng.choice(letters) * 20, "".join(rng.choices(letters, k=15))], k=6)) for _ in range(80)]
    held = [(t or "").encode() for t in texts]
    often = Counter(b[i : i + length] for b in held for i in range(len(b) - length + 1))
    expected = []
    for b in held:
        gone = {j for i in range(len(b) - length + 1) if often[b[i : i + length]] > 1 for j in range(i, i + length)}
        expected.append((len(gone), sum(j - 1 not in gone for j in gone), bytes(x for i, x in enumerate(b) if i not in gone)))
    rows = repeats.remove_repeats(documents(texts), length).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected


def test_shards_are_even_even_with_a_text_copied_most_often(documents):
    texts = ODD + ["copied " * 9] * 600 + _mixed(7, 400, list("abc"))
    rows = sharding.shard_by_size(documents(texts)).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, len((t or "").encode()) + 1) for i, t in enumerate(texts)]
    held, slots = Counter(), {}
    for r in rows:
        held[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(held) == 8 and max(held.values()) - min(held.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_audit_names_damaged_missing_and_extra_records(spark):
    good = spark.range(400).selectExpr(
        "concat('part-', id % 3) AS file", "id * 900 AS offset", "900L AS length", "sha2(string(id), 256) AS digest"
    )
    assert fixity.audit(good, good).count() == 0 == fixity.audit(good.limit(0), good.limit(0)).count()
    other = good.filter("offset != 90000").withColumn("digest", F.expr("if(offset = 1800, 'x', digest)"))
    added = spark.createDataFrame([("part-9", 0, 5, "abc")], other.schema)
    rows = fixity.audit(good, other.union(added)).orderBy("status").collect()
    assert [(r.file, r.offset, r.status) for r in rows] == [
        ("part-2", 1800, "damaged"), ("part-9", 0, "extra"), ("part-1", 90000, "missing")
    ]


@pytest.mark.parametrize("part_bytes", ["128m", "5000b"])
def test_a_byte_changed_in_a_stored_archive_is_found(spark, scratch, part_bytes):
    html = "CASE id % 5 WHEN 0 THEN null WHEN 1 THEN concat('\r\n\r\n', id) ELSE repeat('é<p>\r\n', int(id * 7)) END"
    records = fixity.page_records(spark.range(0, 60, 1, 2).selectExpr("id AS page_id", "null AS url", f"{html} AS html"))
    fixity.write_archive(records, f"{scratch}/good")
    shutil.copytree(f"{scratch}/good", f"{scratch}/bad", ignore=shutil.ignore_patterns("*.crc"))
    fixity.write_archive(records, f"{scratch}/packed", "gzip")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        good = fixity.archive_digests(spark, f"{scratch}/good")
        stored = {"-".join(p.name.split("-")[:2]): p for p in Path(scratch, "bad").glob("part-*")}
        found = good.orderBy("file", "offset").collect()
        assert len(stored) == 2 and len(found) == 60
        for row in found:
            data = stored[row.file[:10]].read_bytes()[row.offset :]
            assert data.startswith(b"WARC/1.0\r\nWARC-Type")
            start = 0 if row.offset == 0 else len(fixity.VERSION)
            assert hashlib.sha256(data[start : start + row.length]).hexdigest() == row.digest
        assert fixity.audit(good, fixity.archive_digests(spark, f"{scratch}/packed")).count() == 0

        hit = found[44]
        path = stored[hit.file[:10]]
        data = bytearray(path.read_bytes())
        data[hit.offset + 60] ^= 1
        path.write_bytes(data)
        rows = fixity.audit(good, fixity.archive_digests(spark, f"{scratch}/bad")).collect()
        assert [(r.file, r.offset, r.status) for r in rows] == [(hit.file, hit.offset, "damaged")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_repetitive_items_and_documents_take_little_memory(spark):
    # Made-up texts of one word over and over: every window is the same, and fits at every place.
    text = "ha " * 100_000
    docs = spark.createDataFrame([(1, text), (2, "ha " * 9), (3, text + "ho")], "doc_id long, text string")
    items = spark.createDataFrame([("a", text), ("b", "ha " * 10), ("c", "ha ha ho"), ("d", "ha ha hi")], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, items).collect()}
    assert found == {1: (100_000, 100_000, ["a", "b"]), 2: (9, 0, []), 3: (100_001, 100_001, ["a", "b", "c"])}
