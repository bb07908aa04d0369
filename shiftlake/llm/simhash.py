"""Near-duplicate documents by SimHash: 64-bit fingerprints a few bits apart.

Fingerprints are indexed by the values of their eight bytes, each at its own position. Two
fingerprints at most ``max_bits`` apart differ in at most that many bytes, so they share at
least ``8 - max_bits`` positional bytes. Posting lists of single bytes would pair off much of
the corpus, so the lists are kept for byte triples chosen so that any four shared positions
contain one. Within a list the shared bytes of each pair are tallied; pairs that reach the
guaranteed minimum are verified bit by bit.

Rules for odd rows: a null or empty text, or one of white space, has fingerprint zero, which
links like any other; a text shorter than a shingle is one shingle; equal fingerprints are
always one group, so repeated rows are grouped; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.graph import connected_components
from shiftlake.llm.words import NON_SPACE, Texts, Words, lower_ascii, map_slices
from shiftlake.session import run_folder

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that one task compares at once.
LIST_SIZE = 100_000

_GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def position_triples() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four of the eight positions contain one.

    Four positions over three groups put either three in one group, or two in one group and
    one in the group after it.
    """
    inside = [t for g in _GROUPS for t in combinations(g, 3)]
    across = [(*pair, x) for i, g in enumerate(_GROUPS) for pair in combinations(g, 2) for x in _GROUPS[(i + 1) % 3]]
    return inside + across


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, seed: int = SEED) -> DataFrame:
    """(doc_id, fingerprint) of each row: bit by bit the majority over its word shingles' hashes."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = _majority_bits(Texts.of(batch.column("text")), shingle, seed)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), "text", work, f"doc_id {id_type}, fingerprint bigint")


def _majority_bits(texts: Texts, shingle: int, seed: int) -> np.ndarray:
    words = Words.of(Texts(lower_ascii(texts.data), texts.bounds), NON_SPACE).spaced()
    counts = words.counts
    each = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    base = np.cumsum(each) - each
    at = np.arange(each.sum()) + np.repeat(words.first[:-1] - base, each)
    to = at + np.repeat(np.minimum(counts, shingle), each) - 1
    held, digest = memoryview(words.data), xxhash.xxh64_intdigest
    spans = zip(words.start[at].tolist(), words.end[to].tolist())
    hashes = np.fromiter((digest(held[a:b], seed) for a, b in spans), np.uint64, len(at))
    out = np.zeros(len(counts), np.int64)
    if len(hashes):
        full = np.flatnonzero(each)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, base[full], axis=0, dtype=np.int64)
        major = np.packbits(2 * ones > each[full][:, None], axis=1, bitorder="little")
        out[full] = major.view(np.int64).ravel()
    return out


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, seed: int = SEED
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links between fingerprints
    at most ``max_bits`` (0 to 4) apart. Links are made between distinct fingerprints, so
    a text repeated any number of times weighs as one.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4: the index covers four shared positions")
    spark = docs.sparkSession
    path = run_folder(spark, "fingerprints")
    fingerprints(docs, shingle, seed).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct, max_bits))
    classes = distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(distinct: DataFrame, max_bits: int, list_size: int = LIST_SIZE) -> DataFrame:
    """(a, b): links that connect the same rows of (first_id, fingerprint) as all close pairs do.

    A posting list is compared in one task up to about ``list_size`` fingerprints; longer ones
    are shared out.
    """
    keys = []
    for number, triple in enumerate(position_triples()):
        mask = sum(255 << (8 * p) for p in triple)
        signed = mask - (1 << 64) if mask >> 63 else mask
        shared = F.col("fingerprint").bitwiseAND(F.lit(signed))
        keys.append(F.struct(F.lit(number).alias("positions"), shared.alias("bytes")))
    postings = distinct.select(F.explode(F.array(*keys)).alias("key"), "first_id", "fingerprint")
    postings = postings.select("key.positions", "key.bytes", "first_id", "fingerprint")
    postings = _share_out(postings, list_size)
    ordered = postings.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, prints, starts in _whole_lists(batches):
            for a, b in _link_lists(ids, prints, starts, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    id_type = distinct.schema["first_id"].dataType.simpleString()
    return ordered.mapInArrow(work, f"a {id_type}, b {id_type}").distinct()


def _share_out(postings: DataFrame, list_size: int) -> DataFrame:
    """The postings with each list above ``list_size`` replaced by shorter ones that hold all its pairs.

    The fingerprints of a long list are dealt to blocks of half that size, and every two blocks
    make a list of their own, numbered after the triples.
    """
    spark, key = postings.sparkSession, ["positions", "bytes"]
    path = run_folder(spark, "long-lists")
    blocks = F.ceil(F.count("*") * 2 / list_size).alias("blocks")
    postings.groupBy(*key).agg(blocks).filter("blocks > 2").write.parquet(path)
    long = spark.read.parquet(path)
    if long.isEmpty():
        return postings
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: 1 + F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    pair = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("pair")
    shared = postings.join(long, key, "left").select("positions", "bytes", "first_id", "fingerprint", pair)
    number = F.col("positions") + len(position_triples()) * F.col("pair")
    return shared.select(number.alias("positions"), "bytes", "first_id", "fingerprint")


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    # Batches of sorted postings, cut where a posting list begins; lists of one are left out.
    held: list[pa.RecordBatch] = []

    def flush(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions, shared, ids, prints = (c.to_numpy() for c in table.columns)
        new = np.append(True, (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1]))
        alone = new & np.append(new[1:], True)
        return ids[~alone], prints[~alone].view(np.uint64), np.flatnonzero(new[~alone])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[-1] for c in (0, 1)]
        if held and last != [held[0].column(c)[-1] for c in (0, 1)]:
            # The last list of this batch may go on in the next one.
            mine = (batch.column(0).to_numpy() == last[0].as_py()) & (batch.column(1).to_numpy() == last[1].as_py())
            cut = int(np.argmax(mine))
            yield flush(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield flush(pa.Table.from_batches(held))


#: Lists up to this length are compared in step; longer ones one by one.
_SHORT = 64


def _link_lists(ids, prints, starts, max_bits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.append(starts[1:], len(ids)) if len(starts) else starts
    short = ends - starts <= _SHORT
    size = np.where(short, ends - starts, 0)
    at = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
    stop = np.repeat(ends, size)
    for step in range(1, _SHORT):
        more = at + step < stop
        at, stop = at[more], stop[more]
        if not len(at):
            break
        near = at[_close(prints[at], prints[at + step], max_bits)]
        if len(near):
            yield ids[near + step], ids[near]
    for a, b in zip(starts[~short].tolist(), ends[~short].tolist()):
        group = _classes(prints[a:b], max_bits)
        moved = np.flatnonzero(group != np.arange(b - a))
        yield ids[a:b][moved], ids[a:b][group[moved]]


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    # Count filter on shared positional bytes, then the exact distance of those that pass.
    differs = x ^ y
    shared = np.zeros(len(differs), np.int8)
    for position in range(8):
        shared += (differs >> np.uint64(8 * position)) & np.uint64(255) == 0
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differs[near]) <= max_bits
    return near


def _classes(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each print the index of one print of its class, equal for all it is connected to.

    Long lists come from large groups of near copies, nearly all of one class. Two members of
    that class need no comparison, so only the prints outside it are compared with the list.
    """
    group = np.arange(len(prints))
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1)
    middle = np.packbits(2 * bits.sum(axis=0) > len(prints)).view(np.uint64)[0]
    core = int(np.argmin(np.bitwise_count(prints ^ middle)))
    for i in [core, *range(len(prints))]:
        if i != core and group[i] == group[core]:
            continue
        near = _close(prints, np.full(len(prints), prints[i]), max_bits)
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group
