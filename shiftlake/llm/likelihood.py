"""Likelihood of texts under a byte model learned from the corpus, by prediction by partial matching.

The model is a trie of byte contexts. A byte is predicted from up to ``ORDER`` bytes before it; where it never
followed them, the model escapes to the context one byte shorter, and so on down to no context and then to
any byte at all. A context escapes as often as it met new bytes (its different bytes against all its
bytes), and a shorter context leaves out the bytes that the longer one would have predicted.

A text repeats few different pieces many times, so each piece is scored once and texts add up their
pieces. A word has two. Its joint is how it begins after what stood before it: the first ``HEAD`` bytes,
predicted with the last ``TAIL`` bytes before the space. Its rest needs no context from outside the word.
Three tables come out of the corpus, and all grow with it:

- the pieces with their counts, over all texts;
- the trie, as one row for each context and next byte. Both are packed into one integer;
- the pieces with their scores.

Pieces that make up at least one in ``COMMON`` of all are held by each task; there can never be more
than ``COMMON`` of them. All others are joined, and none of these can fill a task.

Texts are taken as lower-case words (A-Z only) with one space after each, then an end. Rules for odd rows: a
null or empty text has only its end; repeated rows count again in learning and score alike; without any
text to learn from, every byte is as likely as any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlake.llm.words import NON_SPACE, Texts, Words, lower_ascii, map_joined, map_slices
from shiftlake.session import run_folder

ORDER, TAIL, HEAD = 5, 3, 3
COMMON = 1 << 20
END = ord("\n")
SPACE = ord(" ")

# A gram is a context and the byte after it: up to ORDER + 1 bytes, below the length of the context.
_LENGTH_AT = 48
_PIECE = "word string, hash bigint, n_all bigint, n bigint"


# ---------------------------------------------------------------------------------------------
# Pieces and their counts
# ---------------------------------------------------------------------------------------------


def words_and_ends(batch: pa.RecordBatch, column: str) -> Words:
    """Lower-cased words of a text column (anything but ASCII white space), and the end of each text as a word.

    They stand in a buffer of their own with a space before each, and ``TAIL`` more before each text.
    """
    texts = Texts.of(batch.column(column))
    found = Words.of(Texts(lower_ascii(texts.data), texts.bounds), NON_SPACE)
    held = np.append(found.data, np.uint8(END))
    start = np.insert(found.start, found.first[1:], len(held) - 1)
    size = np.insert(found.end - found.start, found.first[1:], 1)
    first = found.first + np.arange(len(found.first))
    gap = np.ones(len(size), np.int64)
    gap[first[:-1]] += TAIL
    end = np.cumsum(size + gap)
    data = np.full(end[-1] + 1 if len(end) else 1, SPACE, np.uint8)
    data[ranges(end - size, size)] = held[ranges(start, size)]
    return Words(data, end - size, end, first)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indexes of several ranges, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def joints(words: Words) -> np.ndarray:
    """For each word the ``TAIL`` bytes before its space and its first ``HEAD`` bytes, as one integer.

    The space after a short word counts, and zeros fill up what then is missing.
    """
    packed = np.zeros(len(words.start), np.int64)
    for back in range(TAIL, 0, -1):
        packed = packed << 8 | words.data[words.start - 1 - back]
    last = np.where(words.data[words.start] == END, 0, words.end - words.start)
    for i in range(HEAD):
        packed = packed << 8 | np.where(i <= last, words.data[np.minimum(words.start + i, len(words.data) - 1)], 0)
    return packed


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = words_and_ends(batch, "text")
    learn = batch.column("learn").to_numpy(zero_copy_only=False)[words.rows].astype(np.int64)
    parts = []
    for keys in (words.hashes().view(np.int64), joints(words)):
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        n = np.bincount(which, learn, len(first)).astype(np.int64)
        spelled = pa.nulls(len(first), pa.string()) if parts else words.array(first)
        parts.append((spelled, pa.array(keys), pa.array(np.bincount(which, minlength=len(first))), pa.array(n)))
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*parts)], ["word", "hash", "n_all", "n"])


def count_pieces(docs: DataFrame) -> DataFrame:
    """(word, hash, n_all, n): pieces of ``docs`` (text, learn), how often they occur and how often to learn from.

    For a joint, ``word`` is NULL and ``hash`` the joint itself.
    """
    return map_slices(docs, "text", _count, _PIECE).groupBy("word", "hash").agg(F.sum("n_all").alias("n_all"), F.sum("n").alias("n"))


# ---------------------------------------------------------------------------------------------
# The trie
# ---------------------------------------------------------------------------------------------


def _predicted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    # The bytes of all pieces in one buffer and, for each byte to predict, its place, the bytes before it and its row.
    words = Words.of(Texts.of(batch.column("word")), NON_SPACE).spaced()
    size = np.maximum(words.end - words.start - HEAD + 1, 0)
    at = ranges(words.start + HEAD, size)
    before = at - np.repeat(words.start - 1, size)
    row = np.repeat(words.rows, size)

    joint = np.flatnonzero(batch.column("word").is_null().to_numpy(zero_copy_only=False))
    packed = batch.column("hash").to_numpy()[joint].astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - TAIL - HEAD :]
    spelled = np.insert(packed, TAIL, SPACE, axis=1)
    which, place = np.nonzero(spelled[:, TAIL + 1 :])
    place += TAIL + 1
    data = np.concatenate([words.data, spelled.ravel()])
    at = np.append(at, len(words.data) + which * spelled.shape[1] + place)
    return data, at, np.append(before, place), np.append(row, joint[which])


def _pack(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    packed = np.full(len(at), length, np.int64)
    packed <<= _LENGTH_AT - 8 * (length + 1)
    for back in range(length, -1, -1):
        packed = packed << 8 | data[at - back]
    return packed


def _grams(batch: pa.RecordBatch) -> pa.RecordBatch:
    # All grams of the pieces in the batch, with contexts of every length, counted as often as their pieces.
    data, at, before, row = _predicted(batch)
    n = batch.column("n").to_numpy()[row]
    found, counts = [], []
    for length in range(ORDER + 1):
        far = before >= length
        grams, which = np.unique(_pack(data, at[far], length), return_inverse=True)
        found.append(grams)
        # Whole numbers below 2 ** 53 stay exact.
        counts.append(np.bincount(which, n[far], len(grams)).astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (found, counts)], ["gram", "n"])


def _longest_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
    # The grams that make up each piece, each with the longest context there is.
    data, at, before, row = _predicted(batch)
    gram = np.where(before >= ORDER, _pack(data, at, ORDER), _pack(data, at, ORDER - 1))
    columns = [batch.column(c).take(pa.array(row)) for c in ("hash", "n_all")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(gram)], ["hash", "n_all", "gram"])


def _context(gram: Column) -> Column:
    return F.shiftright(gram, 8)


def _shorter(packed: Column, length_at: int) -> Column:
    # A gram or a context without its first byte; NULL where it has no context to shorten.
    length = F.shiftright(packed, length_at)
    rest = length_at // 8 - ORDER  # Bytes that follow the context: one in a gram, none in a context.
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), ((length - 1 + rest) * 8).cast("int")) - 1
    return F.when(length > 0, F.shiftleft(length - 1, length_at) + packed.bitwiseAND(low))


def contexts(grams: DataFrame) -> DataFrame:
    """For each context of the trie ``grams`` (gram, n): how it predicts, and how its shorter one goes on.

    ``total`` and ``kinds`` count all bytes that followed and the different ones. ``left`` and ``left_kinds``
    count the same for the context one byte shorter, without the bytes that this one predicts itself.
    """
    known = grams.filter("n > 0").select("gram", "n", _context(F.col("gram")).alias("context"))
    shorter = known.select(F.col("gram").alias("shorter"), F.col("n").alias("n_shorter"))
    # A gram of the shorter context always exists, as each byte is counted with all of them.
    own = known.withColumn("shorter", _shorter(F.col("gram"), _LENGTH_AT)).join(shorter, "shorter", "left").groupBy("context")
    own = own.agg(F.sum("n").alias("total"), F.count("n").alias("kinds"), F.sum("n_shorter").alias("taken"))
    above = own.select(F.col("context").alias("above"), F.col("total").alias("above_total"), F.col("kinds").alias("above_kinds"))
    own = own.withColumn("above", _shorter(F.col("context"), _LENGTH_AT - 8)).join(above, "above", "left")
    return own.select(
        "context", "total", "kinds", (F.col("above_total") - F.col("taken")).alias("left"), (F.col("above_kinds") - F.col("kinds")).alias("left_kinds")
    )


def predictions(grams: DataFrame) -> DataFrame:
    """(gram, score): log10 probability of each gram with a context of ``ORDER`` bytes or one less.

    Every byte of a piece has such a context.
    Most were seen, and their own context predicts them. The others go through all shorter contexts.
    """
    nodes = contexts(grams)
    length = F.shiftright("gram", _LENGTH_AT)
    longest = grams.filter(length >= ORDER - 1)
    seen = longest.filter("n > 0").withColumn("context", _context(F.col("gram"))).join(nodes, "context")
    seen = seen.select("gram", (F.log10("n") - F.log10(F.col("total") + F.col("kinds"))).alias("score"))

    tried = longest.filter("n = 0").select("gram", F.explode(F.sequence(F.lit(0), length.cast("int"))).alias("length"))
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), ((F.col("length") + 1) * 8).cast("int")) - 1
    at = F.shiftleft(F.col("length").cast("bigint"), _LENGTH_AT) + F.col("gram").bitwiseAND(low)
    tried = tried.withColumn("at", at).withColumn("context", _context(F.col("at")))
    counts = grams.filter("n > 0").select(F.col("gram").alias("at"), "n")
    tried = tried.join(counts, "at", "left").join(nodes, "context", "left")
    each = Window.partitionBy("gram")
    tried = tried.withColumns(
        {
            "known": F.max(F.when(F.col("total").isNotNull(), F.col("length"))).over(each),
            "found": F.coalesce(F.max(F.when(F.col("n").isNotNull(), F.col("length"))).over(each), F.lit(-1)),
        }
    )
    unseen = tried.groupBy("gram").agg(F.sum(_step()).alias("score"))
    return seen.unionByName(unseen)


def _step() -> Column:
    # What the context of one length adds to the score of a byte first predicted at length `found`.
    at, known, found = F.col("length"), F.col("known"), F.col("found")
    escape = F.when(F.col("left_kinds") > 0, F.log10("left_kinds") - F.log10(F.col("left") + F.col("left_kinds"))).otherwise(0.0)
    return (
        F.when(at == found, F.log10("n")).otherwise(0.0)
        + F.when(at == known, F.when(found < known, F.log10("kinds")).otherwise(0.0) - F.log10(F.col("total") + F.col("kinds"))).otherwise(0.0)
        # From this context the model goes on to the shorter one, which escapes again or predicts.
        + F.when((at <= known) & (at > found + 1), escape).otherwise(0.0)
        + F.when((at <= known) & (at == found + 1) & (at > 0), -F.log10(F.col("left") + F.col("left_kinds"))).otherwise(0.0)
        # No context knows the byte: any of those not seen at all.
        + F.when((at == 0) & (found < 0), -F.log10(F.greatest(256 - F.coalesce("kinds", F.lit(0)), F.lit(1)))).otherwise(0.0)
    )


# ---------------------------------------------------------------------------------------------
# Texts
# ---------------------------------------------------------------------------------------------


def score_pieces(pieces: DataFrame, folder: str) -> DataFrame:
    """(hash, n_all, score) for each of ``pieces``: the log10 probability of its bytes."""
    spark = pieces.sparkSession
    grams = map_joined(pieces, "word", _grams, "gram bigint, n bigint")
    grams.groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/trie")
    predictions(spark.read.parquet(f"{folder}/trie")).write.parquet(f"{folder}/predictions")
    parts = map_joined(pieces, "word", _longest_grams, "hash bigint, n_all bigint, gram bigint")
    predicted = spark.read.parquet(f"{folder}/predictions")
    return parts.join(predicted, "gram").groupBy("hash", "n_all").agg(F.sum("score").alias("score"))


def _scorer(held: Broadcast) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    # Adds up the common pieces of each text and lists the others.
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, n, scores = held.value
        words = words_and_ends(batch, "text")
        keys = np.append(words.hashes().view(np.int64), joints(words))
        rows = np.tile(words.rows, 2)
        place = np.searchsorted(known, keys)
        place[place == len(known)] = 0
        common = known[place] == keys if len(known) else np.zeros(len(keys), bool)
        place, row = place[common], rows[common]
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(rows[rare], kind="stable")]
        bounds = np.searchsorted(rows[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
        totals = [np.bincount(row, v[place], batch.num_rows).astype(float) for v in (n > 0, np.log10(n + 1), scores)]
        columns = {
            "row": batch.column("row"),
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(words.counts),
            "n_known": pa.array(totals[0].astype(np.int64)),
            "counts": pa.array(totals[1]),
            "score": pa.array(totals[2]),
            "rare": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[rare])),
        }
        return pa.RecordBatch.from_pydict(columns)

    return score


def log_likelihood(docs: DataFrame, learn_from: Column | None = None, common: int = COMMON) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, word_score, score) for each row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the text, learned from the rows where ``learn_from`` holds
    (default: all). For comparison, ``word_score`` takes each word by its own frequency, with one added to every
    count and one for all unknown words; ``n_known`` counts the words that were learned, and
    ``train_tokens`` all that the model learned from. The end of a text counts as a word.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "likelihood")
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    count_pieces(docs.select("text", learn.alias("learn"))).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    # Only words count as known or unknown; a short one has no bytes besides its joint.
    words = pieces.select("hash", F.when(F.col("word").isNull(), 0).otherwise(F.col("n")).alias("n"), "n_all")
    scores = words.join(score_pieces(pieces, folder), ["hash", "n_all"], "left").fillna(0.0, ["score"])
    scores.write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    totals = scores.agg(*[F.coalesce(c, F.lit(0)) for c in (F.sum("n"), F.count_if(F.col("n") > 0), F.sum("n_all"))]).first()
    often = scores.filter(F.col("n_all") * common >= totals[2]).orderBy("hash").select("hash", "n", "score").toArrow()
    held = spark.sparkContext.broadcast(tuple(often.column(c).to_numpy() for c in ("hash", "n", "score")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {id_type}, n_tokens bigint, n_known bigint, counts double, score double, rare array<bigint>"
    map_slices(rows, "text", _scorer(held), schema).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    rare = texts.select("row", F.explode("rare").alias("hash")).join(scores.select("hash", "n", F.col("score").alias("s")), "hash")
    rare = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_counts"), F.sum("s").alias("more")
    )
    every = np.log10(totals[0] + totals[1] + 1)
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals[0]).cast("bigint").alias("train_tokens"),
        (F.col("counts") + F.coalesce("more_counts", F.lit(0.0)) - F.col("n_tokens") * float(every)).alias("word_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )
