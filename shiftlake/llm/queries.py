"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir).

The operators keep their full results (spans, token ids, classes); these jobs reduce them to
one row per document with digests, so that two runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlake.llm import (
    bpe,
    decontaminate,
    infilling,
    language,
    likelihood,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    variants,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sha256_of(parts: Column) -> Column:
    """Lower-case hex digest of an array of strings, comma-joined."""
    return F.sha2(F.concat_ws(",", parts), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    found = decontaminate.find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        sha256_of(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, with digests of the token ids and of the text they decode to."""
    definition = tokenizer_definition()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def size_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, the shards equal in bytes."""
    placed = sharding.shard_by_size(table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "anomaly")


def _id_remainder(divisor: int) -> Column:
    # The part a document belongs to when rows are held out by their id.
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = _id_remainder(4) == 2
    found = language.identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


#: A document is taken as good from this probability on.
GOOD_FROM = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels")
    held_out = _id_remainder(5) == 0
    scored = quality_classifier.score_quality(table(spark, tables_dir, "documents"), labels.filter(~held_out))
    good = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", good)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur elsewhere."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents, some with a made-up misspelling, grouped under the form they vary."""
    counted = variants.count_words(table(spark, tables_dir, "documents"), variants.drop_letters(every=31))
    return variants.group_variants(counted.filter(F.col("n") >= variants.MIN_COUNT))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training, with digests of the output and the text restored from it."""
    examples = infilling.fill_in_middle(table(spark, tables_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document, under word counts and a byte model learned from six sevenths of them."""
    held_out = _id_remainder(7) == 2
    scored = likelihood.log_likelihood(table(spark, tables_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        "score",
    )
