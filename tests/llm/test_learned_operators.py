"""Trained operators: held-out accuracy on the stored tables, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftlake.llm import language, quality_classifier, quality_rules, queries

ODD = [None, "", " \n", "123 !!", "word", "x" * 5000, "same text", "same text"]


@pytest.fixture
def tables_dir(data_dir):
    return f"{data_dir}/sf0.1"


def test_quality_on_held_out_labels(spark, tables_dir):
    scored = queries.document_quality(spark, tables_dir).filter("held_out")
    rows = scored.join(queries.table(spark, tables_dir, "labels"), "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) > 0.98 * len(rows)
    assert sum(r.quality == 1 and not r.predicted for r in rows) < 0.01 * len(rows)


def test_language_on_held_out_documents(spark, tables_dir):
    found = queries.document_languages(spark, tables_dir).filter("held_out")
    rows = found.join(queries.table(spark, tables_dir, "documents"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_rules_keep_good_documents_and_reject_bad_ones(spark, tables_dir):
    judged = queries.quality_rule_verdicts(spark, tables_dir).filter("NOT base_failed")
    share = judged.join(queries.table(spark, tables_dir, "labels"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = {r[0]: r[1] for r in share.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_every_labelled_document_counts_for_the_rules(spark):
    # Made-up counts: of 21,000 documents only the one whose id comes last by its hash is bad.
    last = spark.range(21_000).orderBy(F.xxhash64("id").desc()).first()[0]
    rows = spark.range(21_000).select(F.col("id").alias("doc_id"), (F.col("id") == last).alias("bad"), F.rand(3).alias("r"), F.rand(4).alias("s"))
    usual = {"n_words": "100", "word_chars": "400 + 100 * r", "n_symbols": "3 * s", "n_dup_lines": "0", "n_repeat_words": "0"}
    usual |= {"n_distinct_words": "40 + 20 * s", "n_capitals": "10 + 10 * r", "n_marks": "5 + 9 * s"}
    counts = [F.expr(f"bigint(if(bad, 95, {usual[c]}))" if c == "n_distinct_words" else f"bigint(if(bad and '{c}' <> 'n_words', 900, {usual[c]}))").alias(c) for c in quality_rules.COUNTS]
    labelled = rows.select("doc_id", *counts, F.expr("int(not bad)").alias("quality")).localCheckpoint()
    forest, most = quality_rules.fit(labelled)
    rejected = quality_rules.with_anomaly(labelled, forest).filter(F.col("anomaly") > most)
    assert [r.doc_id for r in rejected.collect()] == [last]


def test_odd_rows_with_and_without_labels(spark, documents):
    docs = documents(ODD)
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, None), (99, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.score for r in quality_classifier.score_quality(docs, known).orderBy("doc_id").collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores) and scores[6] == scores[7]
        assert quality_rules.judge(docs, known).filter("kept").count() == 0
    langs = spark.createDataFrame([(4, "aa"), (5, "bb"), (0, None)], "doc_id long, lang string")
    for known in (langs, langs.limit(0)):
        rows = language.identify_languages(docs, known).orderBy("doc_id").collect()
        assert [r.language for r in rows[:4]] == ["und"] * 4 and len(rows) == len(ODD)
    assert language.identify_languages(docs.limit(0), langs).count() == 0
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
