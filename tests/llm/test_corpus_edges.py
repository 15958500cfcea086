"""Edge cases of the corpus jobs: omitted end tags, rare words, missing labels, written shards and the whole pipeline."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gavel.llm import language_model, main_text, quality, queries, sharding

LINE = "The council met on Monday and agreed to repair the old stone bridge before the winter"


@pytest.mark.parametrize("html, want", [
    # The head and body may lack their tags, and hidden elements their ends.
    (f"<!DOCTYPE html><title>Town news</title><meta charset=utf-8><p>{LINE}.<p>Work starts in May.", f"{LINE}.\nWork starts in May."),
    (f"<html><head><title>Town news</title><body><p>{LINE}.</p></html>", f"{LINE}."),
    (f"<body><article><p hidden>draft<p>{LINE}.</article></body>", f"{LINE}."),
    (f"<body><article><ul><li style='display:none'>draft<li>{LINE}</ul><p>End of it.</p></article>", f"{LINE}\nEnd of it."),
    (f"<body><article><p>{LINE} <span hidden>draft</p><p>Work starts.</p></article>", f"{LINE}\nWork starts."),
    # Names of elements within a line take no words from it.
    (f"<article><p>See the <a class='related link'>second law</a> of motion. {LINE}.</p></article>", f"See the second law of motion. {LINE}."),
    # Formulas are text.
    (f"<article><p>Here <math><mi>E</mi><mo>=</mo><mi>m</mi></math> holds. {LINE}.</p></article>", f"Here E=m holds. {LINE}."),
])
def test_main_text_follows_the_rules_for_omitted_tags(spark, html, want):
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert main_text.extracted(pages).first().text == want


def test_counts_of_very_many_rare_words_are_exact(spark):
    """Every word occurs once, but for a few: no held-out text may borrow the count of another word."""
    rows = [(i, " ".join(f"{i:x}q{k:x}" for k in range(2500)) + (" shared" if i % 3 == 0 else "")) for i in range(500)]
    found = language_model.scored(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    shared = sum(not r.held_out and r.doc_id % 3 == 0 for r in found)
    train = [r for r in found if not r.held_out]
    tokens, different = sum(r.n_tokens for r in train), 2500 * len(train) + 2
    for r in found:
        counts = [len(train), *[shared] * (r.doc_id % 3 == 0), *[0 if r.held_out else 1] * 2500]
        assert r.n_known == sum(c > 0 for c in counts) and r.train_tokens == tokens
        want = sum(math.log10((c + 1) / (tokens + different + 1)) for c in counts)
        assert abs(r.base_score - want) < 1e-6 * abs(want)


def made_documents(size: int) -> list[tuple]:
    rng = random.Random(3)
    return [(i, " ".join(rng.choices([f"{a}{b}" for a in "bdfgklmnprst" for b in "aeiou"], k=60)), "en", f"s{i % 3}", 0) for i in range(size)]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def test_without_labels_the_fixed_rules_decide(spark):
    docs = spark.createDataFrame([*made_documents(30), (90, "too short", "en", "s0", 0), (91, None, "en", "s0", 0)], DOCUMENTS)
    nobody = spark.createDataFrame([], "doc_id long")
    for trusted in (nobody, spark.createDataFrame([(7777,)], "doc_id long")):
        verdicts = quality.judged(docs, trusted).collect()
        assert {r.doc_id for r in verdicts if r.kept} == {r.doc_id for r in verdicts if not r.base_failed} == set(range(30))
        assert {r.doc_id for r in quality.good_documents(docs, trusted).collect()} == set(range(30))


def test_pipeline_drops_what_its_stages_name_and_keeps_the_rest(spark, scratch):
    clean = made_documents(40)
    copy = clean[3][1].split()
    passage = " ".join(clean[5][1].split()[20:40])
    odd = [(100, clean[3][1], "en", "s1", 0), (101, "word " * 80, "en", "s1", 0), (102, None, "en", None, 0), (103, " ".join(copy), "de", "s2", 0)]
    spark.createDataFrame([*clean, *odd], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    assert sorted(r.doc_id for r in docs.collect()) == [i for i in range(40) if i != 5]
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} <= set(range(40)) - {5} and len(result) > 20
    assert all(re.fullmatch("s[01]*", r.shard) for r in result)


def test_written_shards_hold_every_row_within_the_limit(spark, scratch):
    rows = [(i, "x" * (i % 50), "own") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard_bytes string")
    sharding.write_shards(docs, f"{scratch}/shards", limit=1000)
    back = spark.read.parquet(f"{scratch}/shards")
    per = back.withColumn("file", F.input_file_name()).groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.max("shard_bytes").alias("said"), F.count_distinct("file").alias("files"))
    assert all(r.n == r.said <= 1000 and r.files == 1 for r in per.collect())
    assert {(r.doc_id, r.text) for r in back.collect()} == {r[:2] for r in rows} and back.count() == 400
    docs.write.parquet(f"{scratch}/in/documents.parquet")
    assert queries.corpus_shards(spark, f"{scratch}/in").count() == 400
