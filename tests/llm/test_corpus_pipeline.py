"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_mixing_keeps_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "one two three", "a"), (1, "four five six", "a")], "doc_id long, text string, source string")
    assert {r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()} == {None, 1}


def test_documents_left_with_line_breaks_only_go(spark):
    text = "first line\n\nsecond line\n\nthird line\n\n"
    docs = spark.createDataFrame([(k, text, len(text)) for k in (1, 2)], "doc_id long, text string, n_chars int")
    assert [r.doc_id for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()] == [1]


def test_toxic_and_copied_documents_go(spark, tmp_path):
    clean = [" ".join(f"w{(k * 7 + j * (k + 3)) % 97}" for j in range(60)) for k in range(120)]
    rows = [(k, t + (" vile nasty words" if k % 3 == 0 else ""), "a") for k, t in enumerate(clean)]  # made-up insults
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {k for k in range(120) if k % 3}
    copies = docs.where("doc_id % 3 = 1").unionByName(spark.createDataFrame([(900, clean[1] + " more", "b"), (None, clean[1], "b")], docs.schema))
    left = corpus_pipeline.drop_near_copies(spark, copies, "")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {k for k in range(120) if k % 3 == 1} | {None}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")
def test_whole_pipeline(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001)
    assert 0 < got.count() and "doc_id" in got.columns
