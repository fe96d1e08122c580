"""Manifest and proofs against a tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from docloom.llm.manifest import folded_root, leaf_digest, merkle_manifest, proof_digest


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """Root and, for every node, the digests beside it level by level."""
    paths, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a:a + 8], groups[a:a + 8]) for a in range(0, len(nodes), 8)]
        for run, members in runs:
            for j, group in enumerate(members):
                for k in group:
                    paths[k].append((run[:j], run[j + 1:]))
        nodes, groups = [_hash(*run) for run, _ in runs], [sum(m, []) for _, m in runs]
    return nodes[0], paths


@pytest.fixture(scope="module")
def sizes():
    return {None: 9, "": 1, "a": 700, "b": 8, "z": 513, "é": 65}


def test_proofs_match_plain_tree(spark, sizes):
    rows = [(k, lang, f"text {k % 50}") for lang, n in sizes.items() for k in range(n)]
    rows[3] = (2, None, "text 2")  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    got = merkle_manifest(docs.drop("text"), "lang", "doc_id", "leaf").withColumns(
        {"digest": proof_digest(F.col("proof")), "folded": folded_root(F.col("leaf"), F.col("proof")),
         "forged": folded_root(F.sha2("leaf", 256), F.col("proof"))}).collect()
    assert len(got) == len(rows)
    trees = {lang: _tree([_hash(f"{len(str(i))}:{i}", f"{len(t)}:{t}") for i, x, t in sorted(r for r in rows if r[1] == lang)]) for lang in sizes}
    root, tops = _tree([trees[lang][0] for lang in sizes])
    for top, (lang, (subroot, paths)) in zip(tops, trees.items(), strict=True):
        own = [r for r in got if r["lang"] == lang]
        assert {(r["subroot"], r["root"], r["folded"]) for r in own} == {(subroot, root, root)}
        assert all(r["forged"] != root for r in own)
        assert sorted(r["digest"] for r in own) == sorted(_hash(*(d for a, b in p + top for d in a + b)) for p in paths)


def test_null_and_empty_fields_differ(spark):
    row = spark.sql("SELECT 'é' AS a, cast(null AS string) AS b, '' AS c").select(leaf_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row["d"] == _hash("2:é", "-", "0:")


def test_single_row_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None, "ab")], "doc_id long, lang string, leaf string")
    only = merkle_manifest(rows, "lang", "doc_id", "leaf").first()
    assert only["root"] == only["subroot"] == "ab" and only["proof"] == []
    assert merkle_manifest(rows.where("doc_id = 2"), "lang", "doc_id", "leaf").count() == 0
