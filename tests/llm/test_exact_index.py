"""Exact copies against plain grouping, the directory's growth, and texts that share a hash."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from docloom.llm import exact_index
from docloom.llm.exact_index import copy_groups, grow_directory, write_index

SCHEMA = "doc_id long, text string, digest string"


def _expected(rows):
    groups = {}
    for at, (i, text, _) in enumerate(rows):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, at))
    out = []
    for body, members in groups.items():
        best = min(members)
        keep = None if best[1] else best[2]
        digest = hashlib.sha256(body.encode()).hexdigest()
        out += [(None if m[1] else m[2], keep, len(members), m == best, digest) for m in members]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    hot = [(k, "the same words " * 20 + " " * (k % 3), "x") for k in range(100, 600)]
    odd = [(1, None, ""), (2, "", None), (3, " \t\r\n\x0b\x0c", ""), (4, " ", ""), (5, "word " * 60_000, ""), (6, "word" * 60_000, ""),
           (7, "a b", ""), (7, "a b", ""), (7, "ab", ""), (None, "ab ", ""), (None, "lone", ""), (8, "Ab", "")]
    return hot + odd + [(k, f"text {k // 2}", "") for k in range(1000, 1100)]


def test_groups_match_plain_grouping(spark, rows, tmp_path):
    entries = write_index(spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id"), f"{tmp_path}/index", bucket_bytes=5000)
    assert entries.select("part").distinct().count() > 1  # the hot text was split
    got = [tuple(r) for r in copy_groups(entries).collect()]
    # which of the wholly equal rows stays is open, so rows are compared without their places
    assert sorted(got, key=repr) == _expected(rows)


def test_texts_with_one_hash_stay_apart(spark, tmp_path, monkeypatch):
    same_key = lambda bodies: np.full(len(bodies), 1 << 63, np.uint64)
    monkeypatch.setattr(exact_index, "_keys", same_key)
    docs = spark.createDataFrame([(k, f"text {k % 3}", None) for k in range(12)], SCHEMA)
    # functions of this module travel by name, so the workers are given the changed hash by value
    monkeypatch.setattr(exact_index._sizes, "__module__", "__main__")
    got = copy_groups(write_index(docs, f"{tmp_path}/index")).toPandas()
    assert (got["keep_id"] == got["doc_id"] % 3).all() and (got["group_size"] == 4).all()


def test_empty_table(spark, tmp_path):
    assert copy_groups(write_index(spark.createDataFrame([], SCHEMA), f"{tmp_path}/index")).count() == 0


def test_directory_doubles_until_buckets_fit():
    slots, n = grow_directory(np.array([1, 1, 1, 1, 9, 1, 1, 1]), 4)
    assert n == 4 and len(slots) == 8  # only the crowded eighth needed three bits
    assert len(set(slots[:4])) == 1 and slots[4] != slots[5] and slots[6] == slots[7]
    assert grow_directory(np.zeros(8), 1)[1] == 1
