"""Hard negatives against exhaustive scoring, and products by remainders against plain ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.llm.negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


@pytest.mark.parametrize(("width", "most"), [(64, 300), (64, 1 << 27), (5000, 40_000), (1, 1 << 30), (3, 5)])
def test_products_are_exact(width, most):
    r = np.random.default_rng(width)
    a, b = r.integers(-most, most + 1, (30, width)), r.integers(-most, most + 1, (40, width))
    assert (exact_products(a, b) == a @ b.T).all()


def _plain(vectors, labels, anchors):
    ids, out = np.arange(len(vectors)), []
    for i in anchors:
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            found = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out += [(i, p, k + 1, j, score[p], score[j]) for k, j in enumerate(found)]
    return sorted(out)


def test_negatives_match_exhaustive_scoring(spark):
    r = np.random.default_rng(5)
    x = r.standard_normal((400, 12)) * 0.3
    x[50:90] = x[3]  # ties
    labels = r.integers(0, 4, 400)
    labels[395] = 9  # alone with its label
    rows = [(k, v.tolist(), int(c), 0) for k, (v, c) in enumerate(zip(x, labels, strict=True))]
    odd = [(900, None, 1, 0), (901, [float("nan")] * 12, 1, 0), (902, [1.0] * 12, None, 0), (903, [None] * 12, 1, 0),
           (904, [1e300] * 12, 1, 0), (None, [1.0] * 12, 1, 0), rows[7]]
    got = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 5 == 0, block=64)
    assert sorted(map(tuple, got.collect())) == _plain(np.floor(256 * x).astype(int), labels, range(0, 400, 5))


def test_empty_table_and_short_vectors(spark):
    rows = [(0, [1.0], 1, 0), (1, [1.0, 5.0], 1, 0), (2, [0.75], 2, 0), (3, [], 2, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(docs, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(docs.where("vec_id > 9"), F.col("vec_id") == 0).count() == 0
