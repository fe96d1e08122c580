"""Vector operators against exhaustive comparison, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from docloom.llm.components import connected_components
from docloom.llm.neighbours import nearest_neighbours
from docloom.llm.vector_dedup import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    r = np.random.default_rng(3)
    x = r.standard_normal((700, 24))
    x[100:160] = x[7] + 0.15 * r.standard_normal((60, 24))
    x[200:240] = x[8]
    return x.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def rows(spark, vectors):
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [float("inf")] + [1.0] * 23), (904, [None] + [1.0] * 23)]
    return spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(i, v, None) for i, v in odd], SCHEMA)


def test_near_vectors_match_all_pairs(rows, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(near))
    for _ in range(len(near)):
        label = np.array([label[row].min() for row in near])
    got = near_vector_groups(rows, block=128).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links.iloc[:700] == near.sum(1) - 1).all() and (got.component_id.iloc[:700] == label).all()
    odd = got.loc[900:]
    assert len(odd) == 5 and (odd.n_links == 0).all() and odd.kept.all()


def test_neighbours_reach_recall(rows, vectors):
    got = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), share=50).toPandas()
    hits = 0
    for q in range(0, 700, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(700), distance))[:10]
        part = got[got.query_id == q].sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11)) and np.allclose(part.score, distance[part.vec_id])
        hits += len({*part.vec_id} & {*best})
    assert hits >= 0.9 * len(got) and set(got.query_id) == set(range(0, 700, 20))


def test_few_rows_are_all_found(spark, vectors):
    few = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors[:5])], SCHEMA)
    assert nearest_neighbours(few, few).count() == 20
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0 and near_vector_groups(few.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert all(got.get(k, 1) == 1 for k in range(1, 41)) and all(got.get(k, 100) == 100 for k in range(100, 130)) and len(got) >= 68
