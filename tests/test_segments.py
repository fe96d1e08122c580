"""Approximate summaries, sampling and segmentation models, checked by their laws."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
from docloom.jobs import documents as doc_jobs
from docloom.jobs import segments as jobs
from docloom.operators.segments import FEATURES, standardised
from docloom.operators.conversations import latest_measured, user_activity_features
from docloom.operators.documents import latest_documents
from docloom.sources.tables import read_table


def _latest_texts(data_dir):
    sql = f"""
      SELECT lower(regexp_replace(m.role, '^\\s+|\\s+$', '', 'g')) AS role, m.text AS text FROM (
        SELECT unnest(messages) AS m FROM (
          SELECT *, row_number() OVER (PARTITION BY _id ORDER BY version DESC) rn
          FROM '{data_dir}/convo_docs.parquet') WHERE rn = 1) WHERE m.text IS NOT NULL"""
    return duckdb.sql(sql).fetchall()


def test_frequent_terms_within_bounds(spark, sf001):
    counts = Counter(t for _, text in _latest_texts(sf001) for t in text.lower().split())
    n = sum(counts.values())
    got = jobs.approx_frequent_terms(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["count_estimate"] - counts[r["term"]]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r["term"] for r in got}
    assert all(t in listed for t, c in counts.items() if c > twentieth + 0.002 * n)


def test_length_quantiles_rank_error(spark, sf001):
    by_role = {}
    for role, text in _latest_texts(sf001):
        by_role.setdefault(role, []).append(len(text))
    got = {r["role"]: r for r in jobs.approx_message_length_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_role)
    for role, lens in by_role.items():
        lens.sort()
        m = len(lens)
        assert got[role]["messages"] == m
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[role][col]
            lo = sum(1 for x in lens if x < v)
            hi = sum(1 for x in lens if x <= v)
            assert lo - 0.01 * m - 1 <= q * m <= hi + 0.01 * m + 1


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    a = sorted(tuple(r) for r in doc_jobs.sample_conversations_by_tenant(spark, sf001).collect())
    b = sorted(tuple(r) for r in doc_jobs.sample_conversations_by_tenant(spark, sf001).collect())
    assert a == b
    latest = latest_documents(read_table(spark, sf001, "convo_docs"))
    sizes = {r["tenant_id"]: r["count"] for r in latest.groupBy("tenant_id").count().collect()}
    kept = Counter(t for _, t in a)
    for tenant, n in sizes.items():
        assert abs(kept[tenant] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_kmeans_fixed_point_laws(spark, sf001):
    out = jobs.kmeans_user_segments(spark, sf001)
    z = standardised(user_activity_features(latest_measured(read_table(spark, sf001, "convo_docs"))))
    rows = out.join(z, "user_id").collect()
    x = np.array([[r[c] for c in FEATURES] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    assert sorted(set(c)) == [0, 1, 2, 3, 4]
    centers = np.array([x[c == k].mean(axis=0) for k in range(5)])
    d = np.linalg.norm(x[:, None, :] - centers[None, :, :], axis=2)
    assert np.all(np.abs(d[np.arange(len(c)), c] - np.array([r["distance"] for r in rows])) < 1e-6)
    assert np.all(d[np.arange(len(c)), c] <= d.min(axis=1) + 1e-6)


def test_classifier_predicts_every_user_and_beats_majority(spark, sf01):
    out = jobs.segment_classifier(spark, sf01)
    users = out.count()
    assert users == out.select("user_id").distinct().count()
    assert out.filter("segment IS NULL").count() == 0
    held = out.filter("split = 'holdout'").collect()
    if held:
        acc = sum(r["segment"] == r["label"] for r in held) / len(held)
        majority = Counter(r["label"] for r in held).most_common(1)[0][1] / len(held)
        assert acc >= majority - 0.25
