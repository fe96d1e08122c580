"""Backlog, retention, segment terms and held-out accuracy against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from docloom.jobs import documents, segments
from docloom.operators import users
from docloom.operators.segments import held_out_segments, segment_accuracy
from tests.compare import assert_same, normalise
from tests.replay import by_doc, first_deliveries, latest_docs, load_rows


def _day(ts):
    return (ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts).date()


def replay_backlog(events):
    """Walk through every document's events and look at it each evening."""
    last = max(_day(e["cluster_ts"]) for e in events)
    first = {}
    for e in events:
        first[e["tenant_id"]] = min(first.get(e["tenant_id"], last), _day(e["cluster_ts"]))
    counts = {(t, d0 + dt.timedelta(i)): Counter() for t, d0 in first.items() for i in range((last - d0).days + 1)}
    for evs in by_doc(first_deliveries(events)[0]).values():
        live, status, evenings = False, None, {}
        for e in evs:
            if e["op"] in ("insert", "replace"):
                live, status = True, json.loads(e["full_doc"]).get("status")
            elif e["op"] == "delete":
                live = False
            elif live:
                status = json.loads(e["updated_fields"] or "{}").get("status", status)
                status = None if "status" in (e["removed_fields"] or []) else status
            evenings[_day(e["cluster_ts"])] = (status or "").strip().lower() if live else None
        day, now = min(evenings), None
        while day <= last:
            now = evenings.get(day, now)
            if now is not None:
                counts[evs[0]["tenant_id"], day][now if now in ("open", "closed", "escalated") else "other"] += 1
            day += dt.timedelta(1)
    return [(t, d, sum(c.values()), c["open"], c["closed"], c["escalated"], c["other"]) for (t, d), c in counts.items()]


def test_retention(spark, sf001):
    assert_same(documents.monthly_user_retention(spark, sf001), sf001, users.MONTHLY_USER_RETENTION_SQL)


def test_segment_terms(spark, sf001):
    label = {}
    for r in sorted(load_rows(sf001, "segment_labels"), key=lambda r: (r["labeled_at"], r["label_id"])):
        label[r["user_id"]] = r["segment"].strip().lower()
    used = defaultdict(set)
    for d in latest_docs(sf001):
        for m in d["messages"]:
            if (m["role"] or "").strip().lower() == "user" and m["text"] is not None and d["user_id"] in label:
                used[d["user_id"]].update(m["text"].lower().split())
    used = {u: t for u, t in used.items() if t}
    sizes = Counter(label[u] for u in used)
    terms = defaultdict(Counter)
    for u, found in used.items():
        for t in found:
            terms[t][label[u]] += 1
    expected = []
    for s, n in sizes.items():
        others = len(used) - n
        scored = []
        for t, c in terms.items():
            if c[s]:
                share, other = c[s] / n, (sum(c.values()) - c[s]) / others if others else 0.0
                scored.append((other - share, t, c[s], share, other))
        expected += [(s, i, t, c, a, b, a - b) for i, (_, t, c, a, b) in enumerate(sorted(scored)[:10], 1)]
    assert normalise(documents.segment_terms(spark, sf001).collect()) == normalise(expected)


def test_held_out_accuracy(spark, sf01):
    rows = segments.segment_classifier_accuracy(spark, sf01).collect()
    total = sum(r["users"] for r in rows)
    assert total == len({r["user_id"] for r in load_rows(sf01, "segment_labels")})
    assert sum(r["correct"] for r in rows) / total >= 0.6


def test_accuracy_with_a_single_label(spark):
    """One labelled user leaves nothing to learn from, so nothing is predicted."""
    features = spark.createDataFrame(
        [(1, 2, 3.0, 0.1, 0.2, None, 5.0), (2, 1, 1.0, 0.0, 0.0, 4.0, None)],
        "user_id long, conversations long, mean_messages double, api_share double, escalated_share double, mean_csat double, mean_user_words double")
    labels = spark.createDataFrame([(9, "casual")], "user_id long, segment string")
    assert [tuple(r) for r in segment_accuracy(held_out_segments(features, labels)).collect()] == [("casual", 1, 0, 0.0)]
