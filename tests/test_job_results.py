"""Results of jobs against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from docloom.jobs import documents, publishing
from docloom.plans import catalog, sinks
from docloom.session import fresh_dir, fresh_name
from tests.compare import assert_same, normalise
from tests.replay import load_rows


def test_peek_shows_the_first_events(spark, sf001):
    rows = sorted(load_rows(sf001, "convo_changes"), key=lambda r: r["event_id"])[:5]
    want = [(k + 1, r["event_id"], r["op"], r["doc_id"], r["cluster_ts"]) for k, r in enumerate(rows)]
    assert normalise(publishing.peek_table(spark, sf001).collect()) == normalise(want)


def test_rendered_rows_hold_every_value(spark, sf001):
    rows = sorted(load_rows(sf001, "convo_docs"), key=lambda r: (r["_id"], r["version"]))[:10]
    got = documents.rows_to_json(spark, sf001).orderBy("position").collect()
    for made, row in zip(got, rows, strict=True):
        text = json.loads(made["json"])
        assert made["_id"] == row["_id"] and set(text) == {k for k, v in row.items() if v is not None}
        assert [m.get("text") for m in text["messages"]] == [m["text"] for m in row["messages"]] and text["tags"] == row["tags"]
        assert row["cost_usd"] is None or Decimal(str(text["cost_usd"])) == row["cost_usd"]


def test_deleted_events_by_tenant(spark, sf001):
    assert_same(publishing.run_sql(spark, sf001), sf001,
                "SELECT tenant_id, count(DISTINCT event_id) AS events FROM convo_changes WHERE op = 'delete' GROUP BY tenant_id")
    with pytest.raises(AnalysisException):
        catalog.run_sql(spark, "SELECT nothing FROM nowhere")


def _export(sf001):
    for row in load_rows(sf001, "convo_export"):
        try:
            doc = json.loads(row["body"])
        except ValueError:
            yield row, None, "malformed" if row["body"].strip() else "blank"
        else:
            yield row, doc, None if isinstance(doc, dict) else "not_object"


def test_every_line_is_loaded_or_quarantined(spark, sf001):
    want = [(r["line_id"], r["file_name"], r["line_no"], reason, r["body"]) for r, _, reason in _export(sf001) if reason]
    assert want and normalise(publishing.quarantine_bad_lines(spark, sf001).collect()) == normalise(want)


def _kind(v):
    if isinstance(v, dict):
        names = {"$oid": "oid", "$date": "date", "$numberLong": "long", "$numberDecimal": "decimal", "$binary": "binary"}
        return names.get(next(iter(v)), "object") if len(v) == 1 else "object"
    return {bool: "boolean", int: "integer", float: "fraction", str: "string", list: "array"}[type(v)]


def test_segments_by_tier_and_behaviour(spark, sf001):
    segment = {r["user_id"]: r["segment"] for r in documents.latest_segment_label(spark, sf001).collect()}
    tenant = {r["user_id"]: r["tenant_id"] for r in documents.latest_user_profile(spark, sf001).collect()}
    tier = {r["tenant_id"]: r["tier"] for r in load_rows(sf001, "tenants")}
    users = Counter((tier.get(tenant.get(u)), s) for u, s in segment.items())
    of_tier = Counter(t for t, _ in users.elements())
    assert normalise(documents.tenant_segment_mix(spark, sf001).collect()) == normalise([(t, s, n, n / of_tier[t]) for (t, s), n in users.items()])
    groups = defaultdict(list)
    for r in documents.user_activity_features(spark, sf001).collect():
        if r["user_id"] in segment:
            groups[segment[r["user_id"]]].append(r)
    mean = lambda rows, c: sum(r[c] for r in rows if r[c] is not None) / max(1, sum(r[c] is not None for r in rows)) if any(r[c] is not None for r in rows) else None
    columns = ["conversations", "mean_messages", "api_share", "escalated_share", "mean_csat"]
    assert normalise(documents.user_segment_profile(spark, sf001).collect()) == normalise(
        [(s, len(rows), *(mean(rows, c) for c in columns)) for s, rows in groups.items()])


def test_empty_marker_leaves_the_table_alone(spark, sf0001):
    ns, root = fresh_name("kept"), fresh_dir(spark, "kept")
    catalog.create_namespace(spark, ns)
    sinks.replace_table(spark.range(4), f"{ns}.t", root)
    assert sinks.empty_marker(spark, f"{root}/marker") is None
    assert spark.table(f"{ns}.t").count() == 4 and sinks.read_marker(spark, f"{root}/marker").first()[0] == "job_ran"
