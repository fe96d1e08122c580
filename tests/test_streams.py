"""Streaming loads: same results as the batch rules, and restarts neither lose nor repeat."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docloom.jobs import streams as jobs
from docloom.sources.tables import read_table
from docloom.streaming import changes as sc
from tests.compare import normalise


def test_dedupe_stream_keeps_each_event_once(spark, sf0001):
    log = jobs.stream_dedupe_events(spark, sf0001)
    events = read_table(spark, sf0001, "convo_changes")
    assert log.count() == log.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    firsts = events.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    assert log.join(firsts, ["event_id", "arrived_at"]).count() == log.count()


def _hourly_brute_force(rows, delay_s=7200):
    rows = sorted(rows, key=lambda r: (r["arrived_at"], r["event_id"]))
    seen, best, out = set(), None, {}
    for r in rows:
        prior = best
        best = r["cluster_ts"] if best is None else max(best, r["cluster_ts"])
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        if prior is not None and (prior - r["cluster_ts"]).total_seconds() > delay_s:
            continue
        hour = r["cluster_ts"].replace(minute=0, second=0, microsecond=0)
        key = (r["tenant_id"], hour)
        ev, msg = out.get(key, (0, 0))
        adds = r["op"] == "update" and any(k.startswith("messages.") for k in json.loads(r["updated_fields"] or "{}"))
        out[key] = (ev + 1, msg + int(adds))
    return sorted((k[0], k[1], v[0], v[1]) for k, v in out.items())


def test_hourly_windows_match_per_event_rule(spark, sf0001):
    got = normalise(jobs.hourly_message_windows_stream(spark, sf0001).collect())
    rows = read_table(spark, sf0001, "convo_changes").collect()
    assert got == normalise(_hourly_brute_force(rows))


def test_export_stream_loads_each_document_line_once(spark, sf0001):
    from docloom.sources.export import decode_typed_values

    got = normalise(jobs.stream_export_lines(spark, sf0001).collect())
    want = normalise(decode_typed_values(read_table(spark, sf0001, "convo_export")).collect())
    assert got == want


def test_prefix_max_matches_running_max(spark):
    # Made-up rows spanning several buckets, including ties in the first order column.
    rows = [(i // 3, i, (i * 37) % 11) for i in range(40)]
    df = spark.createDataFrame(rows, "t BIGINT, k BIGINT, v BIGINT").withColumn("ts", F.timestamp_seconds(F.col("t") * 50))
    got = {r["k"]: r["_prior_max"] for r in sc.prefix_max_before(df, ["ts", "k"], "v", 60_000_000).collect()}
    best, want = None, {}
    for _, k, v in rows:
        want[k] = best
        best = v if best is None else max(best, v)
    assert got == want
