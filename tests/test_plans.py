"""Publishing, previews, markers, verification, checks, merges and incremental loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docloom.jobs import publishing as jobs
from docloom.plans import catalog, checks, merge, publish, sinks
from docloom.plans.verify import verify_load
from docloom.session import fresh_dir, fresh_name
from docloom.sources.tables import read_table
from tests.compare import normalise


@pytest.fixture()
def ns(spark):
    name = fresh_name("t")
    catalog.create_namespace(spark, name)
    return name


def test_replace_keeps_old_table_when_write_fails(spark, sf001, ns):
    root = fresh_dir(spark, "replace")
    table = catalog.qualified(ns, "t")
    labels = read_table(spark, sf001, "user_profiles")
    sinks.replace_table(labels, table, root)
    broken = labels.withColumn("plan", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        sinks.replace_table(broken, table, root)
    assert normalise(spark.table(table).collect()) == normalise(labels.collect())


def test_replace_changes_schema_and_twice_is_same(spark, sf001):
    first = jobs.replace_table(spark, sf001)
    second = jobs.replace_table(spark, sf001)
    profiles = read_table(spark, sf001, "user_profiles")
    assert first.columns == profiles.columns
    assert normalise(first.collect()) == normalise(profiles.collect()) == normalise(second.collect())


def test_fallback_route_when_direct_write_fails(spark, sf001, ns):
    docs = read_table(spark, sf001, "convo_docs")

    def failing(df, table, location):
        raise RuntimeError("direct write refused")

    route, rows = publish.publish_with_fallback(docs, catalog.qualified(ns, "docs"), fresh_dir(spark, "fb"), failing)
    assert route == "staged" and rows == docs.count()
    assert normalise(spark.table(catalog.qualified(ns, "docs")).collect()) == normalise(docs.collect())


def test_publish_with_fallback_job_round_trips(spark, sf001):
    out = jobs.publish_with_fallback(spark, sf001)
    docs = read_table(spark, sf001, "convo_docs")
    assert {r["route"] for r in out.select("route").distinct().collect()} == {"direct"}
    assert normalise(out.drop("route").collect()) == normalise(docs.collect())


def test_verify_load_counts_differences(spark, sf001):
    src = read_table(spark, sf001, "convo_changes")
    dropped = src.filter(F.col("event_id") != src.agg(F.min("event_id")).first()[0])
    changed = src.withColumn(
        "op", F.when(F.col("event_id") == src.agg(F.max("event_id")).first()[0], F.lit("changed")).otherwise(F.col("op"))
    )
    r = verify_load(src, src).first()
    assert (r["missing_rows"], r["extra_rows"], r["ok"]) == (0, 0, True)
    r = verify_load(src, dropped).first()
    assert r["missing_rows"] >= 1 and r["extra_rows"] == 0 and not r["ok"]
    r = verify_load(src, changed).first()
    assert r["missing_rows"] == r["extra_rows"] >= 1 and not r["ok"]


def test_verify_load_job_passes(spark, sf001):
    r = jobs.verify_load(spark, sf001).first()
    n = read_table(spark, sf001, "convo_docs").count()
    assert tuple(r) == (n, n, 0, 0, True)


def test_csv_preview_round_trips_awkward_values(spark):
    # Made-up values for the test: edge spaces, empty vs null, quotes, backslash, newline, non-ASCII.
    rows = [(1, " a ", dt.datetime(2025, 1, 1, 0, 0, 0, 123456), [1, 2]),
            (2, "", None, []), (3, None, None, None), (4, 'q"x', None, [3]),
            (5, "b\\", None, [4]), (6, "x\ny é", None, [5]), (7, "\\N", None, [6])]
    df = spark.createDataFrame(rows, "i INT, v STRING, t TIMESTAMP, a ARRAY<INT>")
    path = f"{fresh_dir(spark, 'csv')}/p"
    assert sinks.csv_preview(df, path, 100, ["i"]) is None
    back = sinks.read_csv_preview(spark, path, sinks.preview_schema(df)).orderBy("position").collect()
    assert [(r["i"], r["v"], r["t"]) for r in back] == [(i, v, t) for i, v, t, _ in rows]
    assert [r["a"] for r in back] == ["[1,2]", "[]", None, "[3]", "[4]", "[5]", "[6]"]


def test_csv_preview_job_matches_first_rows(spark, sf001):
    out = jobs.csv_preview(spark, sf001).orderBy("position").collect()
    want = read_table(spark, sf001, "convo_docs").orderBy("_id", "version").limit(100).collect()
    assert len(out) == 100
    for got, exp in zip(out, want):
        for c in ("_id", "status", "lang", "created_at", "updated_at", "version", "cost_usd", "csat"):
            assert got[c] == exp[c], c


def test_header_only_preview_for_no_rows(spark):
    df = spark.createDataFrame([], "i INT, v STRING")
    path = f"{fresh_dir(spark, 'csv')}/p"
    assert sinks.csv_preview(df, path) is None
    assert sinks.read_csv_preview(spark, path, sinks.preview_schema(df)).count() == 0


def test_empty_marker_keeps_table(spark, sf001):
    marker = jobs.write_empty_marker(spark, sf001).collect()
    assert [tuple(r) for r in marker] == [("job_ran",)]


def test_list_tables_leaves_out_views(spark, sf0001):
    got = sorted(r["table_name"] for r in jobs.list_tables(spark, sf0001).collect())
    assert got == sorted(jobs.PROJECT_TABLES)


def test_checks_continue_after_failures_and_timeouts(spark):
    # Made-up statements for the test: one fails to resolve, one runs past its deadline.
    stmts = spark.createDataFrame(
        [(1, "SELECT 1 AS x", 30), (2, "SELECT * FROM no_such_table_here", 30),
         (3, "SELECT sum(hash(id)) FROM range(1000000000000)", 1), (4, "  select 2 as y  ", 30)],
        "position INT, statement STRING, deadline_s INT",
    )
    rows = checks.run_checks(spark, stmts).collect()
    report = {r["position"]: r for r in rows}
    assert report[1]["success"] and report[1]["row_count"] == 1
    assert not report[2]["success"] and report[2]["error"]
    assert not report[3]["success"] and report[3]["error"] == "timeout"
    assert report[4]["success"] and report[4]["row_count"] == 1
    summary = checks.check_summary(spark.createDataFrame(rows, checks.REPORT_SCHEMA)).first()
    assert tuple(summary) == ("partial_success", 4, 2, 2)


def test_check_summary_job(spark, sf0001):
    assert tuple(jobs.check_summary(spark, sf0001).first()) == ("partial_success", 10, 8, 2)


def test_upsert_expected_and_idempotent(spark, sf001, ns):
    out = jobs.upsert_documents(spark, sf001)
    docs = read_table(spark, sf001, "convo_docs")
    assert out.count() == docs.select("_id").distinct().count()
    best = docs.groupBy("_id").agg(F.max("version").alias("version"))
    assert out.join(best, ["_id", "version"]).count() == out.count()
    root = fresh_dir(spark, "upsert")
    table = catalog.qualified(ns, "u")
    sinks.replace_table(docs, table, root)
    merge.upsert_table(spark, table, docs, root)
    once = normalise(spark.table(table).collect())
    merge.upsert_table(spark, table, docs, root)
    assert normalise(spark.table(table).collect()) == once


def _daily_runs(rows):
    """The runs of a plain day-by-day load."""
    seen, out = set(), []
    rows = sorted(rows, key=lambda r: r["arrived_at"])
    day, last = rows[0]["arrived_at"].date(), rows[-1]["arrived_at"].date()
    while day <= last:
        today = [r for r in rows if r["arrived_at"].date() == day]
        new = {r["event_id"]: r for r in today if r["event_id"] not in seen}
        seen |= set(new)
        out.append((day, len(new), len(today) - len(new), sum(r["cluster_ts"].date() < day for r in new.values())))
        day += dt.timedelta(days=1)
    return out


def test_incremental_load_in_several_calls_equals_daily_runs(spark, sf001):
    changes = read_table(spark, sf001, "convo_changes")
    # Two days without arrivals, the first right after the end of a call.
    changes = changes.filter(~F.to_date("arrived_at").cast("string").isin("2025-10-01", "2025-10-05"))
    target = f"{fresh_dir(spark, 'inc')}/t"
    first = merge.incremental_load(spark, changes, target, until="2025-09-30").collect()
    rest = merge.incremental_load(spark, changes, target).collect()
    again = merge.incremental_load(spark, changes, target).collect()
    assert sorted(map(tuple, rest)) == sorted(map(tuple, again)) == _daily_runs(changes.collect())
    assert set(first) < set(rest)
    loaded = spark.read.parquet(target)
    assert loaded.count() == loaded.select("event_id").distinct().count() == sum(r["loaded"] for r in rest)


def test_incremental_load_repeats_days_whose_report_is_missing(spark, sf0001, monkeypatch):
    changes = read_table(spark, sf0001, "convo_changes")
    target = f"{fresh_dir(spark, 'inc')}/t"
    merge.incremental_load(spark, changes, target, until="2025-09-30")
    load_days = merge._load_days

    def stopped(*args):
        load_days(*args)
        raise RuntimeError("stopped before the report")

    with monkeypatch.context() as patch:
        patch.setattr(merge, "_load_days", stopped)
        with pytest.raises(RuntimeError):
            merge.incremental_load(spark, changes, target, until="2025-11-30")
    runs = merge.incremental_load(spark, changes, target)
    assert sorted(map(tuple, runs.collect())) == _daily_runs(changes.collect())
    assert spark.read.parquet(target).count() == changes.select("event_id").distinct().count()


def test_incremental_load_raises_read_errors(spark, sf0001, monkeypatch):
    def unreadable(*_):
        raise OSError("storage is away")

    monkeypatch.setattr(merge, "path_exists", unreadable)
    with pytest.raises(OSError):
        merge.incremental_load(spark, read_table(spark, sf0001, "convo_changes"), f"{fresh_dir(spark, 'inc')}/t")


def test_register_lake_table_reads_every_row(spark, sf001):
    out = jobs.register_lake_table(spark, sf001)
    src = read_table(spark, sf001, "convo_changes")
    assert normalise(out.drop("day").collect()) == normalise(src.collect())


def test_partitioned_publish_counts(spark, sf001):
    out = jobs.partitioned_publish(spark, sf001)
    n = read_table(spark, sf001, "convo_docs").select("_id").distinct().count()
    assert out.agg(F.sum("conversations")).first()[0] == n


def test_ingest_collection_report(spark, sf001):
    r = jobs.ingest_collection(spark, sf001).first()
    assert r["blank_lines"] + r["bad_lines"] + r["loaded_rows"] == r["source_lines"]
    assert (r["table_rows"], r["missing_rows"], r["extra_rows"], r["route"], r["ok"]) == (r["loaded_rows"], 0, 0, "direct", True)


def test_parquet_to_table_and_counts(spark, sf001):
    out = jobs.parquet_to_table(spark, sf001)
    n = read_table(spark, sf001, "convo_docs").count()
    assert {r[0] for r in out.select("staged_rows").distinct().collect()} == {n}
    assert jobs.count_table_sql(spark, sf001).first()[0] == read_table(spark, sf001, "convo_changes").count()


def test_publish_after_audit(spark, sf001):
    first, second = [r.asDict() for r in jobs.publish_after_audit(spark, sf001).orderBy("candidate").collect()]
    docs = spark.read.parquet(f"{sf001}/convo_docs.parquet")
    ids = docs.select("_id").distinct().count()
    assert first == {"candidate": 1, "candidate_rows": ids, "repeated_ids": 0, "unknown_tenants": 0, "published": True, "table_rows": ids}
    assert second["candidate_rows"] == docs.count() and second["repeated_ids"] > 0
    assert not second["published"] and second["table_rows"] == ids


def test_compact_table(spark, sf001):
    row = jobs.compact_table(spark, sf001).first()
    events = spark.read.parquet(f"{sf001}/convo_changes.parquet")
    days = events.selectExpr("to_date(arrived_at)").distinct().count()
    assert row["rows_before"] == row["rows_after"] == events.count()
    assert (row["missing_rows"], row["extra_rows"], row["files_after"]) == (0, 0, 1)
    assert row["files_before"] >= days


def test_failed_compaction_keeps_the_table(spark, ns, monkeypatch):
    root = fresh_dir(spark, "compact")
    table = catalog.qualified(ns, "numbers")
    sinks.replace_table(spark.range(100).repartition(5), table, root)

    def broken(*_, **__):
        raise RuntimeError("storage failed")

    monkeypatch.setattr(publish, "register_table", broken)
    with pytest.raises(RuntimeError):
        publish.compact_table(spark, table, root)
    assert spark.table(table).count() == 100
