"""Declared and evolving schemas, open keys, table differences, layout, summaries, samples and busy tables."""

from __future__ import annotations

import json
import re
import threading
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from docloom.jobs import documents as doc_jobs
from docloom.operators.audience import audience_by_month, daily_summaries
from docloom.operators.sampling import weighted_sample
from docloom.plans import catalog, clustered, ingest, publish, sinks
from docloom.plans.diff import diff_tables, differing_branches
from docloom.session import fresh_dir, fresh_name
from docloom.sources import evolution, export

# made-up documents: types that change, undeclared keys, values that lose digits, broken lines
DOCS = [
    '{"_id": {"$oid": "65a000000000000000000001"}, "n": 1, "cost": {"$numberDecimal": "1.250"}, "at": {"$date": "2025-06-01T10:00:00.5Z"}, "tags": ["a"], "meta": {"client": "x"}}',
    '{"_id": 7, "n": "one", "cost": 1.2345678, "at": "yesterday", "tags": ["a", 5], "meta": {"client": "x", "extra": 1}}',
    '{"_id": null, "n": {"$numberLong": "5"}, "cost": 3, "at": {"$date": "2025-06-01T10:00:00.1234567Z"}, "tags": null, "Meta": {}, "N": 2.0}',
    "{}", '{"n": 1', " ",
]
SCHEMA = "_id STRING, n BIGINT, cost DECIMAL(18,6), at TIMESTAMP, tags ARRAY<STRING>, meta STRUCT<client: STRING>"


def _table(spark, purpose):
    ns = fresh_name(purpose)
    catalog.create_namespace(spark, ns)
    return f"{ns}.t", fresh_dir(spark, purpose)


def test_export_files_load_by_name_and_line(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("\n".join(DOCS))
    table, root = _table(spark, "files")
    report = ingest.ingest_collection(spark, export.read_export_files(spark, str(tmp_path)), *table.split("."), root).first()
    assert report["ok"] and (report["source_lines"], report["blank_lines"], report["bad_lines"], report["loaded_rows"]) == (6, 1, 1, 4)


def test_schema_states_build_on_earlier_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/convo_export.parquet")
    store = f"{fresh_dir(spark, 'states')}/s"
    middle = lines.agg(F.percentile_approx(F.crc32(F.col("file_name").cast("binary")), 0.5)).first()[0]
    evolution.add_schema_states(lines.where(F.crc32(F.col("file_name").cast("binary")) <= middle), store)
    before = evolution.schema_states(spark, store).count()
    evolution.add_schema_states(lines, store)  # the earlier files arrive again beside the new ones
    states = evolution.schema_states(spark, store)
    assert before < states.count() == states.select("file_name", "field").distinct().count()
    last: dict = {}
    kinds: dict = {}
    for r in evolution.schema_changes(states).orderBy("file_name").collect():
        assert r["type_before"] == last.get(r["field"])
        last[r["field"]] = r["type_after"]
        kinds[r["field"]] = sorted([*kinds.get(r["field"], []), *r["new_kinds"]])
    whole = {r["field"]: r for r in export.infer_schema(lines).collect()}
    assert last == {f: r["type"] for f, r in whole.items()} and kinds == {f: r["observed_types"] for f, r in whole.items()}


def test_differences_are_listed_exactly(spark):
    old = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.struct(F.lit(1).alias("a"), (F.col("id") % 7).alias("b")).alias("s"),
                                   F.when(F.col("id") % 2 == 0, "x").alias("t"))
    new = (old.where("k is null or k not in (5, 6)").withColumn("t", F.when(F.col("k") == 8, None).otherwise(F.col("t")))
           .withColumn("s", F.when(F.col("k").isin(8, 9), F.struct(F.lit(1).alias("a"), F.lit(99).cast("long").alias("b"))).otherwise(F.col("s")))
           .unionByName(old.where("k = 1").withColumn("k", F.lit(9999).cast("long"))))
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in diff_tables(old, new, ["k"]).collect()}
    assert got == {5: ("deleted", None), 6: ("deleted", None), 9999: ("inserted", None), 8: ("updated", ["s", "t"]), 9: ("updated", ["s"])}
    assert diff_tables(old, old, ["k"]).isEmpty()


def test_only_differing_branches_are_opened(spark):
    rows = spark.range(10_000).select(F.xxhash64("id").alias("place"), F.xxhash64("id", F.lit(1)).alias("digest"))
    assert differing_branches(rows, rows).isEmpty()
    assert 1 <= differing_branches(rows, rows.withColumn("digest", F.expr("if(place % 5000 = 0, 1L, digest)"))).count() <= 10


def test_clustering_takes_nulls_and_empty_tables(spark):
    rows = spark.range(50).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("a"), F.lit(None).cast("string").alias("b"))
    for df in (rows, rows.where("a < 0")):
        table, root = _table(spark, "clustered")
        clustered.publish_clustered(df, table, root, ["a", "b"], files=4)
        assert spark.table(table).exceptAll(df).isEmpty() and spark.table(table).count() == df.count()


def test_audience_of_any_months(spark):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(f"d{k}", k % 700, start + timedelta(days=k % 31 + (59 if k % 2 else 0))) for k in range(3000)]  # nothing in February
    got = {(str(r[0])[:7], str(r[1])[:7]): tuple(r)[2:] for r in audience_by_month(daily_summaries(
        spark.createDataFrame(rows, "_id string, user_id long, created_at timestamp"))).collect()}
    months = {m: [r for r in rows if f"{r[2]:%Y-%m}" == m] for m in ("2025-01", "2025-02", "2025-03")}
    for a, b in got:
        spanned = [r for m in months if a <= m <= b for r in months[m]]
        exact = (len({r[1] for r in spanned}), len({r[0] for r in spanned}), len({r[1] for r in months[a]} & {r[1] for r in months[b]}))
        assert all(abs(x - y) <= max(1, 0.05 * y) for x, y in zip(got[a, b], exact, strict=True)), (a, b)
    assert len(got) == 6


def test_samples_are_exact_repeatable_and_weighted(spark):
    rows = spark.range(4000).withColumn("w", F.when(F.col("id") % 4 == 0, 3).otherwise(1))
    draw = lambda df, seed: {r["id"] for r in weighted_sample(df, 400, "id", F.col("w"), seed).collect()}
    first = draw(rows, 1)
    assert len(first) == 400 and first == draw(rows.orderBy(F.desc("id")), 1) != draw(rows, 2)
    heavy = sum(len([k for k in draw(rows, s) if k % 4 == 0]) for s in range(5)) / 5
    assert abs(heavy - 190) < 20  # 1000 (1 - q^3) with 1000 (1 - q^3) + 3000 (1 - q) = 400
    assert weighted_sample(rows.where("id < 7"), 400, "id").count() == 7


def test_readers_never_miss_a_table_being_replaced(spark):
    table, root = _table(spark, "busy")
    rows = spark.range(500)
    sinks.replace_table(rows.withColumn("v", F.lit(0)), table, root)
    reads, over = [], threading.Event()

    def read():
        while not over.is_set():
            try:
                reads.append([tuple(r) for r in spark.table(table).groupBy("v").count().collect()])
            except Exception as exc:
                reads.append(exc)

    reader = threading.Thread(target=read)
    reader.start()
    for v in range(1, 9):
        sinks.replace_table(rows.withColumn("v", F.lit(v)), table, root)
        if v % 4 == 0:
            publish.compact_table(spark, table, root)
    over.set()
    reader.join()
    assert all(isinstance(r, list) and len(r) == 1 and r[0][1] == 500 for r in reads), reads
    assert [r[0][0] for r in reads] == sorted(r[0][0] for r in reads) and spark.table(table).first()["v"] == 8


@pytest.mark.parametrize("step", ["namespace", "preview", "marker"])
def test_failed_side_steps_are_named(spark, step):
    def broken(*args, **options):
        raise OSError("secret row or option")

    table, root = _table(spark, "side")
    lines = spark.createDataFrame([(1, '{"a": 1}' if step != "marker" else "{}")], "line_id long, body string")
    row = ingest.ingest_collection(spark, lines, *table.split("."), root, {step: broken}).first()
    assert row["warnings"] == [step] and row["ok"] == (step != "marker")


@pytest.mark.parametrize(("job", "text"), [(doc_jobs.duplicate_id_report, "messages")])
def test_only_digests_are_shuffled(spark, sf0001, capsys, job, text):
    job(spark, sf0001).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    scanned = {m for step in steps if "Scan parquet" in step for m in re.findall(rf"\b{text}#\d+\b", step)}
    shuffled = [step for step in steps if re.match(r"\s*\(\d+\) Exchange", step)]
    assert scanned and shuffled and not any(name in step for step in shuffled for name in scanned)
