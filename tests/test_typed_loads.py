"""End-to-end loads of handmade documents, and tables that outlive failed replacements."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docloom.plans import catalog, ingest, publish, sinks
from docloom.session import fresh_dir, fresh_name
from docloom.sources.export import classify_lines, infer_schema

# made-up documents: dotted keys, keys that differ in case, a numeric id, JSON numbers in several spellings
LINES = [
    '{"_id": 1, "status": "open", "meta.v2": {"a": 1}, "cost": 1.0, "n": 1}',
    '{"_id": 2, "Status": "odd", "status": "closed", "cost": 2, "n": 0}',
    '  {"_id": 3, "status": "open", "cost": 0.0, "n": 7} ',
]
BAD = ['{"a": 1}] junk', '{"a": 1}, 2', '[1]', '{"a": ', '3']


def _lines(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")


def test_line_kinds(spark):
    got = [r.line_kind for r in classify_lines(_lines(spark, [*LINES, *BAD, "  \t"])).orderBy("line_id").collect()]
    assert got == ["document"] * 3 + ["malformed", "malformed", "not_object", "malformed", "not_object", "blank"]


def test_number_spelling_decides_the_kind(spark):
    rows = {r.field: (r.type, r.observed_types) for r in infer_schema(_lines(spark, [*LINES, '{"n": 5, "e": 1e3}'])).collect()}
    assert rows["cost"] == ("double", ["fraction", "integer"])
    assert rows["n"] == ("bigint", ["integer"]) and rows["e"] == ("double", ["fraction"])


def test_ingest_keeps_names_ids_and_preview(spark):
    ns, root = fresh_name("loads"), fresh_dir(spark, "loads")
    empty = ingest.ingest_collection(spark, _lines(spark, ["", "{}"][:1]), ns, "t", root).first()
    marker = f"{root}/{ns}/t/_job_marker"
    assert not empty.ok and sinks.read_marker(spark, marker).count() == 1
    report = ingest.ingest_collection(spark, _lines(spark, LINES + BAD), ns, "t", root).first()
    assert report.ok and (report.loaded_rows, report.bad_lines) == (3, 5)
    table = spark.table(f"{ns}.t")
    assert dict(table.dtypes)["_id"] == "string" and {"status", "Status__2", "meta.v2"} <= set(table.columns)
    assert sorted(r[0] for r in table.select("status").collect()) == ["closed", "open", "open"]
    preview = sinks.read_csv_preview(spark, f"{root}/{ns}/t/preview", sinks.preview_schema(table))
    assert [json.loads(r[0]) for r in preview.select("`meta.v2`").collect() if r[0]] == [{"a": 1}]
    assert preview.count() == 3 and sinks.read_marker(spark, marker).count() == 0


def test_typed_source_keeps_its_types(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/convo_docs.parquet")
    ns, root = fresh_name("typed"), fresh_dir(spark, "typed")
    assert ingest.ingest_typed(spark, docs.limit(0), ns, "t", root).first().marker_present
    row = ingest.ingest_typed(spark, docs, ns, "t", root).first()
    assert row.ok and not row.marker_present and row.preview_rows == min(100, docs.count())
    assert spark.table(f"{ns}.t").dtypes == docs.dtypes


@pytest.mark.parametrize("step", ["createTable", "_rename"])
def test_old_table_outlives_failed_routes(spark, monkeypatch, step):
    ns, root = fresh_name("swap"), fresh_dir(spark, "swap")
    catalog.create_namespace(spark, ns)
    sinks.replace_table(spark.range(3), f"{ns}.t", root)

    def fail(*args, **kwargs):
        raise RuntimeError("made to fail")

    if step == "createTable":
        monkeypatch.setattr(type(spark.catalog), "createTable", fail)
    else:
        rename = catalog._rename
        monkeypatch.setattr(catalog, "_rename", lambda s, t, to: fail() if "_new" in t else rename(s, t, to))
    with pytest.raises(RuntimeError):  # other columns, so that the table can't just be pointed at new files
        publish.publish_with_fallback(spark.range(9).withColumn("more", F.lit(1)), f"{ns}.t", root)
    monkeypatch.undo()
    assert spark.table(f"{ns}.t").count() == 3
    sinks.replace_table(spark.range(5), f"{ns}.t", root)
    assert spark.table(f"{ns}.t").count() == 5


def test_catalog_lists_empty_namespaces(spark):
    full, empty = fresh_name("full"), fresh_name("empty")
    for ns in (full, empty):
        catalog.create_namespace(spark, ns)
    sinks.replace_table(spark.range(1), f"{full}.t", fresh_dir(spark, "listed"))
    got = {tuple(r) for r in catalog.list_catalog(spark).collect() if r[0] in (full, empty)}
    assert got == {(full, "t"), (empty, None)}
