"""Export line reader: handmade odd lines and a brute-force comparison with Python's json."""

from __future__ import annotations

import json
from decimal import Decimal

import duckdb
import pytest
from docloom.sources import export

# Made-up export lines for the test, one per awkward case.
LINES = [
    (1, "f1", 1, '{"_id":{"$oid":"65a000000000000000000001"},"tenant_id":{"$numberLong":"41002"},'
                 '"created_at":{"$date":"2024-01-01T00:00:00.123Z"},"cost_usd":{"$numberDecimal":"19.99"},'
                 '"csat":4,"attachment":{"$binary":{"base64":"U1lO","subType":"00"}},"messages":[{"a":1},{"b":2}]}'),
    (2, "f1", 2, '{"_id":7,"tenant_id":41003,"created_at":{"$date":{"$numberLong":"-1000"}},"cost_usd":0.5,'
                 '"csat":"four","Status":"x","status":"y","meta.v2":1}'),
    (3, "f1", 3, '{"_id":"  Key ","user_id":{"$numberLong":"oops"}}'),
    (4, "f1", 4, "{}"),
    (5, "f1", 5, "   \t "),
    (6, "f1", 6, '{"_id":{"$oid":"65a0'),
    (7, "f2", 1, '{"a":1} trailing'),
    (8, "f2", 2, "[1,2]"),
    (9, "f2", 3, '  {"_id":null,"n":null}  '),
    (10, "f2", 4, "{}"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_id BIGINT, file_name STRING, line_no BIGINT, body STRING")


def test_line_kinds(lines):
    got = {r["line_id"]: r["line_kind"] for r in export.classify_lines(lines).collect()}
    assert got == {1: "document", 2: "document", 3: "document", 4: "document", 5: "blank",
                   6: "malformed", 7: "malformed", 8: "not_object", 9: "document", 10: "document"}


def test_quarantine_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in export.quarantine(lines).collect()}
    assert got == {5: "blank", 6: "malformed", 7: "malformed", 8: "not_object"}


def test_id_to_string(lines):
    got = {r["line_id"]: (r["_id"], r["id_kind"]) for r in export.id_to_string(lines).collect()}
    assert got[1] == ("65a000000000000000000001", "oid")
    assert got[2] == ("7", "number")
    assert got[3] == ("  Key ", "string")
    assert got[4] == (None, "missing")
    assert got[9] == (None, "missing")


def test_decode_typed_values(lines):
    rows = {r["line_id"]: r for r in export.decode_typed_values(lines).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert one["tenant_id"] == 41002 and two["tenant_id"] == 41003
    assert three["user_id"] is None
    assert one["created_at"].isoformat() == "2024-01-01T00:00:00.123000"
    assert two["created_at"].isoformat() == "1969-12-31T23:59:59"
    assert one["cost_usd"] == Decimal("19.99") and two["cost_usd"] == Decimal("0.5")
    assert one["csat"] == "4" and two["csat"] == "four"
    assert bytes(one["attachment"]) == b"SYN"
    assert one["n_messages"] == 2 and two["n_messages"] is None


def test_infer_schema_kinds_and_types(lines):
    got = {r["field"]: (r["type"], list(r["observed_types"]), r["docs_present"], r["docs_null"])
           for r in export.infer_schema(lines).collect()}
    assert got["_id"] == ("string", ["integer", "oid", "string"], 4, 1)
    assert got["tenant_id"] == ("bigint", ["integer", "long"], 2, 0)
    assert got["cost_usd"] == ("decimal", ["decimal", "fraction"], 2, 0)
    assert got["csat"] == ("string", ["integer", "string"], 2, 0)
    assert got["created_at"][0] == "timestamp"
    assert got["Status"][0] == "string" and got["status"][0] == "string"
    assert got["meta.v2"] == ("bigint", ["integer"], 1, 0)
    assert got["n"] == ("string", [], 1, 1)


def test_scan_collection_counts_fields(lines):
    got = {r["line_id"]: r["n_fields"] for r in export.scan_collection(lines).collect()}
    assert got[2] == 8 and got[4] == 0 and got[9] == 2


def test_schema_drift(lines):
    got = sorted((r["file_name"], r["previous_file"], r["field"], r["change"])
                 for r in export.schema_drift_by_file(lines).collect())
    assert ("f2", "f1", "n", "added") in got
    assert ("f2", "f1", "tenant_id", "removed") in got
    assert ("f1", None, "_id", "added") in got


def _python_kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    wrappers = {"$oid": "oid", "$date": "date", "$numberLong": "long", "$numberDecimal": "decimal", "$binary": "binary"}
    if len(v) == 1 and next(iter(v)) in wrappers:
        return wrappers[next(iter(v))]
    return "object"
