"""Typed nested values and the decoding round trip, on made-up export lines and the given export."""

from __future__ import annotations

import json
from docloom.jobs import publishing
from docloom.sources import export

# Invented documents with awkward values at depth.
LINES = [
    '{"_id": 7, "a": {"when": {"$date": "2025-06-01T10:00:00.120Z"}, "Key": 1, "key": 2, "x.y": [1, 2.5], "none": {}}}',
    '{"_id": 8, "a": {"when": {"$date": {"$numberLong": "-1500"}}, "key": null, "x.y": []}, "mix": [{"$numberLong": "5"}, "five"]}',
    '{"a": null, "cost": {"$numberDecimal": "-0.0120"}, "mix": {"deep": [[{"$numberLong": "x"}]]}, "b": {"$binary": {"base64": "AQI=", "subType": "00"}}}',
    '{"cost": {"$numberDecimal": "1E3"}, "a": {"when": {"$date": "2025-06-01T10:00:00.1234567Z"}}}',
]


def _lines(spark):
    return spark.createDataFrame([(i, "f", i, b) for i, b in enumerate(LINES)], "line_id long, file_name string, line_no long, body string")


def test_loaded_table_has_typed_messages(spark, sf001):
    types = {r["path"]: r["type"] for r in publishing.ingest_collection_typed(spark, sf001).collect()}
    assert types["messages/*/ts"] == "timestamp" and types["messages"] == "array" and types["_id"] == "string"
    assert types["status"] == types["Status"] == "string"
