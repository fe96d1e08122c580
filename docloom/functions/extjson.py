"""Extended JSON as Column expressions over Spark's VARIANT type.

A document exported from a document store marks non-JSON values with
single-key wrapper objects.  These helpers tell the JSON kind of a value and
decode wrappers into typed columns, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single-key wrapper objects of Extended JSON and the kind each one marks.
WRAPPER_KINDS = {
    "$oid": "oid",
    "$date": "date",
    "$numberLong": "long",
    "$numberDecimal": "decimal",
    "$binary": "binary",
}

# All kinds a value can have; JSON null has none.
KINDS = [
    "string", "integer", "fraction", "boolean", "object", "array",
    "oid", "date", "long", "decimal", "binary",
]


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get``: null when the path is absent or does not convert."""
    return F.try_variant_get(v, path, type_)


def as_map(v: Column) -> Column:
    """An object as ``map<string, variant>``; null for other kinds."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def value_kind(v: Column) -> Column:
    """The JSON kind of a value, recognising Extended JSON wrappers.

    A number counts as written: ``1.0`` is kept as a decimal without places
    though it would fit a bigint, which an integer never is.
    """
    schema = F.schema_of_variant(v)
    keys = F.map_keys(as_map(v))
    wrapper = F.lit(None).cast("string")
    for key, kind in reversed(list(WRAPPER_KINDS.items())):
        wrapper = F.when(F.element_at(keys, 1) == key, F.lit(kind)).otherwise(wrapper)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(schema == "STRING", "string")
        .when(
            schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
            | (schema.rlike(r"^DECIMAL\(\d+,0\)$") & get(v, "$", "bigint").isNull()),
            "integer",
        )
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "fraction")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), F.when(F.size(keys) == 1, F.coalesce(wrapper, F.lit("object"))).otherwise("object"))
        .otherwise("string")
    )


def id_text(v: Column, kind: Column) -> tuple[Column, Column]:
    """Text of a document id and its kind: 'oid', 'number', 'string' or 'missing'.

    ``kind`` is ``value_kind(v)``, computed once by the caller.  An object id
    gives its hex digits as written, a number its decimal digits (also when
    wrapped as a long or decimal), a date or binary the text inside its wrapper,
    a string itself.  Absent or null gives null.  A wrapper object's JSON text
    is never returned; ids that are plain objects or arrays give theirs.
    """
    text = (
        F.when(kind == "oid", get(v, '$["$oid"]', "string"))
        .when(kind == "long", get(v, '$["$numberLong"]', "string"))
        .when(kind == "decimal", get(v, '$["$numberDecimal"]', "string"))
        .when(kind == "date", F.coalesce(get(v, '$["$date"]["$numberLong"]', "string"), get(v, '$["$date"]', "string")))
        .when(kind == "binary", F.coalesce(get(v, '$["$binary"].base64', "string"), get(v, '$["$binary"]', "string")))
        .when(kind.isin("integer", "fraction", "string"), get(v, "$", "string"))
        .when(kind.isNotNull(), F.to_json(v))
    )
    id_kind = (
        F.when(kind.isNull(), "missing")
        .when(kind == "oid", "oid")
        .when(kind.isin("integer", "fraction", "long", "decimal"), "number")
        .when(kind == "string", "string")
        .otherwise("other")
    )
    return text, id_kind


def decode_long(v: Column, kind: Column) -> Column:
    """A 64-bit integer from ``{"$numberLong": text}`` or a plain integer."""
    return (
        F.when(kind == "integer", get(v, "$", "bigint"))
        .when(kind == "long", get(v, '$["$numberLong"]', "string").try_cast("bigint"))
    )


def date_parts(v: Column) -> tuple[Column, Column]:
    """The value inside ``{"$date": ...}``: its text form and its milliseconds form."""
    text = get(v, '$["$date"]', "string")
    millis = F.coalesce(
        get(v, '$["$date"]["$numberLong"]', "string").try_cast("bigint"),
        F.when(F.schema_of_variant(get(v, '$["$date"]')).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               get(v, '$["$date"]', "bigint")),
    )
    return text, millis


def decode_date(v: Column, kind: Column) -> Column:
    """A UTC instant from ``{"$date": ISO text}`` or ``{"$date": {"$numberLong": ms}}``."""
    text, millis = date_parts(v)
    return F.when(
        kind == "date",
        F.coalesce(F.when(millis.isNull(), text.try_cast("timestamp")), F.timestamp_millis(millis)),
    )


def decode_decimal(v: Column, kind: Column, precision: int = 38, scale: int = 18) -> Column:
    """An exact decimal from ``{"$numberDecimal": text}`` or a plain number as written."""
    target = f"decimal({precision},{scale})"
    return (
        F.when(kind == "decimal", get(v, '$["$numberDecimal"]', "string").try_cast(target))
        .when(kind.isin("integer", "fraction"), F.to_json(v).try_cast(target))
    )


def decode_binary(v: Column, kind: Column) -> Column:
    """The bytes of ``{"$binary": {"base64": ..., "subType": ...}}`` (or the legacy text form)."""
    b64 = F.coalesce(get(v, '$["$binary"].base64', "string"), get(v, '$["$binary"]', "string"))
    return F.when(kind == "binary", F.try_to_binary(b64, F.lit("base64")))


def scalar_text(v: Column, kind: Column) -> Column:
    """A number's decimal digits or a string unchanged; other kinds as JSON text."""
    return F.when(kind.isin("string", "integer", "fraction"), get(v, "$", "string")).when(
        kind.isNotNull(), F.to_json(v)
    )
