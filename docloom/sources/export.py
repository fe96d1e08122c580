"""Read raw export lines as documents.

An export is text with one Extended JSON document per line.  Each line is
classified once, JVM-side:

- ``blank``      empty after trimming white space
- ``malformed``  not one complete JSON value (truncated, trailing text, ...)
- ``not_object`` valid JSON that is not an object
- ``document``   one JSON object, ``{}`` included

Documents are parsed into Spark's VARIANT type, so fields are discovered from
every document (never a sample), keys stay case-sensitive and a dotted key
such as ``meta.v2`` stays one field.  Nothing passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.functions import extjson as xj
from docloom.functions.text import SPACE_CHARS

_CLOSE = "docloom:end-of-line"
BLANK, MALFORMED, NOT_OBJECT, DOCUMENT = "blank", "malformed", "not_object", "document"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON Lines files as ``(file_name, body)`` rows, one per line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )


def classify_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``line_kind`` and ``doc`` (the parsed object, null unless a document).

    The body is parsed as the first item of an array that a known item closes,
    so text after the first value makes the line malformed instead of being
    ignored by the parser.
    """
    text = F.btrim(F.col(body), F.lit(SPACE_CHARS))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_CLOSE}"]')))
    first = xj.get(wrapped, "$[0]")
    whole = F.coalesce(xj.get(wrapped, "$[1]", "string") == _CLOSE, F.lit(False)) & xj.get(wrapped, "$[2]").isNull()
    kind = (
        F.when(text == "", F.lit(BLANK))
        .when(first.isNull() | ~whole, F.lit(MALFORMED))
        .when(~text.startswith("{"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(DOCUMENT))
    )
    return (lines.withColumn("_first", first).withColumn("line_kind", kind)
            .withColumn("doc", F.when(F.col("line_kind") == DOCUMENT, F.col("_first"))).drop("_first"))


def document_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Only the document lines, with their parsed ``doc``; ``body`` is dropped."""
    return classify_lines(lines, body).filter(F.col("line_kind") == DOCUMENT).drop(body, "line_kind")


def document_fields(docs: DataFrame) -> DataFrame:
    """One row per top-level key of every document: ``field``, ``value``, ``kind``."""
    keep = [c for c in docs.columns if c != "doc"]
    fields = docs.select(*keep, F.explode(xj.as_map(F.col("doc"))).alias("field", "value"))
    return fields.withColumn("kind", xj.value_kind(F.col("value")))


def with_kinds(df: DataFrame, fields: list[str], doc: str = "doc") -> DataFrame:
    """Add ``v__<i>`` (the value) and ``k__<i>`` (its kind) for each listed top-level field.

    Columns are numbered by the field's position in ``fields``, since keys
    may differ only in case.  Each kind is computed once in its own
    projection and then referenced by the decoders, which keeps the generated
    code small.
    """
    values = [xj.get(F.col(doc), "$" + path_key(f)).alias(f"v__{i}") for i, f in enumerate(fields)]
    with_values = df.select("*", *values)
    kinds = [xj.value_kind(F.col(f"v__{i}")).alias(f"k__{i}") for i in range(len(fields))]
    return with_values.select("*", *kinds)


def path_key(field: str) -> str:
    """A variant path step for any key: ``["key"]`` with quotes and backslashes escaped."""
    return '["' + field.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def with_id_text(docs: DataFrame) -> DataFrame:
    """Add ``_id`` as text and ``id_kind`` from the document's ``_id`` field."""
    withk = with_kinds(docs, ["_id"])
    text, kind = xj.id_text(F.col("v__0"), F.col("k__0"))
    return withk.select("*", text.alias("_id"), kind.alias("id_kind")).drop("v__0", "k__0")


def id_to_string(lines: DataFrame) -> DataFrame:
    """Per document line: ``line_id``, ``_id`` as text and ``id_kind``."""
    return with_id_text(document_lines(lines)).select("line_id", "_id", "id_kind")


def scan_collection(lines: DataFrame) -> DataFrame:
    """Per document line: ``line_id``, ``_id`` as text, number of top-level keys, and ``doc``."""
    docs = with_id_text(document_lines(lines))
    return docs.select(
        "line_id", "_id", F.size(xj.as_map(F.col("doc"))).cast("int").alias("n_fields"), "doc"
    )


def column_type(kinds) -> F.Column:
    """Column type chosen for a set of observed kinds (an array column)."""

    def has(k):
        return F.array_contains(kinds, k)

    def only(*ks):
        return F.size(F.array_except(kinds, F.array(*[F.lit(k) for k in ks]))) == 0

    return (
        F.when(has("oid"), "string")
        .when(F.size(kinds) == 0, "string")
        .when(only("string"), "string")
        .when(only("long", "integer"), "bigint")
        .when(only("integer", "fraction"), "double")
        .when(has("decimal") & only("decimal", "integer", "fraction"), "decimal")
        .when(only("date"), "timestamp")
        .when(only("binary"), "binary")
        .when(only("boolean"), "boolean")
        .when(only("object"), "struct")
        .when(only("array"), "array")
        .otherwise("string")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per top-level key: chosen column type, sorted observed kinds, presence and null counts."""
    return infer_field_types(document_lines(lines))


def infer_field_types(docs: DataFrame) -> DataFrame:
    """``infer_schema`` over already parsed documents (a ``doc`` column)."""
    fields = document_fields(docs)
    per_field = fields.groupBy("field").agg(
        F.array_sort(F.collect_set("kind")).alias("observed_types"),
        F.count(F.lit(1)).alias("docs_present"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("docs_null"),
    )
    return per_field.select(
        "field", column_type(F.col("observed_types")).alias("type"), "observed_types", "docs_present", "docs_null"
    )


def type_conflict_report(lines: DataFrame) -> DataFrame:
    """Fields whose documents disagree on the kind of value, with counts per kind."""
    fields = document_fields(document_lines(lines)).filter(F.col("kind").isNotNull())
    per_kind = fields.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("docs"), F.min("line_id").alias("example_line_id")
    )
    kinds = F.count(F.lit(1)).over(Window.partitionBy("field"))
    return per_kind.withColumn("_kinds", kinds).filter(F.col("_kinds") >= 2).drop("_kinds")


def _file_fields(lines: DataFrame) -> DataFrame:
    return document_fields(document_lines(lines)).select("file_name", "field").distinct()


def schema_drift_by_file(lines: DataFrame) -> DataFrame:
    """Fields added or removed between consecutive export files (ordered by name).

    The ordered file list has one row per file, so the window over it is
    small; the set comparison itself is two anti joins on (file, field).
    """
    files = lines.select("file_name").distinct()
    files = files.withColumn("previous_file", F.lag("file_name").over(Window.orderBy("file_name")))
    ff = _file_fields(lines)
    cur = files.join(ff, "file_name")
    prev_ff = ff.withColumnRenamed("file_name", "previous_file")
    added = cur.join(prev_ff, ["previous_file", "field"], "left_anti").withColumn("change", F.lit("added"))
    prev = files.filter(F.col("previous_file").isNotNull()).join(prev_ff, "previous_file")
    removed = prev.join(ff, ["file_name", "field"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["file_name", "previous_file", "field", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def is_empty(lines: DataFrame) -> DataFrame:
    """Per file: document lines, distinct keys, and whether the source is empty.

    Every line gives one row without a key, which counts it, and one per key.
    """
    is_document = (F.col("line_kind") == DOCUMENT).cast("bigint")
    keys = F.coalesce(F.map_keys(xj.as_map(F.col("doc"))), F.array().cast("array<string>"))
    rows = classify_lines(lines).select("file_name", is_document.alias("documents"), F.explode(F.concat(F.array(F.lit(None).cast("string")), keys)).alias("key"))
    per_key = rows.groupBy("file_name", "key").agg(F.sum("documents").alias("n"))
    per_file = per_key.groupBy("file_name").agg(F.max(F.when(F.col("key").isNull(), F.col("n"))).alias("documents"), F.count("key").alias("fields"))
    return per_file.select("file_name", "documents", "fields", ((F.col("documents") == 0) | (F.col("fields") == 0)).alias("is_empty"))


def repeated_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per file, lines whose body repeats an earlier line (by line_id) anywhere.

    Bodies are compared by a 256-bit digest, so none is shuffled.  They are first
    counted per (digest, file), which collapses a hot body such as ``{}``
    map-side; the earliest line of each is then found over those small groups.
    """
    digest = F.unhex(F.sha2("body", 256)).alias("body")
    per_body_file = lines.select(digest, "file_name", "line_id").groupBy("body", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_in_file")
    )
    first_overall = F.min("first_in_file").over(Window.partitionBy("body"))
    flagged = per_body_file.withColumn(
        "repeated", F.col("n") - F.when(F.col("first_in_file") == first_overall, 1).otherwise(0)
    )
    return flagged.groupBy("file_name").agg(F.sum("repeated").cast("bigint").alias("repeated"))


def export_file_manifest(lines: DataFrame) -> DataFrame:
    """Per export file: line counts by kind, repeats, distinct ids and line range."""
    classified = with_id_text(classify_lines(lines))
    is_doc = F.col("line_kind") == DOCUMENT
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line_kind") == BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("line_kind").isin(MALFORMED, NOT_OBJECT), 1)).alias("malformed"),
        F.count(F.when(is_doc, 1)).alias("documents"),
        F.count(F.when(is_doc & (F.size(xj.as_map(F.col("doc"))) == 0), 1)).alias("empty_docs"),
        F.count_distinct(F.when(is_doc, F.col("_id"))).alias("distinct_ids"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    out = counts.join(repeated_lines_per_file(lines), "file_name", "left")
    return out.select(
        "file_name", "lines", "blank", "malformed", "documents", "empty_docs",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        "distinct_ids", "first_line_no", "last_line_no",
    )


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for loadable documents) and ``doc``."""
    c = classify_lines(lines)
    return c.withColumn("reason", F.when(F.col("line_kind") != DOCUMENT, F.col("line_kind")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason, body unchanged."""
    return quarantine_reason(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "body"
    )


DECODED_FIELDS = ["_id", "tenant_id", "user_id", "created_at", "updated_at", "cost_usd", "csat", "attachment"]


def decode_documents(docs: DataFrame) -> DataFrame:
    """Decode the wrappers of parsed documents (a ``doc`` column) into typed columns.

    Undecodable or absent values become null; nothing here can fail the job.
    """
    d = with_kinds(docs, DECODED_FIELDS)

    def vk(f):
        i = DECODED_FIELDS.index(f)
        return F.col(f"v__{i}"), F.col(f"k__{i}")

    keep = [c for c in docs.columns if c not in ("doc", "_id")]
    id_text, _ = xj.id_text(*vk("_id"))
    return d.select(
        *keep,
        id_text.alias("_id"),
        xj.decode_long(*vk("tenant_id")).alias("tenant_id"),
        xj.decode_long(*vk("user_id")).alias("user_id"),
        xj.decode_date(*vk("created_at")).alias("created_at"),
        xj.decode_date(*vk("updated_at")).alias("updated_at"),
        xj.decode_decimal(*vk("cost_usd")).alias("cost_usd"),
        xj.scalar_text(*vk("csat")).alias("csat"),
        xj.decode_binary(*vk("attachment")).alias("attachment"),
        F.size(xj.get(F.col("doc"), '$["messages"]', "array<variant>")).cast("int").alias("n_messages"),
    )


def decode_typed_values(lines: DataFrame) -> DataFrame:
    """Per document line: ids, longs, dates, decimals and binaries decoded."""
    docs = document_lines(lines).select("line_id", "doc")
    return decode_documents(docs).select(
        "line_id", "_id", "tenant_id", "user_id", "created_at", "updated_at",
        "cost_usd", "csat", "attachment", "n_messages",
    )
