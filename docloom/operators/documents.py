"""Operators over the typed conversation documents (one row per document read).

A collection read more than once holds several rows per ``_id``: exact copies
and older versions.  ``latest_documents`` keeps the highest version of every
id and is the common input of the per-conversation reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Highest version per _id stated in SQL, used to test the latest-version operators.
LATEST_DOCUMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY version DESC) AS rn
  FROM convo_docs) WHERE rn = 1
"""

DEDUPE_LATEST_VERSION_SQL = f"""
SELECT _id, version, updated_at, status, tenant_id,
       CAST(len(messages) AS INTEGER) AS n_messages
FROM ({LATEST_DOCUMENTS_SQL})
"""

DUPLICATE_ID_REPORT_SQL = """
WITH per_row AS (
  SELECT _id, version, count(*) AS n FROM convo_docs
  GROUP BY _id, tenant_id, user_id, channel, status, lang, created_at, updated_at,
           version, tags, cost_usd, meta, csat, messages)
SELECT _id, sum(n)::BIGINT AS rows, count(DISTINCT version) AS versions,
       (sum(n) - count(*))::BIGINT AS exact_copies,
       min(version) AS min_version, max(version) AS max_version
FROM per_row GROUP BY _id HAVING sum(n) > 1
"""

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM convo_docs"

SAMPLE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id, version) AS INTEGER) AS position,
       _id, version, tenant_id, status, CAST(len(messages) AS INTEGER) AS n_messages
FROM convo_docs ORDER BY _id, version LIMIT 5
"""


def latest_documents(docs: DataFrame, key: str = "_id", version: str = "version") -> DataFrame:
    """Keep the highest-version row of every ``key``.

    Rows equal in key and version are copies, so which copy survives does not
    matter.  ``row_number() == 1`` lets Spark insert a partial group limit
    before the shuffle, so a hot id with many rows collapses to one row per
    input partition before it is exchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        docs.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def dedupe_latest_version(docs: DataFrame) -> DataFrame:
    """One row per ``_id``: its latest version with a few identifying columns.

    Messages are counted before the shuffle, which carries none of their text.
    """
    brief = docs.select(
        "_id", "version", "updated_at", "status", "tenant_id", F.size("messages").cast("int").alias("n_messages")
    )
    return latest_documents(brief)


def duplicate_id_report(docs: DataFrame) -> DataFrame:
    """Ids held by more than one row, telling exact copies from versions.

    Rows are reduced to their id, version and a digest of all columns before
    they are shuffled, and equal ones are combined before that.
    """
    row = F.unhex(F.sha2(to_json_text(F.struct(*[F.col(c) for c in docs.columns]), ignore_null_fields=False), 256))
    per_row = docs.select("_id", "version", row.alias("row")).groupBy("_id", "version", "row").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("version").alias("versions"),
        (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
        F.min("version").alias("min_version"),
        F.max("version").alias("max_version"),
    ).where("rows > 1")


def field_null_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null rows, null rows and distinct non-null values.

    One pass over the data: every column's counts are aggregated together and
    the single result row is unpivoted into one row per column.  Nested values
    are told apart by a 256-bit digest of their JSON text, so the rows that the
    distinct counts shuffle stay small.
    """
    aggs = []
    for field in df.schema.fields:
        c = field.name
        nested = isinstance(field.dataType, (StructType, ArrayType))
        value = F.unhex(F.sha2(to_json_text(F.col(c), ignore_null_fields=False), 256)) if nested else F.col(c)
        aggs += [
            F.count(F.col(c)).alias(f"nn__{c}"),
            F.count_distinct(value).alias(f"dv__{c}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nn__{c}").alias("non_null"),
                    (F.col("__rows") - F.col(f"nn__{c}")).alias("nulls"),
                    F.col(f"dv__{c}").alias("distinct_values"),
                )
                for c in df.columns
            ]
        )
    ).alias("p")
    return wide.select(per_column).select("p.*")


def count_rows(df: DataFrame) -> DataFrame:
    """Exact row count as a one-row DataFrame (partial and final aggregate)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def first_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered 1..n as ``position``.

    ``orderBy(...).limit(n)`` is a top-k per partition followed by a merge of
    at most ``n`` rows per partition, so no full sort or shuffle of the input.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def sample_rows(docs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` documents by ``_id`` then ``version``, for a quick look."""
    return first_rows(docs, n, ["_id", "version"]).select(
        "position",
        "_id",
        "version",
        "tenant_id",
        "status",
        F.size("messages").cast("int").alias("n_messages"),
    )


# Timestamps in JSON text keep microseconds and the UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_json_text(c, ignore_null_fields: bool = True):
    """Render a struct or array as JSON text with microsecond timestamps."""
    return F.to_json(
        c,
        {
            "timestampFormat": JSON_TIMESTAMP_FORMAT,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreNullFields": str(ignore_null_fields).lower(),
        },
    )


def rows_to_json(docs: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows rendered as one JSON object each, null fields left out."""
    order_by = order_by or ["_id", "version"]
    top = first_rows(docs, n, order_by)
    return top.select(
        "position",
        *order_by,
        to_json_text(F.struct(*[F.col(c) for c in docs.columns])).alias("json"),
    )
