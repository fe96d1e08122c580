"""Reconcile a source relation with the table published from it, row for row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators.documents import to_json_text
from docloom.session import quoted


def _comparable(df: DataFrame) -> DataFrame:
    """Columns in name order; maps and variants as JSON text so rows can be grouped."""
    cols = []
    for f in sorted(df.schema.fields, key=lambda f: f.name):
        if isinstance(f.dataType, (T.MapType, T.VariantType)):
            cols.append(F.to_json(F.col(quoted(f.name))).alias(f.name))
        else:
            cols.append(F.col(quoted(f.name)))
    return df.select(*cols)


def _digests(df: DataFrame) -> DataFrame:
    rows = _comparable(df)
    text = to_json_text(F.struct(*[F.col(quoted(c)).alias(f"{i}") for i, c in enumerate(rows.columns)]), ignore_null_fields=False)
    return rows.select(F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def verify_load(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source and table counts, missing and extra rows (as multisets), ok.

    Every row is reduced to a SHA-256 digest of its JSON text, nulls included, so
    only digests are shuffled; repeated rows are combined before that.
    """
    src, tgt = _digests(source), _digests(target)
    both = src.withColumn("_s", F.lit(1)).withColumn("_t", F.lit(0)).unionByName(
        tgt.withColumn("_s", F.lit(0)).withColumn("_t", F.lit(1))
    )
    per_row = both.groupBy("digest").agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    totals = per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
    ok = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0) & (F.col("source_rows") == F.col("table_rows"))
    return totals.withColumn("ok", ok)
