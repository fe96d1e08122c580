"""Lay out a table so that filters on any of several columns read few of its files.

Sorting by one column after the other serves only the first.  Here each column
is cut into ranges of about equal row counts, and the bits of the range numbers
are interleaved into one sort key, so that each file covers a small range of
every column.  The ranges are kept beside the table for choosing files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.plans.catalog import register_table

_BITS = 6


def interleaved_key(df: DataFrame, by: list[str]) -> Column:
    """A sort key that gives every column in ``by`` the same say."""
    shares = [k / (1 << _BITS) for k in range(1, 1 << _BITS)]
    cuts = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in by]).first()
    key = F.lit(0).cast("bigint")
    for k, column in enumerate(by):
        bounds = F.array_distinct(F.array(*map(F.lit, cuts[column] or [])))
        cell = F.size(F.filter(bounds, lambda cut: cut < F.col(column))) if cuts[column] else F.lit(0)
        for bit in range(_BITS):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1).cast("bigint"), bit * len(by) + k))
    return key


def publish_clustered(df: DataFrame, table: str, location: str, by: list[str], files: int = 128) -> DataFrame:
    """Publish ``df`` as ``table`` in about ``files`` files, each covering a small range of the columns ``by``.

    Returns the files' ranges: ``file`` and, for every column, ``min_<column>``
    and ``max_<column>``.  They are stored under ``location`` beside the data.
    Rows that are null in a column lie in its lowest range.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex[:12]
    data, ranges = f"{location.rstrip('/')}/clustered-{name}", f"{location.rstrip('/')}/ranges-{name}"
    order = ["_place", *by]  # the columns themselves split what shares one key
    (df.withColumn("_place", interleaved_key(df, by)).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place").write.parquet(data))
    bounds = [f(c).alias(f"{n}_{c}") for c in by for n, f in (("min", F.min), ("max", F.max))]
    spark.read.parquet(data).groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds).write.parquet(ranges)
    register_table(spark, table, data, replace=True)
    return spark.read.parquet(ranges)


def files_for(ranges: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Pairs of a row in ``wanted`` (with ``low`` and ``high``) and a ``file`` that may hold such values of ``column``.

    ``ranges`` has one row per file and ``wanted`` one per question.
    """
    return wanted.join(F.broadcast(ranges.select("file", f"min_{column}", f"max_{column}")), (F.col(f"min_{column}") <= F.col("high")) & (F.col(f"max_{column}") >= F.col("low"))).drop(
        f"min_{column}", f"max_{column}")


def answer_from_files(table: DataFrame, ranges: DataFrame, wanted: DataFrame, column: str, value: Column) -> DataFrame:
    """Count rows per question, each looking only into the files that its range names.

    ``wanted`` has (value, low, high) and ``value`` is the expression that gives
    a row's question.  Returns value, rows, files_read.
    """
    named = files_for(ranges, wanted, column)
    rows = table.groupBy(F.col("_metadata.file_path").alias("file"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (named.join(rows, ["file", "value"], "left").groupBy("value")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("files_read")))
