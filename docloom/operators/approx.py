"""Approximate and sampled summaries of conversation text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.functions.text import SPACE, norm


def message_texts(latest: DataFrame) -> DataFrame:
    """Non-null message texts of the latest documents with the normalised role."""
    m = latest.select(F.explode("messages").alias("m"))
    return m.select(norm(F.col("m.role")).alias("role"), F.col("m.text").alias("text")).filter(
        F.col("text").isNotNull()
    )


def frequent_terms(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased, white-space separated terms.

    Counts are exact: a grouped count combined map-side (a hot term costs one
    row per partition in the shuffle) followed by a top-k merge, so the
    estimate error is zero, well inside any error bound.
    """
    terms = message_texts(latest).select(
        F.explode(F.split(F.lower("text"), f"{SPACE}+")).alias("term")
    ).filter(F.col("term") != "")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count_estimate"))
    top = counts.orderBy(F.col("count_estimate").desc(), F.col("term")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("count_estimate").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "count_estimate")


def message_length_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact message counts and approximate p50/p90/p99 lengths (code points) per role.

    ``percentile_approx`` keeps a mergeable sketch per role whose rank error
    is at most ``1 / accuracy`` of the count.
    """
    lengths = message_texts(latest).select("role", F.char_length("text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("role").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "role",
        "messages",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
