"""Distinct users and documents for any range of days, from one stored summary per day.

A day's summary holds two theta sketches.  Sketches merge by union without
counting anyone twice, and their intersection tells how many came back, so no
question about a range needs the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions.time import utc_date

#: log2 of a sketch's size; the estimates' standard error is 2 ** (-SIZE / 2), under one percent.
SIZE = 14


def daily_summaries(docs: DataFrame) -> DataFrame:
    """One row per UTC day of ``created_at``: sketches of its distinct ``user_id`` and ``_id``."""
    return docs.groupBy(utc_date("created_at").alias("day")).agg(
        F.theta_sketch_agg("user_id", SIZE).alias("users"), F.theta_sketch_agg("_id", SIZE).alias("docs"))


def merged_summaries(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Merge the summaries of each range of days: ``ranges`` (first_day, last_day) with ``users`` and ``docs``.

    Ranges without any summary have null sketches.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.theta_union_agg("users", SIZE).alias("users"), F.theta_union_agg("docs", SIZE).alias("docs"))


def estimate(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def audience_by_month(summaries: DataFrame) -> DataFrame:
    """Every pair of months: distinct users and documents from the first to the last, and users seen in both.

    Months run from the first with rows to the last.
    """
    span = summaries.agg(F.trunc(F.min("day"), "month").alias("a"), F.trunc(F.max("day"), "month").alias("b")).where("a is not null")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("from_month"), "b")
    pairs = months.select("from_month", F.explode(F.expr("sequence(from_month, b, interval 1 month)")).alias("to_month"))
    pairs = pairs.withColumn("last_day", F.last_day("to_month"))
    wanted = pairs.select(F.col("from_month").alias("first_day"), "last_day")
    merged = merged_summaries(summaries, wanted)
    single = merged.where(F.last_day("first_day") == F.col("last_day")).select(F.col("first_day").alias("month"), "users")
    ends = [single.select(F.col("month").alias(f"{end}_month"), F.col("users").alias(f"{end}_users")) for end in ("from", "to")]
    shared = F.theta_intersection("from_users", "to_users")
    return (pairs.join(merged, (F.col("from_month") == F.col("first_day")) & (pairs["last_day"] == merged["last_day"]))
            .join(ends[0], "from_month").join(ends[1], "to_month")
            .select("from_month", "to_month", estimate(F.col("users")).alias("users_estimate"), estimate(F.col("docs")).alias("docs_estimate"),
                    estimate(shared).alias("shared_users_estimate")))
