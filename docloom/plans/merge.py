"""Merge document batches into a published table, and load change events daily.

Without a table format that rewrites files in place, a merge computes the
table's next content as one join and publishes it with the same
write-then-swap protocol as every replacement, so a failed merge leaves the
previous content readable and merging the same batch twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.functions.time import utc_date
from docloom.operators.documents import latest_documents
from docloom.plans.sinks import replace_table
from docloom.session import path_exists


def merge_by_key(target: DataFrame, batch: DataFrame, key: str = "_id", version: str = "version") -> DataFrame:
    """The target after merging the batch: new keys inserted, higher versions replace.

    Both sides are reduced to one row per key (the batch to its highest
    version) and joined once; equal or lower versions keep the target row.
    """
    best = latest_documents(batch.select(*target.columns), key, version)
    t = target.alias("t")
    b = best.alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    take_batch = F.col(f"t.{key}").isNull() | (
        F.col(f"b.{key}").isNotNull() & (F.col(f"b.{version}") > F.col(f"t.{version}"))
    )
    return joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    )


def upsert_table(spark: SparkSession, table: str, batch: DataFrame, location: str,
                 key: str = "_id", version: str = "version") -> int:
    """Merge ``batch`` into the published ``table`` and publish the result."""
    merged = merge_by_key(spark.table(table), batch, key, version)
    return replace_table(merged, table, location)


def incremental_load(spark: SparkSession, changes: DataFrame, target_path: str,
                     until: str | None = None) -> DataFrame:
    """Append change events once per UTC arrival day, skipping event ids already loaded.

    Each call loads every day after the stored high-water mark up to ``until``
    (default: the last arrival day).  The days' events are written first, one
    ``run_date`` partition a day; the report of the days, zeros included, is
    then committed as one file under ``_runs`` and is the mark.  A call that
    fails in between leaves the mark where it was: the next call loads the same
    days again and replaces their partitions, so nothing is skipped or appended
    twice.  Returns the reports of all days loaded so far.
    """
    runs_path = f"{target_path.rstrip('/')}/_runs"
    mark = None
    if path_exists(spark, runs_path):
        mark = spark.read.schema(RUN_SCHEMA).parquet(runs_path).agg(F.max("run_date")).first()[0]
    pending = changes.withColumn("run_date", utc_date("arrived_at"))
    if mark is not None:
        pending = pending.filter(F.col("run_date") > F.lit(mark))
    if until is not None:
        pending = pending.filter(F.col("run_date") <= F.to_date(F.lit(until)))
    first_day, last_day = pending.agg(F.min("run_date"), F.max("run_date")).first()
    if last_day is not None:
        if mark is not None:
            first_day = mark + dt.timedelta(days=1)
        report = _load_days(spark, pending, target_path, mark, first_day, last_day)
        report.repartition(1).write.mode("append").parquet(runs_path)
    if last_day is None and mark is None:
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)


RUN_SCHEMA = "run_date DATE, loaded BIGINT, duplicates BIGINT, late BIGINT"


def _load_days(spark: SparkSession, pending: DataFrame, target_path: str, mark: dt.date | None,
               first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Write the unseen events of ``pending`` by day; return the days' report."""
    first = Window.partitionBy("event_id").orderBy("run_date", "arrived_at")
    new = pending.withColumn("_nth", F.row_number().over(first)).filter("_nth = 1").drop("_nth")
    if mark is not None:
        loaded = spark.read.parquet(target_path).filter(F.col("run_date") <= F.lit(mark))
        new = new.join(loaded.select("event_id"), "event_id", "left_anti").select(*pending.columns)
    (new.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(target_path))
    day_start = F.unix_date("run_date").cast("bigint") * F.lit(86_400_000_000)
    appended = new.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count(F.when(F.unix_micros("cluster_ts") < day_start, 1)).alias("late"),
    )
    arrived = pending.groupBy("run_date").agg(F.count(F.lit(1)).alias("arrived"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("run_date"))
    counts = days.join(arrived, "run_date", "left").join(appended, "run_date", "left").fillna(0)
    return counts.select("run_date", "loaded", (F.col("arrived") - F.col("loaded")).alias("duplicates"), "late")
