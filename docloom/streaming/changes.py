"""Streaming consumers of the change stream.

- ``dedupe_events_stream``: an append-only event log holding each event once
  (native streaming de-duplication, exactly-once Parquet file sink).
- ``state_stream``: the current state of every document, upserted by
  ``doc_id`` after each micro-batch from the de-duplicated event log.
- ``hourly_windows_stream``: events per tenant in hourly event-time windows,
  dropping events more than two hours behind the largest event time delivered
  before them.

Progress lives in the checkpoint folder; restarting a query with the same
folder resumes after the last committed batch and replays at most the batch
that was running, whose outputs are replaced, not duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.operators.changes import apply_change_events
from docloom.streaming.batches import read_batches, write_batch

LOG_COLUMNS = "event_id BIGINT, doc_id STRING, op STRING, cluster_ts TIMESTAMP, arrived_at TIMESTAMP"


# Keeps the ids seen so far on the executors' disks instead of in their memory.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def dedupe_events_stream(stream: DataFrame, out: str, checkpoint: str):
    """Append each event once (its first delivery) to a Parquet event log.

    ``dropDuplicates`` keeps every seen ``event_id`` in the checkpointed state
    store, so a redelivery in any later batch is dropped; the file sink
    commits each batch's files exactly once.  Redeliveries are copies of the
    whole row, so the kept row is the first delivery.  Seen ids grow with the
    stream, so this query keeps its state on disk.
    """
    log = stream.select("event_id", "doc_id", "op", "cluster_ts", "arrived_at").dropDuplicates(["event_id"])
    writer = (
        log.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf, setting = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, DISK_STATE_STORE)
    try:
        return writer.start()  # a query keeps the settings it was started with
    finally:
        conf.set(setting, before)


def state_stream(stream: DataFrame, root: str, checkpoint: str):
    """Maintain the current state of every document as events stream in.

    Each micro-batch appends its first-seen events to an event log and then
    recomputes the state of the documents it touched from all of their logged
    events, so late and out-of-order events land in cluster_ts order.  The
    recomputed rows are upserted by ``doc_id``: written as the batch's state
    delta, the newest delta of a document being its current row.
    """
    spark = stream.sparkSession
    log_path, state_path = f"{root}/events", f"{root}/state"
    columns = stream.columns

    def apply(batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(spark, log_path, _ddl(batch), before=batch_id)
        first = batch.dropDuplicates(["event_id"]).join(prior.select("event_id"), "event_id", "left_anti")
        write_batch(first.select(*columns), log_path, batch_id)
        logged = read_batches(spark, log_path, _ddl(batch)).filter(F.col("batch_id") <= batch_id)
        touched = first.select("doc_id").distinct()
        events = logged.join(touched, "doc_id", "left_semi").select(*columns)
        write_batch(apply_change_events(events), state_path, batch_id)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The state table: for each document the row of its newest batch delta."""
    deltas = spark.read.parquet(f"{root}/state")
    w = Window.partitionBy("doc_id").orderBy(F.col("batch_id").desc())
    return deltas.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


HOURLY_SCHEMA = "tenant_id BIGINT, window_start TIMESTAMP, events BIGINT, messages_added BIGINT"
MAX_SCHEMA = "max_cluster_ts TIMESTAMP"


def prefix_max_before(df: DataFrame, order: list[str], value: str, bucket_micros: int = 60_000_000) -> DataFrame:
    """Add ``_prior_max``: the largest ``value`` among rows strictly before each row in ``order``.

    ``order`` starts with a timestamp.  Rows are cut into time buckets; the
    running maximum inside a bucket is a window per bucket, and the maximum of
    all earlier buckets comes from one small row per bucket, so no step puts
    every row into one task.
    """
    b = F.floor(F.unix_micros(F.col(order[0])) / F.lit(bucket_micros))
    keyed = df.withColumn("_bucket", b)
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in_bucket", F.max(value).over(inside))
    per_bucket = keyed.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_before_bucket", F.max("_bucket_max").over(earlier)).drop("_bucket_max")
    out = keyed.join(carried, "_bucket", "left")
    return out.withColumn("_prior_max", F.greatest("_in_bucket", "_before_bucket")).drop(
        "_bucket", "_in_bucket", "_before_bucket"
    )


def hourly_windows_stream(stream: DataFrame, root: str, checkpoint: str, delay_hours: int = 2):
    """Count first-delivered events per tenant and UTC hour of cluster_ts, dropping late ones.

    An event is late when its cluster_ts is more than ``delay_hours`` before
    the largest cluster_ts delivered before it (arrival order: arrived_at,
    then event_id), counting earlier batches through a one-row maximum kept
    per batch.  Each batch writes its partial counts; the result sums them.
    """
    spark = stream.sparkSession
    counts_path, max_path, log_path = f"{root}/counts", f"{root}/max", f"{root}/seen"
    delay = delay_hours * 3_600_000_000

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(spark, max_path, MAX_SCHEMA, before=batch_id).agg(F.max("max_cluster_ts")).first()[0]
        seen = read_batches(spark, log_path, "event_id BIGINT", before=batch_id)
        ranked = prefix_max_before(batch, ["arrived_at", "event_id"], "cluster_ts")
        if before is not None:
            ranked = ranked.withColumn("_prior_max", F.greatest("_prior_max", F.lit(before).cast("timestamp")))
        late = F.unix_micros("cluster_ts") < F.unix_micros("_prior_max") - F.lit(delay)
        first = ranked.dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti")
        write_batch(first.select("event_id"), log_path, batch_id)
        kept = first.filter(F.col("_prior_max").isNull() | ~late)
        adds_message = F.exists(
            F.map_keys(F.from_json("updated_fields", "map<string,string>")), lambda k: k.startswith("messages.")
        )
        counts = kept.groupBy(
            "tenant_id", F.window("cluster_ts", "1 hour").start.alias("window_start")
        ).agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when((F.col("op") == "update") & adds_message, 1)).alias("messages_added"),
        )
        write_batch(counts, counts_path, batch_id)
        write_batch(batch.agg(F.max("cluster_ts").alias("max_cluster_ts")), max_path, batch_id)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """The final window counts: the per-batch partial counts summed."""
    parts = read_batches(spark, f"{root}/counts", HOURLY_SCHEMA)
    return parts.groupBy("tenant_id", "window_start").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("messages_added").cast("bigint").alias("messages_added"),
    )
