"""Keep a table of current document state up to date, rewriting only what a batch touches.

Documents are dealt to a fixed number of parts by a hash of their id.  A part
holds its documents' events, reduced to the fields that the state needs, and
their state.  A run reads and rewrites the parts of its new events; a list
written at the very end names each part's current files, so a run that breaks
off leaves the table as it was and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators.changes import document_state, parsed_events
from docloom.session import path_exists, quoted

_PARTS_SCHEMA = "part INT, run INT, live BIGINT"


def _listed(spark: SparkSession, root: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """Number of finished runs, and for each part the run that wrote it and its live documents."""
    run = 0
    while path_exists(spark, f"{root}/parts/run={run + 1}/_SUCCESS"):
        run += 1
    rows = spark.read.schema(_PARTS_SCHEMA).parquet(f"{root}/parts/run={run}").collect() if run else []
    return run, {r["part"]: (r["run"], r["live"]) for r in rows}


def _read(spark: SparkSession, root: str, kind: str, parts: dict[int, tuple[int, int]]) -> DataFrame | None:
    paths = [f"{root}/{kind}/written={run}/part={part}" for part, (run, _) in parts.items()]
    return spark.read.option("basePath", f"{root}/{kind}").parquet(*paths).drop("written") if paths else None


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The state of every document, deleted ones included; None before the first run with events."""
    found = _read(spark, root.rstrip("/"), "state", _listed(spark, root.rstrip("/"))[1])
    return found and found.drop("part")


def refresh_state(spark: SparkSession, root: str, changes: DataFrame, parts: int = 64) -> dict[str, int]:
    """Take a batch of change events into the state under ``root``; report what the run did.

    Events seen before are left out, late ones take their place by
    ``cluster_ts``, and a repeated run changes nothing.  ``parts`` must stay the
    same for all runs; choose it so that one part is a comfortable piece of work.
    """
    root = root.rstrip("/")
    run, known = _listed(spark, root)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
    batch = changes.select("*", part)
    named = {r[0] for r in batch.select("part").distinct().collect()}
    before = _read(spark, root, "events", {p: at for p, at in known.items() if p in named})
    if before is not None:
        batch = batch.join(before.select("event_id"), "event_id", "left_anti")
    fresh = parsed_events(batch, "part").persist()
    news = fresh.agg(F.count_distinct("event_id").alias("new_events"), F.count_distinct("doc_id").alias("docs_touched"), F.collect_set("part").alias("parts")).first()
    touched = set(news["parts"])
    if touched:
        run += 1
        columns = [quoted(c) for c in fresh.columns]
        events = fresh if before is None else fresh.unionByName(before.where(F.col("part").isin(*touched)).select(columns))
        written = f"{root}/events/written={run}"
        events.dropDuplicates(["event_id"]).repartition("part").write.mode("overwrite").partitionBy("part").parquet(written)
        state = document_state(spark.read.parquet(written).drop("part")).select("*", part)
        state.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{root}/state/written={run}")
        live = spark.read.parquet(f"{root}/state/written={run}").groupBy("part").agg(F.count_if(~F.col("deleted")).alias("live")).collect()
        known |= {r["part"]: (run, r["live"]) for r in live}
        spark.createDataFrame([(p, *at) for p, at in known.items()], _PARTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/parts/run={run}")
    fresh.unpersist()
    return {"new_events": news["new_events"], "docs_touched": news["docs_touched"], "live_docs": sum(n for _, n in known.values()),
            "parts": parts, "parts_rewritten": len(touched)}
