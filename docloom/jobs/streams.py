"""Streaming jobs: the project's tables land as files in arrival order, month by
month for changes and ten days at a time for exports, and a checkpointed
Structured Streaming query consumes each delivery before the next one lands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docloom.functions.time import utc_month
from docloom.session import fresh_dir
from docloom.sources.tables import read_table
from docloom.streaming import changes as sc
from docloom.streaming import export as se
from docloom.streaming.batches import deliver, read_landing


def _stream_changes(spark: SparkSession, data_dir: str, root: str,
                    start: Callable[[DataFrame], StreamingQuery]) -> None:
    events = read_table(spark, data_dir, "convo_changes")
    landing = f"{root}/landing"
    deliver(events, landing, utc_month("arrived_at"), lambda: start(read_landing(spark, landing, events.schema)))


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log after streaming every change event once."""
    root = fresh_dir(spark, "dedupe_stream")
    _stream_changes(spark, data_dir, root, lambda s: sc.dedupe_events_stream(s, f"{root}/log", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/log")


def stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document state table after streaming every change event."""
    root = fresh_dir(spark, "state_stream")
    _stream_changes(spark, data_dir, root, lambda s: sc.state_stream(s, root, f"{root}/_checkpoint"))
    return sc.current_state(spark, root)


def hourly_message_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-tenant event counts from the stream with a two-hour lateness bound."""
    root = fresh_dir(spark, "hourly_stream")
    _stream_changes(spark, data_dir, root, lambda s: sc.hourly_windows_stream(s, root, f"{root}/_checkpoint"))
    return sc.hourly_windows(spark, root)


def stream_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded documents table after streaming every export file."""
    root = fresh_dir(spark, "export_stream")
    lines = read_table(spark, data_dir, "convo_export")
    landing = f"{root}/landing"
    # File names carry their day, so these first characters of it are a third of a month.
    third = F.regexp_extract("file_name", r"[0-9]{4}-[0-9]{2}-[0-9]", 0)
    deliver(lines, landing, third,
            lambda: se.export_stream(read_landing(spark, landing, lines.schema), root, f"{root}/_checkpoint"))
    return se.loaded_table(spark, root)
