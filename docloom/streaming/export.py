"""Stream export files as they land: decoded documents and a quarantine.

Each export file lands whole; every micro-batch decodes its document lines
into the table and writes its rejected lines to the quarantine, each batch
into its own folder, so a replay after a restart replaces its output and no
committed file is loaded twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docloom.sources import export
from docloom.streaming.batches import write_batch


def export_stream(stream: DataFrame, root: str, checkpoint: str):
    """Start the load; decoded rows go to ``root/table``, rejects to ``root/quarantine``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(export.decode_typed_values(batch), f"{root}/table", batch_id)
        write_batch(export.quarantine(batch), f"{root}/quarantine", batch_id)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loaded_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/table").drop("batch_id")


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id")
