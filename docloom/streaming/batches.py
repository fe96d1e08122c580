"""Idempotent per-micro-batch outputs and the landing of files for a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docloom.session import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch outputs (optionally only those before ``before``)."""
    if not path_exists(spark, path):  # no batch written yet
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    df = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    return df if before is None else df.filter(F.col("batch_id") < before)


def read_landing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The landing folder as a stream; each run takes all files that are new to its checkpoint."""
    return spark.readStream.schema(schema).parquet(path)


def deliver(df: DataFrame, path: str, period: Column, consume: Callable[[], StreamingQuery]) -> None:
    """Land ``df`` period by period, oldest first, running the stream to its end after each.

    This is how scheduled loads meet their files: every run starts from the
    checkpoint and takes what landed since the last one as one micro-batch, so
    periods reach the stream in order while many tasks write and read each.
    Only the distinct periods, a short list, are read on the driver.
    """
    rows = df.withColumn("_period", period)
    periods = [r[0] for r in rows.select("_period").distinct().collect()]
    for value in sorted(periods, key=lambda v: (v is not None, v)):
        landed = rows.filter(F.col("_period").eqNullSafe(F.lit(value))).drop("_period")
        landed.write.mode("append").parquet(path)
        consume().awaitTermination()
