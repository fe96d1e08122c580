"""Publish a DataFrame as a table: with a staged fallback, after an audit, or in fewer files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.plans.catalog import register_table, table_location
from docloom.plans.sinks import replace_table, stage_parquet
from docloom.plans.verify import verify_load

log = logging.getLogger(__name__)

DIRECT, STAGED = "direct", "staged"


def supports_replace(spark: SparkSession, table: str) -> bool:
    """True when the table's catalog implements ``createOrReplace`` (not the session catalog)."""
    parts = table.split(".")
    if len(parts) < 3:
        return False
    return parts[0] != "spark_catalog" and spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None


def direct_write(df: DataFrame, table: str, location: str) -> int:
    """Replace the table in one step: ``createOrReplace`` where the catalog has it."""
    if supports_replace(df.sparkSession, table):
        df.writeTo(table).createOrReplace()
        return df.sparkSession.table(table).count()
    return replace_table(df, table, f"{location.rstrip('/')}/data")


def parquet_to_table(spark: SparkSession, path: str, table: str, location: str) -> int:
    """Read a staged Parquet copy, count it, and publish it as the table; return the count."""
    staged = spark.read.parquet(path)
    return direct_write(staged, table, location)


def publish_with_fallback(
    df: DataFrame,
    table: str,
    location: str,
    direct: Callable[[DataFrame, str, str], int] = direct_write,
) -> tuple[str, int]:
    """Publish ``df`` as ``table``; on failure stage Snappy Parquet and publish from it.

    Returns the route taken and the rows published.  If the staged route
    fails too, the error propagates and the previous table stays readable.
    """
    try:
        return DIRECT, direct(df, table, location)
    except Exception as exc:
        log.warning("direct publish of %s failed (%s); staging", table, type(exc).__name__)
    staging = f"{location.rstrip('/')}/parquet"
    stage_parquet(df, staging)
    return STAGED, parquet_to_table(df.sparkSession, staging, table, location)


def with_route(df: DataFrame, route: str) -> DataFrame:
    return df.withColumn("route", F.lit(route))


def publish_after_audit(df: DataFrame, table: str, location: str, audit: Callable[[DataFrame], dict[str, int]]) -> dict:
    """Publish ``df`` as ``table`` only if ``audit`` finds nothing wrong with it.

    The candidate is written to a folder of its own under ``location`` and
    audited as written.  ``audit`` returns the number of faults of each kind; if
    all are 0 the table's name moves to that folder, else the table stays as it
    was.  Returns the faults and whether the candidate was ``published``.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/candidate-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    faults = audit(spark.read.schema(df.schema).parquet(path))
    passed = not any(faults.values())
    if passed:
        register_table(spark, table, path, replace=True)
    return {**faults, "candidate_rows": spark.read.schema(df.schema).parquet(path).count(), "published": passed}


def _data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the data files under a folder; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.agg(F.count("path"), F.coalesce(F.sum("length"), F.lit(0))).first()
    return found[0], found[1]


def compact_table(spark: SparkSession, table: str, location: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite a table's files into as few as ``file_bytes`` each allows; one report row.

    Neighbouring files are joined without a shuffle, so rows written together
    stay together.  The copy takes over the table's name only after every row
    was found in it; until then, and if anything fails, the old files serve.
    """
    before = spark.table(table)
    n_before, size = _data_files(spark, table_location(spark, table))
    path = f"{location.rstrip('/')}/compact-{uuid.uuid4().hex[:12]}"
    before.coalesce(max(1, min(n_before, 1 + size // file_bytes))).write.parquet(path)
    check = verify_load(before, spark.read.schema(before.schema).parquet(path)).first()
    if not check["ok"]:
        raise RuntimeError(f"the rewritten files of {table} differ from the table; it keeps its old ones")
    register_table(spark, table, path, replace=True)
    return spark.createDataFrame(
        [(check["source_rows"], spark.table(table).count(), check["missing_rows"], check["extra_rows"], n_before, _data_files(spark, path)[0])],
        "rows_before BIGINT, rows_after BIGINT, missing_rows BIGINT, extra_rows BIGINT, files_before BIGINT, files_after BIGINT")
