"""Writers: table replacement, staging copies, CSV previews and empty-load markers.

Replacing a table on the session catalog writes the new rows to a fresh
folder first and only then re-points the name, so a write that fails midway
leaves the previous table readable.  Older folders are kept; removing them is
a retention decision for the owner of the warehouse.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.plans.catalog import register_table
from docloom.session import path_exists, quoted

log = logging.getLogger(__name__)

# CSV options that let every value read back unchanged: RFC 4180 quoting with
# doubled quotes, edge spaces kept, microsecond timestamps.  On reading, an
# unquoted empty field maps to a NUL marker that no text value can equal, so
# null stays apart from the quoted empty string.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_READ = dict(CSV_WRITE, multiLine="true", nullValue="\u0000", mode="FAILFAST")


def replace_table(
    df: DataFrame,
    table: str,
    location: str,
    partition_by: list[str] | None = None,
) -> int:
    """Replace ``table`` whole with ``df``; return the rows written.

    The rows go to ``<location>/v-<id>`` and are counted while they are
    written (``observe``), so the source is read once.  Only after the write
    succeeds is the name dropped and re-created on the new folder.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    if partition_by:  # each partition's rows meet in as few tasks as their size allows
        df = df.hint("rebalance", *partition_by)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_table(spark, table, path, partitioned=bool(partition_by), replace=True)
    return int(obs.get["rows"])


def stage_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite a staging folder with ``df`` as compressed Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Encode struct, array, map and variant columns as JSON text for flat formats."""
    from docloom.operators.documents import to_json_text

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(to_json_text(F.col(quoted(f.name)), ignore_null_fields=False).alias(f.name))
        elif isinstance(f.dataType, T.VariantType):
            cols.append(F.to_json(F.col(quoted(f.name))).alias(f.name))
        else:
            cols.append(F.col(quoted(f.name)))
    return df.select(*cols)


def csv_preview(
    df: DataFrame,
    path: str,
    n: int = 100,
    order_by: list[str] | None = None,
) -> str | None:
    """Write at most ``n`` rows as one headed CSV file; return a warning on failure.

    Rows are numbered by ``position`` in the stated order, nested columns are
    JSON text, and a source with columns but no rows gives a header only.
    """
    if not df.columns:
        return "preview: source has no columns"
    try:
        top = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
        numbered = top.withColumn(
            "position", F.row_number().over(_position_window(order_by)).cast("int")
        )
        flat = nested_as_json(numbered.select("position", *map(quoted, df.columns)))
        flat.coalesce(1).write.mode("overwrite").options(**CSV_WRITE).csv(path)
        return None
    except Exception as exc:  # the preview never fails the load
        log.warning("preview failed: %s", type(exc).__name__)
        return f"preview: {type(exc).__name__}"


def _position_window(order_by):
    from pyspark.sql import Window

    return Window.orderBy(*(order_by or [F.monotonically_increasing_id()]))


def read_csv_preview(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a preview back with the schema it was written with."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def preview_schema(df: DataFrame) -> T.StructType:
    """Schema of ``csv_preview(df)``'s file: position first, nested columns as text."""
    fields = [T.StructField("position", T.IntegerType())]
    for f in df.schema.fields:
        nested = isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType))
        fields.append(T.StructField(f.name, T.StringType() if nested else f.dataType))
    return T.StructType(fields)


def empty_marker(spark: SparkSession, path: str) -> str | None:
    """Write the one-row ``status = 'job_ran'`` marker as a headed CSV; warn on failure."""
    try:
        marker = spark.range(1).select(F.lit("job_ran").alias("status"))
        marker.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
        return None
    except Exception as exc:  # a marker is informational only
        log.warning("marker failed: %s", type(exc).__name__)
        return f"marker: {type(exc).__name__}"


def clear_marker(spark: SparkSession, path: str) -> None:
    """Overwrite an earlier empty load's marker, if there is one, with a marker file without rows."""
    if path_exists(spark, path):
        spark.createDataFrame([], "status STRING").coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_marker(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("status STRING").option("header", "true").csv(path)
