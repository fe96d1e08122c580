"""Follow a collection's schema while its export files arrive, without rereading old ones.

Each file leaves a small state: the kinds of value that its documents hold per
field.  States merge by uniting kinds, so what is known after any file follows
from the states alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.session import path_exists
from docloom.sources.export import column_type, document_fields, document_lines

STATE_SCHEMA = "file_name STRING, field STRING, kinds ARRAY<STRING>"


def schema_states(spark: SparkSession, store: str) -> DataFrame:
    """The states under the folder ``store``: one row per file and field."""
    return spark.read.schema(STATE_SCHEMA).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], STATE_SCHEMA)


def add_schema_states(lines: DataFrame, store: str) -> None:
    """Append the states of those files in ``lines`` (``file_name``, ``body``) that ``store`` doesn't know yet.

    Files without a single field leave no state; they cost another look if they
    arrive again.
    """
    known = schema_states(lines.sparkSession, store).select("file_name").distinct()
    fields = document_fields(document_lines(lines.select("file_name", "body").join(known, "file_name", "left_anti")))
    fields.groupBy("file_name", "field").agg(F.array_sort(F.collect_set("kind")).alias("kinds")).write.mode("append").parquet(store)


def schema_changes(states: DataFrame) -> DataFrame:
    """What each file showed first, files in the order of their names.

    One row per file and field that is new or shows further kinds: ``new_kinds``,
    and the field's column type before (null for a new field) and after.
    """
    earlier = Window.partitionBy("field").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    merged = states.withColumn("before", F.array_distinct(F.flatten(F.collect_list("kinds").over(earlier)))).withColumn(
        "seen", F.count(F.lit(1)).over(earlier) > 0)
    new = F.array_sort(F.array_except("kinds", "before"))
    return (merged.withColumn("new_kinds", new).where(~F.col("seen") | (F.size("new_kinds") > 0)).select(
        "file_name", "field", "new_kinds", F.when(F.col("seen"), column_type(F.array_sort("before"))).alias("type_before"),
        column_type(F.array_sort(F.array_union("before", "kinds"))).alias("type_after")))
