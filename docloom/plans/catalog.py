"""Namespaces and tables in the session catalog, and SQL on published tables.

Names are validated before any statement runs and passed with ``IDENTIFIER``
so nothing is pasted into SQL text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators.documents import first_rows
from docloom.session import check_name, fresh_name, quoted

log = logging.getLogger(__name__)


def qualified(namespace: str, table: str) -> str:
    """``namespace.table`` after checking both parts."""
    return f"{check_name(namespace)}.{check_name(table)}"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str | None:
    """Create the namespace if missing; return a warning instead of failing."""
    check_name(namespace)
    try:
        if location:
            spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns) LOCATION :loc",
                args={"ns": namespace, "loc": location},
            )
        else:
            spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": namespace})
        return None
    except Exception as exc:  # a missing namespace surfaces at publish time
        log.warning("could not create namespace %s: %s", namespace, type(exc).__name__)
        return f"namespace: {type(exc).__name__}"


def list_namespaces(spark: SparkSession) -> DataFrame:
    """Namespaces of the current catalog."""
    return spark.sql("SHOW NAMESPACES")


def list_catalog(spark: SparkSession) -> DataFrame:
    """Every namespace with its tables, one row each; a namespace without tables has a null name.

    The list of namespaces is catalog metadata and is read on the driver.
    """
    names = [r[0] for r in list_namespaces(spark).collect()]
    tables = [list_tables(spark, n).select(F.lit(n).alias("namespace"), "table_name") for n in names]
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more)
    every = spark.createDataFrame([(n,) for n in names], "namespace STRING")
    return every.join(found, "namespace", "left")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace, temporary views left out."""
    rows = spark.sql("SHOW TABLES IN IDENTIFIER(:ns)", args={"ns": check_name(namespace)})
    return rows.filter(~F.col("isTemporary")).select(
        "namespace", F.col("tableName").alias("table_name")
    )


def _rename(spark: SparkSession, table: str, to: str) -> None:
    name = lambda t: ".".join(map(quoted, t.split(".")))
    spark.sql(f"ALTER TABLE {name(table)} RENAME TO {name(to)}")


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder that holds a table's files."""
    found = (
        spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table})
        .filter(F.col("col_name") == "Location")
        .select("data_type")
        .first()
    )
    return found and found[0]


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    partitioned: bool = False,
    replace: bool = False,
) -> None:
    """Make a Parquet folder queryable by name.

    Registering again with the same folder is accepted as is; another folder
    (or ``replace``) re-points the name.  Partition folders are discovered,
    so a partitioned table never reads as empty.

    If the new files have the table's schema, a single catalog change moves the
    name, and readers always find either the old or the new files.  A table
    that changes its schema or is partitioned takes two renames, between which
    the name is missing for a moment.
    """
    exists = spark.catalog.tableExists(table)
    if exists and not replace:
        current = table_location(spark, table)
        if current is not None and current.rstrip("/") == path.rstrip("/"):
            if partitioned:
                spark.catalog.recoverPartitions(table)
            return
    if exists and not partitioned and _same_layout(spark, table, path):
        name = ".".join(map(quoted, table.split(".")))
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_escaped(path)}'")
        spark.catalog.refreshTable(table)
        return
    # the new table exists in full before the old one gives up its name
    fresh = f"{table}_{fresh_name('new')}" if exists else table
    spark.catalog.createTable(fresh, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(fresh)
    if exists:
        old = f"{table}_{fresh_name('old')}"
        _rename(spark, table, old)
        try:
            _rename(spark, fresh, table)
        except Exception:
            _rename(spark, old, table)
            raise
        spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": old})


def _escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _same_layout(spark: SparkSession, table: str, path: str) -> bool:
    """Whether an unpartitioned Parquet table has exactly the columns of the files under ``path``."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        return False
    provider = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).where("col_name = 'Provider'").first()
    return provider is not None and provider["data_type"].lower() == "parquet" and spark.table(table).schema == spark.read.parquet(path).schema


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a (parameterised) query; parse and analysis errors raise here."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def count_table_sql(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT count(*) AS row_count`` on a published table by name."""
    return spark.sql("SELECT count(*) AS row_count FROM IDENTIFIER(:t)", args={"t": table})


def peek_table(spark: SparkSession, table: str, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table in a stated order, numbered from 1."""
    df = spark.table(table)
    return first_rows(df, n, order_by or df.columns[:1])
