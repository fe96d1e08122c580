"""Jobs that publish, stage, preview, register and check tables.

Each call works in a fresh namespace and a fresh folder under the session's
shared root (``spark.checkpoint.dir``), so runs never interfere and the
returned DataFrames, which read those folders lazily, stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.time import utc_date
from docloom.operators.documents import latest_documents
from docloom.plans import catalog, checks, ingest, merge, publish, sinks
from docloom.plans.verify import verify_load as verify_tables
from docloom.session import fresh_dir, fresh_name
from docloom.sources.nested import table_layout
from docloom.sources.tables import read_table

PROJECT_TABLES = [
    "convo_export", "convo_docs", "convo_changes", "user_profiles",
    "segment_labels", "tenants", "check_statements",
]


def _workspace(spark: SparkSession, purpose: str) -> tuple[str, str]:
    ns = fresh_name(purpose)
    catalog.create_namespace(spark, ns)
    return ns, fresh_dir(spark, purpose)


def _publish(spark: SparkSession, data_dir: str, name: str, ns: str, root: str) -> str:
    table = catalog.qualified(ns, name)
    sinks.replace_table(read_table(spark, data_dir, name), table, f"{root}/{name}")
    return table


def parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the conversations as Parquet, publish the table from the staged copy."""
    ns, root = _workspace(spark, "staged")
    staging = f"{root}/parquet"
    sinks.stage_parquet(read_table(spark, data_dir, "convo_docs"), staging)
    table = catalog.qualified(ns, "convo_docs")
    staged_rows = publish.parquet_to_table(spark, staging, table, f"{root}/table")
    return spark.table(table).withColumn("staged_rows", F.lit(staged_rows).cast("bigint"))


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the project's tables into a namespace and list it (no temporary views)."""
    ns, root = _workspace(spark, "lake")
    for name in PROJECT_TABLES:
        _publish(spark, data_dir, name, ns, root)
    read_table(spark, data_dir, "tenants").createOrReplaceTempView(fresh_name("scratch_view"))
    return catalog.list_tables(spark, ns)


# Events per tenant for one operation, with the operation bound as a parameter.
EVENTS_BY_OP_SQL = (
    "SELECT tenant_id, count(DISTINCT event_id) AS events FROM IDENTIFIER(:table) "
    "WHERE op = :op GROUP BY tenant_id"
)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted events per tenant from the published change table, via parameterised SQL."""
    ns, root = _workspace(spark, "sql")
    table = _publish(spark, data_dir, "convo_changes", ns, root)
    return catalog.run_sql(spark, EVENTS_BY_OP_SQL, {"table": table, "op": "delete"})


def count_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the published change table through SQL."""
    ns, root = _workspace(spark, "count")
    return catalog.count_table_sql(spark, _publish(spark, data_dir, "convo_changes", ns, root))


def peek_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five change events of the published table by event_id."""
    ns, root = _workspace(spark, "peek")
    table = _publish(spark, data_dir, "convo_changes", ns, root)
    return catalog.peek_table(spark, table, 5, ["event_id"]).select(
        F.col("position").cast("int"), "event_id", "op", "doc_id", "cluster_ts"
    )


def publish_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed conversations (direct, else staged) and read the table back."""
    ns, root = _workspace(spark, "publish")
    table = catalog.qualified(ns, "convo_docs")
    route, _ = publish.publish_with_fallback(read_table(spark, data_dir, "convo_docs"), table, root)
    return publish.with_route(spark.table(table), route)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the conversations with the table published from them."""
    ns, root = _workspace(spark, "verify")
    source = read_table(spark, data_dir, "convo_docs")
    table = catalog.qualified(ns, "convo_docs")
    publish.publish_with_fallback(source, table, root)
    return verify_tables(source, spark.table(table))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the conversations, then replace the table whole with the user profiles."""
    ns, root = _workspace(spark, "replace")
    table = catalog.qualified(ns, "conversations")
    sinks.replace_table(read_table(spark, data_dir, "convo_docs"), table, root)
    sinks.replace_table(read_table(spark, data_dir, "user_profiles"), table, root)
    return spark.table(table)


def stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the change events as Snappy Parquet (overwriting) and read them back."""
    path = f"{fresh_dir(spark, 'stage')}/convo_changes"
    events = read_table(spark, data_dir, "convo_changes")
    sinks.stage_parquet(events, path)
    sinks.stage_parquet(events, path)
    return spark.read.parquet(path)


PREVIEW_COLUMNS = [
    "position", "_id", "tenant_id", "user_id", "channel", "status", "lang", "created_at",
    "updated_at", "version", "cost_usd", "csat", "tags", "meta", "messages",
]


def csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 100 conversations as one CSV file and read it back."""
    path = f"{fresh_dir(spark, 'preview')}/preview"
    docs = read_table(spark, data_dir, "convo_docs")
    warning = sinks.csv_preview(docs, path, 100, ["_id", "version"])
    if warning:
        raise RuntimeError(warning)
    return sinks.read_csv_preview(spark, path, sinks.preview_schema(docs)).select(*PREVIEW_COLUMNS)


def write_empty_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export with no usable documents over an existing table; return the marker."""
    ns, root = _workspace(spark, "empty")
    table = "conversations"
    sinks.replace_table(
        read_table(spark, data_dir, "convo_docs"), catalog.qualified(ns, table), f"{root}/{ns}/{table}/data"
    )
    lines = read_table(spark, data_dir, "convo_export")
    empty = lines.filter(F.regexp_replace("body", r"^\s+|\s+$", "").isin("", "{}"))
    ingest.ingest_collection(spark, empty, ns, table, root).collect()
    return sinks.read_marker(spark, f"{root}/{ns}/{table}/_job_marker")


def register_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store change events partitioned by op and day, register the folder, read it back."""
    ns, root = _workspace(spark, "lake")
    path = f"{root}/convo_changes"
    events = read_table(spark, data_dir, "convo_changes")
    events.withColumn("day", utc_date("cluster_ts")).hint("rebalance", "op", "day").write.partitionBy("op", "day").parquet(path)
    table = catalog.qualified(ns, "convo_changes")
    catalog.register_table(spark, table, path, partitioned=True)
    catalog.register_table(spark, table, path, partitioned=True)
    cols = events.columns
    return spark.table(table).select(*[F.col(c) for c in cols], F.col("day").cast("date"))


def partitioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest conversations partitioned by tenant and creation day; count partitions."""
    ns, root = _workspace(spark, "parts")
    latest = latest_documents(read_table(spark, data_dir, "convo_docs"))
    table = catalog.qualified(ns, "conversations")
    parts = ["tenant_id", "created_date"]
    sinks.replace_table(latest.withColumn("created_date", utc_date("created_at")), table, root, parts)
    return (
        spark.table(table)
        .groupBy(F.col("tenant_id").cast("bigint").alias("tenant_id"), F.col("created_date").cast("date").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("conversations"))
    )


def ingest_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw conversation export end to end and return the load report."""
    ns, root = _workspace(spark, "ingest")
    lines = read_table(spark, data_dir, "convo_export")
    return ingest.ingest_collection(spark, lines, ns, "conversations", root).drop("warnings")


def ingest_collection_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export end to end and list the published table's columns, nested fields and types."""
    ns, root = _workspace(spark, "ingest")
    ingest.ingest_collection(spark, read_table(spark, data_dir, "convo_export"), ns, "conversations", root)
    table = catalog.qualified(ns, "conversations")
    if not spark.catalog.tableExists(table):  # an export without documents publishes nothing
        return spark.createDataFrame([], "path STRING, type STRING")
    return table_layout(spark.table(table))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export's documents and return the quarantine of rejected lines."""
    ns, root = _workspace(spark, "quarantine")
    lines = read_table(spark, data_dir, "convo_export")
    ingest.load_with_quarantine(spark, lines, ns, "conversations", "rejected_lines", root)
    return spark.table(catalog.qualified(ns, "rejected_lines"))


def _checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ns, root = _workspace(spark, "checks")
    for name in ("convo_docs", "user_profiles", "tenants"):
        _publish(spark, data_dir, name, ns, root)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(ns)
    try:
        return checks.run_checks(spark, read_table(spark, data_dir, "check_statements"))
    finally:
        spark.catalog.setCurrentDatabase(previous)


def run_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load check statements against freshly published tables."""
    return _checks_report(spark, data_dir)


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and overall status of the post-load checks."""
    return checks.check_summary(_checks_report(spark, data_dir))


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all conversation rows into a table of early first versions, by _id."""
    ns, root = _workspace(spark, "upsert")
    docs = read_table(spark, data_dir, "convo_docs")
    early = docs.filter(F.col("created_at") < F.lit("2025-10-01T00:00:00Z").cast("timestamp"))
    first_versions = _first_versions(early)
    table = catalog.qualified(ns, "conversations")
    sinks.replace_table(first_versions, table, root)
    merge.upsert_table(spark, table, docs, root)
    return spark.table(table).select(
        "_id", "version", "updated_at", "status", F.size("messages").cast("int").alias("n_messages")
    )


def _first_versions(docs: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("_id").orderBy(F.col("version").asc())
    return docs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load change events day by day of arrival and report each run."""
    target = f"{fresh_dir(spark, 'incremental')}/convo_changes"
    return merge.incremental_load(spark, read_table(spark, data_dir, "convo_changes"), target)


def ingest_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed conversations end to end where an earlier empty load left its marker."""
    ns, root = _workspace(spark, "typed")
    docs = read_table(spark, data_dir, "convo_docs")
    ingest.ingest_typed(spark, docs.limit(0), ns, "conversations", root)
    return ingest.ingest_typed(spark, docs, ns, "conversations", root).drop("warnings")


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables in three new namespaces, one left empty, and list what the catalog holds of them."""
    spaces = {}
    for space, names in {"raw": ("convo_export", "convo_docs"), "typed": ("convo_docs", "user_profiles"), "spare": ()}.items():
        ns, root = _workspace(spark, space)
        spaces[ns] = space
        for name in names:
            _publish(spark, data_dir, name, ns, root)
    found = catalog.list_catalog(spark).where(F.col("namespace").isin(*spaces))
    return found.select(F.create_map(*[F.lit(x) for pair in spaces.items() for x in pair])[F.col("namespace")].alias("namespace"), "table_name")


def publish_after_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer the latest conversations, then all rows as read, for one table that must hold each id
    once and known tenants only; report what became of each."""
    ns, root = _workspace(spark, "audit")
    table = catalog.qualified(ns, "conversations")
    docs, tenants = read_table(spark, data_dir, "convo_docs"), read_table(spark, data_dir, "tenants")

    def audit(rows: DataFrame) -> dict[str, int]:
        return {"repeated_ids": rows.groupBy("_id").count().where("count > 1").count(),
                "unknown_tenants": rows.join(tenants, "tenant_id", "left_anti").count()}

    report = []
    for number, candidate in enumerate([latest_documents(docs), docs], 1):
        found = publish.publish_after_audit(candidate, table, root, audit)
        rows = spark.table(table).count() if spark.catalog.tableExists(table) else 0
        report.append((number, found["candidate_rows"], found["repeated_ids"], found["unknown_tenants"], found["published"], rows))
    return spark.createDataFrame(report, "candidate INT, candidate_rows BIGINT, repeated_ids BIGINT, "
                                         "unknown_tenants BIGINT, published BOOLEAN, table_rows BIGINT")


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change events in files by day of arrival, as daily loads leave them, and compact the table."""
    ns, root = _workspace(spark, "compact")
    events, path = read_table(spark, data_dir, "convo_changes"), f"{root}/daily"
    events.withColumn("arrival_day", utc_date("arrived_at")).hint("rebalance", "arrival_day").write.partitionBy("arrival_day").parquet(path)
    table = catalog.qualified(ns, "convo_changes")
    spark.catalog.createTable(table, path=path, source="parquet", schema=events.schema, recursiveFileLookup="true")
    return publish.compact_table(spark, table, root)
