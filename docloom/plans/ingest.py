"""Load a raw document export into a published table, end to end.

    lines -> classify (blank / bad / document) -> infer field types from
    every document -> decode wrappers at every depth -> empty?  yes: marker, keep old table
                                            no:  namespace, publish (with
    fallback) -> CSV preview of the table -> reconcile table with documents

Returns one report row.  The source is parsed once: the classified lines are
checkpointed to the shared checkpoint folder, so the counts, the inference,
the write and the reconciliation all see one consistent snapshot of a source
that may change while the load runs, and none of them parses it again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.plans.catalog import create_namespace, qualified
from docloom.plans.publish import publish_with_fallback
from docloom.plans.sinks import clear_marker, csv_preview, empty_marker, preview_schema, read_csv_preview, read_marker, replace_table
from docloom.plans.verify import verify_load
from docloom.session import path_exists, quoted, shared_root
from docloom.sources import export, nested

log = logging.getLogger(__name__)

#: Steps beside the load itself.  If one fails, the load goes on and its report names the step.
SIDE_STEPS: dict[str, Callable] = {"namespace": create_namespace, "preview": csv_preview, "marker": empty_marker}

REPORT_SCHEMA = (
    "source_lines BIGINT, blank_lines BIGINT, bad_lines BIGINT, loaded_rows BIGINT, "
    "table_rows BIGINT, missing_rows BIGINT, extra_rows BIGINT, route STRING, ok BOOLEAN, warnings ARRAY<STRING>"
)


class _SideSteps:
    """Runs side steps and remembers which ones failed, by name only."""

    def __init__(self, own: dict[str, Callable] | None):
        self.steps, self.failed = SIDE_STEPS | (own or {}), set()

    def run(self, name: str, *args: object, step: Callable | None = None, **options: object) -> None:
        try:
            if (step or self.steps[name])(*args, **options) is None:
                return
        except Exception as exc:
            log.warning("%s failed: %s", name, type(exc).__name__)
        self.failed.add(name)

    @property
    def column(self) -> F.Column:
        return F.array(*map(F.lit, sorted(self.failed))).cast("array<string>").alias("warnings")


def ingest_collection(
    spark: SparkSession,
    lines: DataFrame,
    namespace: str,
    table: str,
    warehouse: str,
    side_steps: dict[str, Callable] | None = None,
) -> DataFrame:
    """Load export ``lines`` (``body`` column) into ``namespace.table`` and report.

    ``side_steps`` replaces functions of ``SIDE_STEPS``; ``warnings`` in the
    report names those that failed.
    """
    side = _SideSteps(side_steps)
    name = qualified(namespace, table)
    base = f"{warehouse.rstrip('/')}/{namespace}/{table}"
    shared_root(spark)
    classified = export.classify_lines(lines).select("line_kind", "doc").checkpoint()
    counts = classified.agg(
        F.count(F.lit(1)).alias("source"),
        F.count(F.when(F.col("line_kind") == export.BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("line_kind").isin(export.MALFORMED, export.NOT_OBJECT), 1)).alias("bad"),
        F.count(F.when(F.col("line_kind") == export.DOCUMENT, 1)).alias("docs"),
    ).first()
    docs = classified.filter(F.col("line_kind") == export.DOCUMENT).select("doc")
    layout = nested.infer_layout(docs)
    if not layout.inner:  # no documents, or none with a field
        side.run("marker", spark, f"{base}/_job_marker")
        return spark.createDataFrame(
            [(counts["source"], counts["blank"], counts["bad"], counts["docs"], None, None, None, None, False, sorted(side.failed))],
            REPORT_SCHEMA,
        )
    typed = nested.typed_documents(docs, layout)
    side.run("namespace", spark, namespace)
    route, _ = publish_with_fallback(typed, name, base)
    published = spark.table(name)
    order = ["_id"] if "_id" in published.columns else None
    side.run("preview", published, f"{base}/preview", n=100, order_by=order)
    side.run("marker", spark, f"{base}/_job_marker", step=clear_marker)
    check = verify_load(typed, published)
    return check.select(
        F.lit(counts["source"]).cast("bigint").alias("source_lines"),
        F.lit(counts["blank"]).cast("bigint").alias("blank_lines"),
        F.lit(counts["bad"]).cast("bigint").alias("bad_lines"),
        F.lit(counts["docs"]).cast("bigint").alias("loaded_rows"),
        F.col("table_rows"),
        F.col("missing_rows"),
        F.col("extra_rows"),
        F.lit(route).alias("route"),
        (F.col("ok") & (F.col("table_rows") == F.lit(counts["docs"]))).alias("ok"),
        side.column,
    )


TYPED_REPORT_SCHEMA = (
    "source_rows BIGINT, table_rows BIGINT, missing_rows BIGINT, extra_rows BIGINT, "
    "preview_rows BIGINT, marker_present BOOLEAN, route STRING, ok BOOLEAN, warnings ARRAY<STRING>"
)


def ingest_typed(spark: SparkSession, source: DataFrame, namespace: str, table: str, warehouse: str,
                 side_steps: dict[str, Callable] | None = None) -> DataFrame:
    """Load a source whose columns a connector has typed already, and report.

    Takes the same target as ``ingest_collection`` and keeps every column as it
    is.  An empty source leaves the previous table and puts a marker beside it;
    a good load clears that marker.  ``side_steps`` and ``warnings`` are as in
    ``ingest_collection``.
    """
    side = _SideSteps(side_steps)
    name = qualified(namespace, table)
    base = f"{warehouse.rstrip('/')}/{namespace}/{table}"
    marker = f"{base}/_job_marker"
    side.run("namespace", spark, namespace)
    if not source.columns or source.isEmpty():
        side.run("marker", spark, marker)
        return spark.createDataFrame([(0, None, None, None, None, path_exists(spark, marker), None, False, sorted(side.failed))], TYPED_REPORT_SCHEMA)
    route, _ = publish_with_fallback(source, name, base)
    published = spark.table(name)
    side.run("preview", published, f"{base}/preview", order_by=[quoted(published.columns[0])])
    side.run("marker", spark, marker, step=clear_marker)
    shown = 0 if "preview" in side.failed else read_csv_preview(spark, f"{base}/preview", preview_schema(published)).count()
    left = path_exists(spark, marker) and not read_marker(spark, marker).isEmpty()
    return verify_load(source, published).select(
        "source_rows", "table_rows", "missing_rows", "extra_rows", F.lit(shown).cast("bigint").alias("preview_rows"),
        F.lit(left).alias("marker_present"), F.lit(route).alias("route"), "ok", side.column)


def load_with_quarantine(
    spark: SparkSession,
    lines: DataFrame,
    namespace: str,
    table: str,
    quarantine_table: str,
    warehouse: str,
) -> dict:
    """Publish decoded documents and the rejected lines as two tables; return both counts.

    Rejected lines never fail the load: they are rows of the quarantine table
    with their reason.  Lines are parsed once; both tables are written from that
    snapshot, which keeps the text of rejected lines only.
    """
    create_namespace(spark, namespace)
    base = f"{warehouse.rstrip('/')}/{namespace}"
    shared_root(spark)
    kind = F.col("line_kind")
    rejected = F.when(kind != export.DOCUMENT, F.col("body"))
    lines = export.classify_lines(lines).select("line_id", "file_name", "line_no", "line_kind", "doc", rejected.alias("body")).checkpoint()
    documents = export.decode_documents(lines.where(kind == export.DOCUMENT).select("line_id", "doc"))
    reasons = lines.where(kind != export.DOCUMENT).select("line_id", "file_name", "line_no", kind.alias("reason"), "body")
    return {"loaded": replace_table(documents, qualified(namespace, table), f"{base}/{table}"),
            "quarantined": replace_table(reasons, qualified(namespace, quarantine_table), f"{base}/{quarantine_table}")}
