"""Run post-load SQL checks in order and report each outcome.

Every statement runs whatever happened before it.  A statement is executed
by a ``noop`` write that counts its rows through ``observe`` (so SHOW
statements and empty results count too, and nothing is pruned away), under a
job tag; when its deadline passes the tagged jobs are cancelled.  The list of
statements is a small control table, so it is read on the driver.
"""

from __future__ import annotations

import uuid

from pyspark import InheritableThread
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "position INT, statement STRING, success BOOLEAN, row_count BIGINT, error STRING"


def _run_one(spark: SparkSession, statement: str, deadline_s: float) -> tuple[bool, int | None, str | None]:
    sc = spark.sparkContext
    tag = f"check-{uuid.uuid4().hex}"
    outcome: dict = {}

    def work():
        sc.addJobTag(tag)
        try:
            obs = Observation(f"n_{uuid.uuid4().hex[:8]}")
            df = spark.sql(statement.strip())
            df.observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            outcome["rows"] = int(obs.get["n"])
        except Exception as exc:
            outcome["error"] = _message(exc)
        finally:
            sc.removeJobTag(tag)

    t = InheritableThread(target=work, daemon=True)
    t.start()
    t.join(deadline_s)
    if t.is_alive():
        sc.cancelJobsWithTag(tag)
        t.join(10)
        return False, None, "timeout"
    if "error" in outcome:
        return False, None, outcome["error"]
    return True, outcome["rows"], None


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def run_checks(spark: SparkSession, statements: DataFrame) -> DataFrame:
    """One report row per statement: position, statement, success, row_count, error."""
    rows = statements.select("position", "statement", "deadline_s").orderBy("position").collect()
    report = []
    for r in rows:
        ok, n, err = _run_one(spark, r["statement"], float(r["deadline_s"]))
        report.append((int(r["position"]), r["statement"], ok, n, err))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def check_summary(report: DataFrame) -> DataFrame:
    """Totals of a check report and a status derived from them."""
    totals = report.agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.count(F.when(F.col("success"), 1)).alias("successful"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
    )
    status = (
        F.when(F.col("failed") == 0, "success")
        .when(F.col("successful") == 0, "failed")
        .otherwise("partial_success")
    )
    return totals.select(status.alias("status"), "total_queries", "successful", "failed")
