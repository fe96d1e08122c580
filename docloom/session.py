"""Where jobs keep the files they write.

Every file a job writes (published tables, staging copies, previews, stream
checkpoints) lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...), so the library reads it from the session and never invents a
machine-local path there.  Only a ``local[...]`` session without the setting
gets a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's job output."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "every executor can read what the job writes"
        )
    root = tempfile.mkdtemp(prefix="docloom-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, one per call."""
    check_name(purpose)
    return f"{shared_root(spark)}/docloom/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog-safe name that no earlier call used."""
    check_name(prefix)
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def quoted(column: str) -> str:
    """A column name for ``col`` and SQL, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; errors of the storage are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def check_name(name: str) -> str:
    """Reject names the session catalog cannot hold, before any SQL runs."""
    if not isinstance(name, str) or not _NAME.match(name):
        raise ValueError(
            f"invalid name {name!r}: use letters, digits and underscores, "
            "not starting with a digit"
        )
    return name
