"""Cut long plans through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docloom.session import shared_root


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and go on from that copy.

    Later steps reread the files, so they neither repeat the work above nor
    depend on any executor staying alive.
    """
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
