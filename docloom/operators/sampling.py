"""Random samples of exact size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_sample(rows: DataFrame, n: int, key: str, weight: Column | None = None, seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer), drawn one by one with chances proportional to ``weight``.

    Each row gets a random priority from a hash of its ``key`` and ``seed``,
    stretched by its weight, and the smallest priorities win.  Every task keeps
    its best ``n`` rows before they meet, and the same seed draws the same rows
    in whatever order they come.  Rows with null or non-positive weight are never drawn.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    drawn = rows.withColumn("_priority", F.when(weight > 0, -F.ln(chance) / weight)).where("_priority is not null")
    return drawn.orderBy("_priority", key).limit(n).drop("_priority")
