"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.store import settle

WORDS = "regexp_count(coalesce(text, ''), '[^\\\\x20\\\\x09-\\\\x0D]+')"


#: Tells rows apart that share a doc_id or have none.
ROW_KEY = "xxhash64(doc_id is null, doc_id, source is null, source, text is null, text)"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Share the total size of all sources by weight.

    ``sizes`` has one row per source (source, source_size).  Sources take the
    ``weights`` in code-point order, null last, starting over as needed.  No
    target exceeds ``most`` times the source's size; what a full source leaves
    goes to the others by weight.  A full source is one whose limit per weight
    lies below the common level, so sorting by that ratio finds the level.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * F.lit(float(most))
    ranked = (sizes.withColumn("weight", cycle[(F.row_number().over(in_order) - 1) % len(weights)])
              .withColumn("limit", full).withColumn("ratio", F.col("limit") / F.col("weight")))
    everyone = Window.partitionBy(F.lit(0))
    filled = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
    # the level of the first source that isn't full holds for all that follow
    levels = ranked.withColumn("level", level).withColumn("common", F.min_by(
        "level", F.when(F.col("ratio") >= F.col("level"), F.col("ratio"))).over(everyone))
    return levels.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document a weighted mix takes.

    Every document of a source is expected target / source_size times.  These
    expectations are summed along the source, one offset is added, and a
    document is taken once for each integer that its stretch crosses, so it is
    never taken more than ``most`` times and the source's total stays within
    about one document of its target.  Documents run by size class and then in
    hashed order; running totals over those small groups are summed first, so
    no source is sorted in one task.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per
    input row: doc_id, size (words), source_size, target, copies, taken (words).
    Null and blank texts have size 0; null sources form one source.  ``row_key``
    identifies the row by what it holds.
    """
    spread = (F.xxhash64(F.col("doc_id"), F.lit(seed)) % 64 + 64) % 64
    rows = settle(docs.select("doc_id", "source", F.expr(ROW_KEY).alias("row_key"), F.expr(WORDS).cast("long").alias("size"))
                  .withColumn("step", F.floor(F.log2(F.col("size") + 1) * 8).cast("int")).withColumn("cell", spread))
    cells = rows.groupBy("source", "step", "cell").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("step", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "step", "cell", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    groups = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("step").alias("of_step"), F.col("cell").alias("of_cell"),
        "before", "source_size", "target")
    place = F.row_number().over(Window.partitionBy("source", "step", "cell").orderBy("size", "doc_id", "row_key"))
    placed = rows.withColumn("place", place).join(
        groups, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("of_step")) & (F.col("cell") == F.col("of_cell")))
    # expected copies as a whole number of 2**-32 keeps the running sum exact
    unit = 1 << 32
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * unit)).otherwise(0).cast("decimal(20,0)")
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(unit)).cast("decimal(20,0)")
    through = (F.col("before") + F.col("place")).cast("decimal(18,0)")
    crossed = lambda k: F.floor((rate * k + offset) / F.lit(unit).cast("decimal(20,0)"))
    copies = (crossed(through) - crossed(through - 1)).cast("long")
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row_key")


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The documents themselves as a mix takes them: each row as often as ``mix_sources`` says.

    Rows alike in doc_id, source and text share their copies evenly.
    """
    taken = mix_sources(docs, **options).groupBy("row_key").agg(F.avg("copies").alias("share")).where("share > 0")
    rows = docs.select(F.struct("*").alias("row"), F.expr(ROW_KEY).alias("key"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"))
    copies = (F.floor((F.col("at") + 1) * F.col("share")) - F.floor(F.col("at") * F.col("share"))).cast("int")
    return (rows.join(taken, F.col("key") == F.col("row_key")).withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
