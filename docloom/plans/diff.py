"""Find the rows in which two versions of a table differ, through a tree of checksums.

Rows hang on a tree by a hash of their key.  Each branch has one checksum per
version, and only branches whose checksums differ are opened.  So two equal
tables exchange checksums and nothing else, and a few changed rows cost the
exchange of their own small branches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators.documents import to_json_text
from docloom.session import quoted

_LOW = (1 << 32) - 1


def _branch(level: int, bits: int) -> Column:
    return F.shiftrightunsigned("place", 64 - level * bits)


def differing_branches(old: DataFrame, new: DataFrame, bits: int = 8, levels: int = 2) -> DataFrame:
    """Leaves of the tree, as ``branch``, in which two sets of rows (``place``, ``digest``) differ.

    Every level splits the branches that are left in 2^``bits``.  Checksums are
    sums, so they are combined before the shuffle, and their number is bounded
    by the tree's size.
    """
    both = old.select("place", "digest", F.lit(1).alias("side")).unionByName(new.select("place", "digest", F.lit(-1).alias("side")))
    found = None
    for level in range(1, levels + 1):
        rows = both if found is None else both.withColumn("branch", _branch(level - 1, bits)).join(found, "branch", "left_semi")
        sums = [F.sum(F.col("side") * part).alias(f"s{k}") for k, part in enumerate(
            (F.lit(1), F.col("digest").bitwiseAND(_LOW), F.shiftright("digest", 32)))]
        found = rows.groupBy(_branch(level, bits).alias("branch")).agg(*sums).where("s0 <> 0 or s1 <> 0 or s2 <> 0").select("branch")
    return found


def diff_tables(old: DataFrame, new: DataFrame, keys: list[str], bits: int = 8, levels: int = 2) -> DataFrame:
    """One row per key whose row is new, gone or changed: the keys, ``change`` and ``changed_columns``.

    ``change`` is ``inserted``, ``deleted`` or ``updated``; for updates
    ``changed_columns`` names the columns with unequal values, sorted.  Nested
    values are compared whole and null equals only null.  Both tables have the
    same columns and hold each key once; null keys are compared like others.
    """
    columns = [c for c in sorted(old.columns) if c not in keys]
    comparable = {f.name: F.to_json(F.col(quoted(f.name))) if isinstance(f.dataType, (T.MapType, T.VariantType)) else F.col(quoted(f.name))
                  for f in old.schema.fields}

    def placed(df: DataFrame) -> DataFrame:
        key = to_json_text(F.struct(*[comparable[k].alias(str(i)) for i, k in enumerate(keys)]), ignore_null_fields=False)
        row = to_json_text(F.struct(*[comparable[c].alias(str(i)) for i, c in enumerate([*keys, *columns])]), ignore_null_fields=False)
        return df.select(F.struct(*[comparable[k].alias(k) for k in keys]).alias("key"), F.xxhash64(key).alias("place"), F.xxhash64(row).alias("digest"),
                         F.struct(*[comparable[c].alias(c) for c in columns]).alias("row"))

    old, new = placed(old), placed(new)
    leaves = differing_branches(old, new, bits, levels)
    opened = [df.withColumn("branch", _branch(levels, bits)).join(leaves, "branch", "left_semi").select(F.col("key").alias(f"{side}_key"), F.col("row").alias(side), "place", "digest")
              for side, df in (("old", old), ("new", new))]
    before, after = (df.withColumnRenamed("digest", f"{side}_digest") for side, df in zip(("old", "new"), opened, strict=True))
    same_key = reduce(lambda a, b: a & b, [F.col("old_key")[k].eqNullSafe(F.col("new_key")[k]) for k in keys], before["place"] == after["place"])
    both = before.join(after, same_key, "full_outer")
    unequal = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]).cast("array<string>"), lambda c: c.isNotNull())
    gone, fresh = F.col("new_key").isNull(), F.col("old_key").isNull()
    change = F.when(gone, "deleted").when(fresh, "inserted").otherwise("updated")
    key = F.coalesce("new_key", "old_key")
    return (both.withColumn("changed_columns", F.when(~gone & ~fresh, unequal)).where(gone | fresh | (F.size("changed_columns") > 0))
            .select(*[key[k].alias(k) for k in keys], change.alias("change"), "changed_columns"))
