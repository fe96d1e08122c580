"""A Merkle manifest of a dataset: one digest for everything, and a proof for each row.

Rows of one tree are ranked, and the octal digits of the rank are their address.
Inside a block of 512 rows, grouping by ever fewer digits nests rows in
structs, runs of eight at a time, until a block is one row.  The blocks' digests
are then nested in the same way, and so on up to the root.  On the way down
every block meets the path above it in a grouping, and unfolding the structs
gives each row its proof.  No step joins rows with digests or gathers a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.store import settle

#: Octal digits of the rank that one block covers.
DIGITS = 3
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over fields, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the dataset's if either was changed."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 by ``order``; adds ``rank`` and ``height``, the levels above.

    Rows are sorted in ranges; only the lengths of a tree's pieces, one per
    range, meet in a window.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    # equal rows are interchangeable; their place in the input deals them to several ranges
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    placed = placed.repartitionByRange(*keys, "place").sortWithinPartitions(*keys, "place").drop("place")
    placed = settle(placed.withColumn("at", F.monotonically_increasing_id())).withColumn("piece", F.shiftright("at", 33))
    in_tree = Window.partitionBy("tree")
    pieces = (placed.groupBy("tree", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumn("n_rows", F.sum("n").over(in_tree))
              .select(F.col("tree").alias("t"), F.col("piece").alias("p"), "n_rows",
                      (F.sum("n").over(in_tree.orderBy("piece")) - F.col("n") - F.col("first")).alias("shift")))
    octal_digits = F.ceil(F.length(F.bin(F.col("n_rows") - 1)) / 3).cast("int")
    return (placed.join(pieces, F.col("tree").eqNullSafe(F.col("t")) & (F.col("piece") == F.col("p")))
            .withColumn("rank", F.col("at") + F.col("shift"))
            .withColumn("height", F.when(F.col("n_rows") > 1, octal_digits).otherwise(0)).drop("at", "piece", "t", "p", "n_rows", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, rank, height, digest, load) in blocks (tree, rank, height, digest, kids).

    ``height`` is the number of levels between a node and the root.  Levels
    above the root leave a single node as it is.
    """
    digits = [f"d{k}" for k in range(DIGITS)]
    nodes = nodes.select(
        "tree", "height", "digest", "load", F.shiftright("rank", 3 * DIGITS).alias("block"),
        *(F.shiftright("rank", 3 * k).bitwiseAND(7).alias(d) for k, d in enumerate(digits))).repartition("tree", "block")
    for k, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(digit, "digest", "load")))
        hashed = F.sha2(F.array_join("load.digest", ""), 256)
        nodes = (nodes.groupBy("tree", "height", "block", *digits[k + 1:]).agg(run.alias("load"))
                 .withColumn("digest", F.when(F.col("height") > k, hashed).otherwise(F.col("load.digest")[0])))
    return nodes.select("tree", F.col("block").alias("rank"), "height", "digest", F.col("load").alias("kids"))


def _unfold(kids: Column, above: Column, height: Column, level: int = DIGITS - 1) -> Column:
    """Every node of a block as (load, digest, path), its path going from its own run up to the root."""
    def one(kid: Column, at: Column) -> Column:
        step = F.struct(F.array_join(F.slice(kids["digest"], F.lit(1), at), "").alias("before"),
                        F.array_join(F.slice(kids["digest"], at + 2, F.lit(8)), "").alias("after"))
        path = F.when(height > level, F.concat(F.array(step), above)).otherwise(above)
        if level:
            return _unfold(kid["load"], path, height, level - 1)
        return F.struct(kid["load"].alias("load"), kid["digest"].alias("digest"), path.alias("path"))
    found = F.transform(kids, one)
    return F.flatten(found) if level else found


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Layers of blocks over ranked nodes, up to one block per tree."""
    most = nodes.agg(F.max("height")).first()[0] or 0
    layers = [_blocks(nodes)]
    for _ in range(DIGITS, most, DIGITS):
        below = layers[-1]
        layers.append(_blocks(below.select(
            "tree", "rank", F.greatest(F.col("height") - DIGITS, F.lit(0)).alias("height"), "digest",
            F.struct("tree", "rank").alias("load"))))
    return layers


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Take paths (tree, rank, above, subroot, root) of the top blocks down to the nodes of the lowest layer."""
    for k, blocks in enumerate(reversed(layers)):
        both = blocks.select("tree", "rank", "height", "kids").unionByName(above, allowMissingColumns=True)
        met = both.groupBy("tree", "rank").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("height", "kids", "above", "subroot", "root")))
        nodes = met.select("subroot", "root", F.explode(_unfold(F.col("kids"), F.col("above"), F.col("height"))).alias("node"))
        if k == len(layers) - 1:
            return nodes.select("node.load", "node.digest", "node.path", "subroot", "root")
        above = nodes.select("node.load.*", F.col("node.path").alias("above"), "subroot", "root")


def merkle_manifest(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``, whose column ``leaf`` holds each row's digest.

    The rows of each value of ``tree`` form a tree by ascending ``order``.  As
    long as a tree has several nodes, every eight consecutive ones (the last run
    may be shorter) are replaced by the SHA-256 of their joined hex digests; the
    last node is the subroot.  The subroots, by ``tree`` in byte order, form
    the top tree in the same way.  A proof lists, level by level, the digests
    before and after the node in its run; see ``folded_root``.

    Null counts as a value of its own and comes first, both as ``tree`` and in
    ``order``.  Rows that agree in ``order`` are placed by their digest; rows
    that repeat whole are leaves of their own.  An empty table gives no rows.
    Pass only key columns and digests: all columns of ``rows`` travel along and
    must be sortable.
    """
    nodes = rows.select(F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("load"))
    trees = _climb(_ranked(nodes, ["order", "digest"]))
    subroots = settle(trees[-1].select("tree", "digest"))
    tops = _ranked(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest",
                                   F.struct(F.col("tree"), F.lit(0).cast("long").alias("rank")).alias("load")), ["order"])
    crown = _climb(tops)
    start = crown[-1].select("tree", "rank", F.array().cast(_PATH).alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(crown, start).select("load.*", F.col("path").alias("above"), F.col("digest").alias("subroot"), "root")
    return _descend(trees, above).select("load.*", "subroot", "root", F.col("path").alias("proof"))
