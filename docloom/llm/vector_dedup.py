"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many random lines.  Two vectors collide on a line
when the second lies within a fixed window around the first.  Near pairs
collide on almost all lines, others on few, so only pairs with enough
collisions are verified.  The needed count follows from the wanted recall.

The vectors are sorted along the first line and cut into blocks; a task counts
collisions between two blocks that are close enough there.  It returns each
vector's number of links and one link per merged vector instead of all pairs,
so large groups of near copies stay small.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.components import connected_components
from docloom.llm.store import settle
from docloom.llm.vectors import directions, distinct_vectors, matrix, usable

LINES, WINDOW, REACH = 16, 2.2, 4.5  # window and reach in standard deviations of a pair at the threshold
TILE = 1024


def needed_collisions(lines: int = LINES, window: float = WINDOW, recall: float = 0.9999) -> int:
    """The largest count that pairs at the threshold reach with probability ``recall``."""
    p = erf(window / sqrt(2))
    total, count = 0.0, lines
    while count >= 0:
        total += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if total >= recall:
            return count
        count -= 1
    return 0


def _lines(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, LINES))


def _near_pairs(a: pd.DataFrame, b: pd.DataFrame | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs between two blocks (or within one) with cosine >= ``least``."""
    x = directions(matrix(a["vec"]))
    y = x if b is None else directions(matrix(b["vec"]))
    lines, width, needed = _lines(x.shape[1]), WINDOW * sqrt(2 - 2 * least), needed_collisions()
    px, py = (x @ lines).T.astype(np.float32), (y @ lines).T.astype(np.float32)
    left, right = [], []
    for i in range(0, len(x), TILE):
        for j in range(i if b is None else 0, len(y), TILE):
            hits = np.zeros((len(x[i:i + TILE]), len(y[j:j + TILE])), np.uint8)
            for u, v in zip(px[:, i:i + TILE], py[:, j:j + TILE], strict=True):
                gap = u[:, None] - v[None, :]
                np.abs(gap, out=gap)
                hits += gap <= width
            p, q = np.nonzero(hits >= needed)
            p, q = p + i, q + j
            if b is None:
                p, q = p[p < q], q[p < q]
            for k in range(0, len(p), 1 << 17):
                s, t = p[k:k + (1 << 17)], q[k:k + (1 << 17)]
                near = np.einsum("ij,ij->i", x[s], y[t]) >= least
                left.append(s[near])
                right.append(t[near])
    return np.concatenate([np.zeros(0, int), *left]), np.concatenate([np.zeros(0, int), *right])


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def near_vector_groups(rows: DataFrame, least: float = 0.95, block: int = 4096) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what links connect.

    ``rows`` needs ``vec_id`` and ``embedding`` (one length throughout).
    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (whether that
    is the row itself).  Equal vectors are compared once.  Null or zero vectors
    and those with null or non-finite components link with nothing.
    """
    sized = rows.select("vec_id", F.when(usable("embedding"), F.col("embedding")).alias("vec"))
    classes = settle(distinct_vectors(sized.where("vec is not null and vec_id is not null")))

    @F.pandas_udf("double")
    def first_line(vectors: pd.Series) -> pd.Series:
        x = matrix(vectors)
        return pd.Series(directions(x) @ _lines(x.shape[1])[:, 0])

    placed = settle(classes.withColumn("line", first_line("vec")))
    blocks = max(1, -(-placed.count() // block))
    cuts = placed.approxQuantile("line", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    reach = REACH * sqrt(2 - 2 * least)
    at = lambda x: F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, c: n + (c <= x).cast("int")) if cuts else F.lit(0)
    # a row meets every block that its own block reaches; the pair of blocks is the task
    edges = [float("-inf"), *cuts, float("inf")]
    partners = [[j for j in range(blocks) if max(edges[i], edges[j]) - min(edges[i + 1], edges[j + 1]) <= reach]
                for i in range(blocks)]
    meets = F.array(*[F.array(*map(F.lit, p)) for p in partners])
    spread = (placed.withColumn("own", at(F.col("line"))).withColumn("other", F.explode(F.get(meets, F.col("own"))))
              .select("id", "vec", "copies", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = frame["a"].iat[0], frame["b"].iat[0]
        frame = frame.sort_values(["own", "id"], ignore_index=True)
        if a == b:
            p, q = _near_pairs(frame, None, least)
        else:
            cut = int((frame["own"] == a).sum())
            if cut in (0, len(frame)):
                return pd.DataFrame({"id": [], "links": [], "root": []})
            p, q = _near_pairs(frame.iloc[:cut], frame.iloc[cut:], least)
            q = q + cut
        copies, ids = frame["copies"].to_numpy(), frame["id"].to_numpy()
        links = np.bincount(p, copies[q], len(frame)) + np.bincount(q, copies[p], len(frame))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[_roots(len(frame), p, q)][some]})

    found = settle(spread.groupBy("a", "b").applyInPandas(link, "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("c")))
    out = sized.join(known, "vec", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("c", "vec_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
