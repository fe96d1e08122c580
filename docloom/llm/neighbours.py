"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudo-random rotations (random signs and a Hadamard transform, three
times) turn each unit vector; the signed axis that it then lies nearest to is
its hash.  Two rotations give a table, whose buckets are pairs of axes.  A query
probes the pairs whose axes it lies nearest to and ranks what it meets by exact
distance.  How many pairs to probe is measured: a few queries are answered
exactly, and enough buckets are probed to find what they should.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.store import settle
from docloom.llm.vectors import directions, matrix, usable

TABLES, RECALL = 4, 0.95
_PAIRS = 1 << 17  # distances worked out at once


def _rotated(units: np.ndarray, table: int) -> np.ndarray:
    size = 1 << max(units.shape[1] - 1, 0).bit_length()
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    x = np.zeros((len(units), size))
    x[:, :units.shape[1]] = units
    for s in signs:
        x *= s
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
    return x


def axis_nearness(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How near each vector lies to every axis and then to every reversed axis, after a rotation."""
    x = _rotated(directions(vectors), rotation)
    return np.concatenate([x, -x], 1)


def bucket_rank(first: np.ndarray, second: np.ndarray, pair: tuple[int, int]) -> int:
    """How many pairs of axes a query lies nearer to than to ``pair``."""
    ascending = np.sort(second)
    return int((len(second) - np.searchsorted(ascending, first[pair[0]] + second[pair[1]] - first, side="right")).sum())


def least_nearness(first: np.ndarray, second: np.ndarray, probes: int) -> np.ndarray:
    """The summed nearness of each query's ``probes``-th nearest pair of axes."""
    a, b = (-np.sort(-x, axis=1) for x in (first, second))
    # the pair of the i-th and j-th nearest axes has i * j pairs at least as near
    i, j = (np.concatenate(x) for x in zip(*((np.full(min(probes // k, b.shape[1]), k - 1), np.arange(min(probes // k, b.shape[1])))
                                            for k in range(1, min(probes, a.shape[1]) + 1)), strict=True))
    at = min(probes, len(i)) - 1
    return np.array([-np.partition(-(x[i] + y[j]), at)[at] for x, y in zip(a, b, strict=True)])


def _buckets(tables: int):
    @F.pandas_udf("array<struct<table:int,bucket:int,second:int>>")
    def keys(vectors: pd.Series) -> pd.Series:
        x = matrix(vectors)
        axes = [axis_nearness(x, r).argmax(1) for r in range(2 * tables)]
        return pd.Series([[{"table": t, "bucket": int(axes[2 * t][k]), "second": int(axes[2 * t + 1][k])} for t in range(tables)] for k in range(len(x))])

    return keys


def _probes(tables: int, probes: int):
    """First axes that a query probes, each with the nearness that the second must have."""
    @F.pandas_udf("array<struct<table:int,bucket:int,least:double>>")
    def keys(vectors: pd.Series) -> pd.Series:
        x = matrix(vectors)
        out: list[list[dict]] = [[] for _ in range(len(x))]
        for t in range(tables if len(x) else 0):
            first, second = axis_nearness(x, 2 * t), axis_nearness(x, 2 * t + 1)
            left = least_nearness(first, second, probes)[:, None] - first
            for row, axis in zip(*np.nonzero(left <= second.max(1)[:, None]), strict=True):
                out[row].append({"table": t, "bucket": int(axis), "least": float(left[row, axis]) - 1e-9})
        return pd.Series(out)

    return keys


def _best(row: np.ndarray, col: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` smallest scores of each row, equal ones by id."""
    order = np.lexsort((ids[col], score, row))
    row, col, score = row[order], col[order], score[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < k], col[nth < k], score[nth < k]


def _closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the positions and exact distances of its ``k`` nearest ``wanted`` vectors."""
    row, col = np.nonzero(wanted)
    score = np.concatenate([np.zeros(0), *(np.sqrt(((vectors[col[p:p + _PAIRS]] - queries[row[p:p + _PAIRS]]) ** 2).sum(1)) for p in range(0, len(row), _PAIRS))])
    return _best(row, col, score, ids, k)


def _needed_probes(stored: DataFrame, asked: DataFrame, k: int, tables: int, recall: float, sample: int = 100) -> int:
    """How many buckets a query must probe per table to find the share ``recall`` of its true neighbours.

    Answers ``sample`` queries by comparing them with every row.
    """
    some = asked.orderBy(F.xxhash64("query_id"), "query_id").limit(sample).toPandas()
    if not len(some):
        return 1
    names, queries = some["query_id"].to_numpy(), matrix(some["query"])

    def compare(frames):
        for f in frames:
            for at in range(0, len(f), 4096):
                part = f.iloc[at:at + 4096]
                ids = part["vec_id"].to_numpy()
                row, col, score = _closest(queries, matrix(part["vec"]), ids, names[:, None] != ids, k)
                yield pd.DataFrame({"row": row, "vec": part["vec"].to_numpy()[col], "score": score, "vec_id": ids[col]})

    nearest = Window.partitionBy("row").orderBy("score", "vec_id")
    true = (stored.mapInPandas(compare, f"row long, vec {stored.schema['vec'].dataType.simpleString()}, score double, vec_id long")
            .withColumn("nth", F.row_number().over(nearest)).where(f"nth <= {k}").select("row", "vec").toPandas())
    if not len(true):
        return 1
    best = np.full(len(true), np.iinfo(np.int64).max)
    found = matrix(true["vec"])
    for t in range(tables):
        first, second = axis_nearness(queries, 2 * t), axis_nearness(queries, 2 * t + 1)
        pairs = zip(axis_nearness(found, 2 * t).argmax(1), axis_nearness(found, 2 * t + 1).argmax(1), strict=True)
        best = np.minimum(best, [bucket_rank(first[q], second[q], pair) for q, pair in zip(true["row"], pairs, strict=True)])
    return 1 + int(np.sort(best)[min(len(best) - 1, int(np.ceil(recall * len(best))))])


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, share: int = 20_000,
                       tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """Find the ``k`` rows with the smallest Euclidean distance to each query.

    Both inputs need ``vec_id`` and ``embedding`` (one length throughout); a
    query never finds its own vec_id.  Returns (query_id, rank from 1, vec_id,
    score: the distance), ties by smaller vec_id.  Null or zero vectors and
    those with null or non-finite components take no part; neither do null ids.
    About the share ``recall`` of the true neighbours is found.

    Only the k + 1 smallest ids among equal vectors can be in a result, so the
    others stay out of the tables.  A task looks at the vectors under one first
    axis, or at one of several parts if these are more than ``share``.  Queries
    that find fewer than ``k`` rows go on to search every bucket.
    """
    good = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").alias("vec"))
    same = Window.partitionBy("vec").orderBy("vec_id")
    stored = good(rows).withColumn("nth", F.row_number().over(same)).where(f"nth <= {k + 1}").select("vec_id", "vec")
    stored = settle(stored.dropDuplicates(["vec_id"]))
    asked = settle(good(queries).dropDuplicates(["vec_id"])).select(F.col("vec_id").alias("query_id"), F.col("vec").alias("query"))
    keyed = settle(stored.withColumn("key", F.explode(_buckets(tables)("vec"))).select("vec_id", "vec", "key.*"))
    sizes = settle(keyed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / share).cast("int").alias("parts")))
    placed = keyed.join(F.broadcast(sizes), ["table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            names, ids, second = left["query_id"].to_numpy(), right["vec_id"].to_numpy(), right["second"].to_numpy()
            asking, vectors, least = matrix(left["query"]), matrix(right["vec"]), left["least"].to_numpy()[:, None]
            rotation, step = 2 * int(left["table"].iat[0]) + 1, max(1, (1 << 22) // len(ids))
            for at in range(0, len(asking), step):
                part = slice(at, at + step)
                probed = axis_nearness(asking[part], rotation) >= least[part]
                row, col, score = _closest(asking[part], vectors, ids, probed[:, second] & (names[part, None] != ids), k)
                found.append((names[part][row], ids[col], score))
        names, ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"query_id": names, "vec_id": ids, "score": score})

    def look(probing: DataFrame) -> DataFrame:
        spread = (probing.join(F.broadcast(sizes), ["table", "bucket"])
                  .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1L)"))))
        key = ["table", "bucket", "part"]
        return (spread.select("query_id", "query", "least", *key).groupBy(*key)
                .cogroup(placed.select("vec_id", "vec", "second", *key).groupBy(*key))
                .applyInPandas(search, "query_id long, vec_id long, score double"))

    probes = _probes(tables, _needed_probes(stored, asked, k, tables, recall))
    first = settle(look(asked.withColumn("key", F.explode(probes("query"))).select("query_id", "query", "key.*")).distinct())
    enough = first.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = asked.join(enough, "query_id", "left_anti")
    every = sizes.where("table = 0").agg(F.collect_list("bucket").alias("buckets"))  # no more than there are axes
    rest = look(short.crossJoin(F.broadcast(every)).select("query_id", "query", F.lit(float("-inf")).alias("least"), F.lit(0).alias("table"), F.explode("buckets").alias("bucket")))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (first.unionByName(rest).distinct().withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
