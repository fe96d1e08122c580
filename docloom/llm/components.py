"""Connected components of a link table, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.store import settle


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (u, v) with the smallest node it reaches.

    Each round points all larger neighbours of a node, then all smaller ones,
    at the smallest neighbour; the links turn into stars around each
    component's smallest node in a logarithmic number of rounds.  A node's
    neighbours are only ever reduced by ``min`` or joined row by row, so a hub
    is never gathered into one task.  Null ends and self-links are ignored.
    Returns (node, component); nodes without links are absent.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = settle(edges)
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(lowest.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        edges = settle(small)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
