"""N-gram Jaccard self-join of documents, filtered under several token orders.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``threshold`` percent.  Such a pair must share a shingle within the
first few of each set under *any* global order of the shingles, so the join:

1. counts shingles in a sketch of fixed size and orders them rarest first, which
   keeps widespread passages out of the prefixes; the second order is by hash;
2. buckets the documents by their first shingles, rarest first, compares each
   bucket's least edited document with the others and merges what links, so a
   group of copies costs one comparison per copy;
3. pairs the documents of a bucket that are still apart.

Candidates from steps 2 and 3 must also share a first shingle under the other
order; only those that pass both filters are verified on their full sets.

Step 3 makes the result exact whatever step 2 merged.  Pairs of documents that
step 2 has connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.components import connected_components
from docloom.llm.store import settle
from docloom.llm.words import mix, shingle_sets, text_slices, word_hashes

SKETCH_BITS = 20
FILTER_BITS = 24
_SEEDS = np.array([0x51ED270B, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _document_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    ids = batch.column("doc_id").to_pylist()
    for a, b, data, offsets in text_slices(batch.column("text")):
        yield from zip(ids[a:b], shingle_sets(*word_hashes(data, offsets), size), strict=True)


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (mix(tokens ^ _SEEDS[0]) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _rarest_first(tokens: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """A set's shingles by how often the sketch has seen them, ties by hash."""
    seen = np.minimum(rarity[_slots(tokens)], 2.0**31).astype(np.uint64)
    return tokens[np.argsort((seen << np.uint64(32)) | (mix(tokens) >> np.uint64(32)), kind="stable")]


def _by_hash(tokens: np.ndarray) -> np.ndarray:
    """A set's shingles in the second global order."""
    return tokens[np.argsort(mix(tokens ^ _SEEDS[1]), kind="stable")]


def _first(n: int, threshold: int) -> int:
    """How many of a set's ``n`` shingles must hold one of any linked set's first ones."""
    return n - (threshold * n + 99) // 100 + 1


def _common(x: np.ndarray, y: np.ndarray) -> int:
    both = np.concatenate([x, y])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (doc_id, n, digest), and one per task with its share of the sketch."""

    def run(batches):
        sketch = np.zeros(1 << SKETCH_BITS, np.float32)
        for batch in batches:
            ids, counts, digests, found = [], [], [], []
            for doc_id, tokens in _document_sets(batch, size):
                ids.append(doc_id)
                counts.append(len(tokens))
                found.append(tokens)
                digests.append(np.array([tokens.sum(), mix(tokens ^ _SEEDS[0]).sum()], np.uint64).tobytes()
                               if len(tokens) else None)
            if found:
                sketch += np.bincount(_slots(np.concatenate(found)), minlength=1 << SKETCH_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.nulls(len(ids), pa.binary())], ["doc_id", "n", "digest", "sketch"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([sketch.tobytes()])], ["doc_id", "n", "digest", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, digest binary, sketch binary")


def _postings(docs: DataFrame, sketch, size: int, threshold: int) -> DataFrame:
    """First shingles of every document: (token, doc, n, place).

    A task posts a set that it has seen before only once.
    """

    def run(batches):
        rarity = sketch.value
        posted: set[bytes] = set()
        for batch in batches:
            tokens_out, ids, counts, places = [], [], [], []
            for doc_id, tokens in _document_sets(batch, size):
                n = len(tokens)
                key = np.array([tokens.sum(), mix(tokens ^ _SEEDS[0]).sum()], np.uint64).tobytes()
                if not n or doc_id is None or key in posted:
                    continue
                posted.add(key)
                keep = _first(n, threshold)
                tokens_out.append(_rarest_first(tokens, rarity)[:keep])
                ids.append(np.full(keep, doc_id))
                counts.append(np.full(keep, n, np.int32))
                places.append(np.arange(keep, dtype=np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens_out).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(counts)), pa.array(np.concatenate(places))],
                    ["token", "doc", "n", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, "token long, doc long, n int, place int")


def _may_link(a: str, b: str, threshold: int) -> F.Column:
    """Whether what follows a first common shingle leaves enough to share."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    return rest * (100 + threshold) >= threshold * (n_a + n_b)


def _id_slots(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _verified(docs: DataFrame, pairs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs (a, b) that pass the second order's filter and whose full sets are similar enough."""
    spark = docs.sparkSession

    def mark(frames):
        bits = np.zeros(1 << FILTER_BITS, bool)
        for f in frames:
            bits[_id_slots(f["a"].to_numpy())] = True
            bits[_id_slots(f["b"].to_numpy())] = True
        yield pd.DataFrame({"bits": [np.packbits(bits).tobytes()]})

    # a filter of fixed size spares shingling and moving the texts that no pair names
    marked = (pairs.mapInPandas(mark, "bits binary").rdd
              .map(lambda r: np.frombuffer(r.bits, np.uint8))
              .treeAggregate(0, np.bitwise_or, np.bitwise_or, 3))
    wanted = spark.sparkContext.broadcast(marked | np.zeros(1 << FILTER_BITS - 3, np.uint8))

    def sets(batches):
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            ids = batch.column("doc_id")
            batch = batch.filter(pa.array(bits[_id_slots(ids.fill_null(0).to_numpy())] & ids.is_valid().to_numpy(False)))
            got = list(_document_sets(batch, size))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in got], pa.int64()), pa.array([_by_hash(s).tobytes() for _, s in got], pa.binary())],
                ["id", "tokens"])

    def similar(frames):
        for f in frames:
            keep = []
            for x, y in zip(f["x"], f["y"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                near = _common(x[:_first(len(x), threshold)], y[:_first(len(y), threshold)]) > 0
                shared = _common(x, y) if near else 0
                keep.append(near and 100 * shared >= threshold * (len(x) + len(y) - shared))
            yield f.loc[keep, ["a", "b"]]

    table = docs.select("doc_id", "text").mapInArrow(sets, "id long, tokens binary")
    table = table.dropDuplicates(["id"])
    joined = (pairs.join(table.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
              .join(table.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInPandas(similar, "a long, b long")


def jaccard_components(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Group the documents that links of at least ``threshold`` percent connect.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, n_shingles (distinct runs of ``size``
    words; the whole sequence counts as one in shorter texts) and
    component_id, the smallest doc_id reachable by links.

    Null, empty and blank texts have no shingles and link with nothing; so do
    rows whose doc_id is null, which get a null component.  Rows that repeat a
    doc_id stay apart rows, and one of their texts decides about near copies.
    """
    spark = docs.sparkSession
    profiles = settle(_profiles(docs, size))
    sketch = (profiles.where("sketch is not null").select("sketch").rdd
              .map(lambda r: np.frombuffer(r.sketch, np.float32)).treeAggregate(0, np.add, np.add, 3))
    rarity = spark.sparkContext.broadcast(sketch + np.zeros(1 << SKETCH_BITS, np.float32))
    rows = profiles.where("sketch is null").select("doc_id", "n", "digest")
    copies = rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    named = settle(rows.join(copies, "digest", "left").select("doc_id", "n", F.coalesce("rep", "doc_id").alias("rep")))

    found = _postings(docs, rarity, size, threshold)
    shared = found.withColumn("holders", F.expr("count(*) over (partition by token)")).where("holders > 1").drop("holders")
    reps = named.where("n > 0").select(F.col("doc_id").alias("doc"), "rep").distinct()
    buckets = settle(shared.join(reps, "doc").groupBy("token", "rep").agg(F.first("n").alias("n"), F.first("place").alias("place")))

    heads = buckets.groupBy("token").agg(F.min(F.struct("place", "rep", "n")).alias("h"))
    stars = (buckets.alias("m").join(heads.select("token", "h.*").alias("h"), "token")
             .where(F.col("m.rep") != F.col("h.rep")).where(_may_link("m", "h", threshold))
             .select(F.col("h.rep").alias("a"), F.col("m.rep").alias("b")).distinct())
    links = settle(_verified(docs, settle(stars), size, threshold))
    joined = connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v")))

    parts = buckets.join(joined.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "part", F.coalesce("component", "rep"))
    mixed = parts.groupBy("token").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y").select("token")
    parts = settle(parts.join(mixed, "token").select("token", "rep", "n", "place", "part"))
    apart = (parts.alias("a").join(parts.alias("b"), "token")
             .where("a.rep < b.rep and a.part <> b.part").where(_may_link("a", "b", threshold))
             .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")).distinct())
    more = _verified(docs, settle(apart), size, threshold)
    joined = connected_components(settle(links.unionByName(more)).select(F.col("a").alias("u"), F.col("b").alias("v")))
    return (named.join(joined.withColumnRenamed("node", "rep"), "rep", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep")).alias("component_id")))
