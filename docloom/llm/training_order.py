"""Write token sequences to disk in a shuffled training order.

A keyed Feistel network permutes the numbers of all sequences; numbers that
land outside their range are permuted again until they fall inside.  So every
sequence knows its slot without a sort or a table, and a reader that stops at
slot k can go on from there.  Shards hold a fixed number of sequences of a fixed
number of bytes: slot s is at byte s % per_shard * stride of shard s // per_shard.
"""

from __future__ import annotations

import base64
import os
import uuid
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.store import settle
from docloom.llm.words import mix

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permute 0 .. ``size`` - 1 under ``key``, each number on its own."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) & mask)
        out[todo] = (left << half) | right
        todo &= out >= size
    return out.astype(np.int64)


def _ranks(path: str | None) -> dict[bytes, int]:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


def write_training_order(docs: DataFrame, folder: str, length: int = 1024, per_shard: int = 4096, key: int = 1,
                         ranks_path: str | None = None, passes: int = 2) -> DataFrame:
    """Tokenize all texts, pack them into sequences and write these to shards under ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; ``folder`` must be shared storage.
    The texts of an input partition, each closed by the end-of-text id (the
    number of ranks), run on into sequences of ``length`` ids (unsigned 16-bit,
    little-endian); its last sequence is filled up with that id.
    Returns one row per sequence: slot, shard, byte_offset, doc_ids (of the
    texts that it has a part of) and n_tokens (without filling).  Null and
    empty texts are only an end.  Rows that repeat a doc_id are all written.
    A lost task writes its shard again under another name and then moves it, so
    readers never see half a shard.
    Shards are written in ``passes`` parts, one after the other.  Each part drops its
    shuffled copies at its end, so disks hold those of one part at a time.
    """
    spark = docs.sparkSession
    ranks = _ranks(ranks_path)
    end = len(ranks)
    shared = spark.sparkContext.broadcast(ranks)
    ready: list = []

    def pack(batches):
        import tiktoken

        if not ready:
            ready.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={}))
        cell, done, rest, owners = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2"), []

        def sequences(ids, ends, last=False):
            """Cut ``ids``, where document k ends before ``ends[k]``, and keep what is left over."""
            nonlocal done, rest, owners
            starts = [0, *ends[:-1]]
            rows, low = [], 0
            for at in range(0, len(ids) if last else len(ids) - length + 1, length):
                while ends[low] <= at:
                    low += 1
                high = low
                while high < len(ends) and starts[high] < at + length:
                    high += 1
                rows.append((owners[low:high], ids[at:at + length].tobytes()))
            cut = len(rows) * length
            owners = [o for o, e in zip(owners, ends, strict=True) if e > cut]
            left, rest = [e - cut for e in ends if e > cut], ids[cut:]
            done += len(rows)
            return left, pa.RecordBatch.from_arrays(
                [pa.array([cell] * len(rows), pa.int64()), pa.array(range(done - len(rows), done), pa.int64()),
                 pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.binary())],
                ["cell", "inside", "doc_ids", "ids"])

        left: list[int] = []
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [ready[0].encode_ordinary(t or "") + [end] for t in part.column("text").to_pylist()]
                owners += part.column("doc_id").to_pylist()
                ends = [*left, *(len(rest) + np.cumsum([len(f) for f in found])).tolist()]
                left, out = sequences(np.concatenate([rest, *(np.array(f, "<u2") for f in found)]), ends)
                yield out
        if left:
            yield sequences(rest, left, last=True)[1]

    staged = f"{folder}/sequences"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "cell long, inside long, doc_ids array<long>, ids binary").write.option("compression", "zstd").parquet(staged)
    packed = spark.read.parquet(staged)
    # one row per input partition says where the numbers of its sequences begin
    cells = packed.groupBy("cell").agg(F.count("*").alias("n"))
    starts = settle(cells.select("cell", "n", (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("first")))
    size = int(starts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), size, key))

    cut = (packed.join(F.broadcast(starts.select("cell", "first")), "cell")
           .withColumn("slot", slot(F.col("first") + F.col("inside"))).withColumn("shard", F.expr(f"slot div {per_shard}")))
    fill = np.full(1, end, "<u2").tobytes()

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        shard, out, name = None, None, ""

        def close():
            if out is not None:
                out.close()
                store.move(name, f"{root}/shard-{shard:08d}.bin")

        for batch in batches:
            shards = batch.column("shard").to_pylist()
            for at, ids in zip(shards, batch.column("ids").to_pylist(), strict=True):
                if at != shard:
                    close()
                    shard, name = at, f"{root}/.{at:08d}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                out.write(ids + fill * (length - len(ids) // 2))
            slots = batch.column("slot").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), batch.column("shard"), pa.array(slots % per_shard * 2 * length), batch.column("doc_ids"),
                 pa.array([len(x) // 2 for x in batch.column("ids").to_pylist()], pa.int64())],
                ["slot", "shard", "byte_offset", "doc_ids", "n_tokens"])
        close()

    parts = []
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        for part in range(passes):
            placed = cut.where(F.col("shard") % passes == part).repartitionByRange("shard").sortWithinPartitions("slot")
            parts.append(settle(placed.select("slot", "shard", "doc_ids", "ids").mapInArrow(
                write, "slot long, shard long, byte_offset long, doc_ids array<long>, n_tokens long")))
    finally:
        spark.conf.set(setting, before)
    return reduce(DataFrame.unionAll, parts)


def read_slots(folder: str, first: int, count: int, length: int = 1024, per_shard: int = 4096) -> np.ndarray:
    """Read ``count`` sequences from slot ``first`` on, as a matrix of token ids."""
    store, root = fs.FileSystem.from_uri(folder)
    rows = []
    while count > 0:
        shard, at = divmod(first, per_shard)
        take = min(count, per_shard - at)
        with store.open_input_file(f"{root}/shard-{shard:08d}.bin") as f:
            f.seek(at * 2 * length)
            data = f.read(take * 2 * length)
        if not data:
            break
        rows.append(np.frombuffer(data, "<u2").reshape(-1, length))
        first, count = first + take, count - take
    return np.concatenate(rows) if rows else np.zeros((0, length), "<u2")
