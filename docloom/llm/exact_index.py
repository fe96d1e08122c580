"""Find exact copies of texts with an extendible-hash index in shared files.

A text's key is a 64-bit hash of its characters without white space.  The
leading bits of a key select a slot of the directory, and the slot names the
bucket that owns this range of keys.  The directory grows from one bucket: an
overfull bucket splits in two, and the directory doubles whenever its slots
are too coarse to tell the halves apart.  One task owns each bucket.  It
chains the different texts of one key and compares bytes, so that texts which
only share a hash stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
#: Counted for each row besides its text, so that many short texts fill a bucket too.
ROW_BYTES = 100


def _normalised(texts: pa.Array) -> list[bytes]:
    return [t.translate(None, WHITE_SPACE) for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def _keys(bodies: list[bytes]) -> np.ndarray:
    joined = b"".join(blake2b(b, digest_size=8).digest() for b in bodies)
    return np.frombuffer(joined, dtype=">u8").astype(np.uint64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = _normalised(batch["text"])
        yield pa.record_batch({"key": _keys(bodies).view(np.int64),
                               "size": np.array([len(b) + ROW_BYTES for b in bodies], np.int64)})


def grow_directory(loads: np.ndarray, limit: float) -> tuple[np.ndarray, int]:
    """Split buckets until none holds more than ``limit``: (bucket of each slot, number of buckets).

    ``loads`` gives the bytes under each pattern of leading bits; its length is
    a power of two and bounds the directory's.
    """
    below = np.concatenate([[0], np.cumsum(loads)])
    slots, ranges, check = np.zeros(1, np.int64), [(0, len(loads))], [0]
    while check:
        bucket = check.pop()
        start, width = ranges[bucket]
        if width == 1 or below[start + width] - below[start] <= limit:
            continue
        if width * len(slots) == len(loads):  # one slot is all that points here
            slots = np.repeat(slots, 2)
        half, per_slot = width // 2, len(loads) // len(slots)
        slots[(start + half) // per_slot:(start + width) // per_slot] = len(ranges)
        check += [bucket, len(ranges)]
        ranges[bucket] = start, half
        ranges.append((start + half, half))
    return slots, len(ranges)


def write_index(docs: DataFrame, path: str, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Index the rows of ``docs`` (doc_id, text) in Parquet files under the new folder ``path``.

    Returns the entries, one per row: (row, doc_id, chars, part, digest), where
    ``digest`` is the SHA-256 of the text without white space and ``chars`` the
    length of the original.  A bucket takes up to ``bucket_bytes``, less if the
    session's shuffle partitions would stay idle.  A key with more bytes than
    that is dealt to several owners in ``part``s.  The driver sees only sums over
    ranges of keys and the keys split this way, both bounded by the bucket count.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    sizes = texts.select("text").mapInArrow(_sizes, "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    sizes_path = f"{path}/sizes"
    sizes.write.parquet(sizes_path)
    sizes = spark.read.parquet(sizes_path)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    limit = max(1.0, min(bucket_bytes, total / int(spark.conf.get("spark.sql.shuffle.partitions"))))
    bits = max(1, int(np.ceil(np.log2(max(total / limit, 1)))) + 3)
    loads = np.zeros(1 << bits)
    for slot, load in (sizes.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot"))
                       .agg(F.sum(F.least("size", F.lit(limit)))).collect()):
        loads[slot] = load
    slots, owners = grow_directory(loads, limit)
    shift = np.uint64(64 - int(np.log2(len(slots))))
    split = {r["key"]: min(owners, int(np.ceil(r["size"] / limit))) for r in sizes.where(F.col("size") > limit).collect()}

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = _normalised(batch["text"])
            keys = _keys(bodies)
            owner = slots[(keys >> shift).astype(np.int64)] if len(slots) > 1 else np.zeros(len(keys), np.int64)
            keys = keys.view(np.int64)
            parts = np.array([split.get(k, 1) for k in keys.tolist()], np.int64)
            part = np.asarray(batch["row"]) % parts
            yield pa.record_batch({
                "row": batch["row"], "doc_id": batch["doc_id"], "chars": batch["chars"], "part": part, "key": keys,
                "owner": (owner + part) % owners, "body": pa.array(bodies, pa.binary())})

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            digests = []
            for key, body in zip(batch["key"].to_pylist(), batch["body"].to_pylist(), strict=True):
                known = chains.setdefault(key, [])
                digest = next((d for b, d in known if b == body), None)
                if digest is None:
                    digest = sha256(body).digest()
                    known.append((body, digest))
                digests.append(digest)
            yield pa.record_batch({c: batch[c] for c in ("row", "doc_id", "chars", "part")} | {"digest": pa.array(digests, pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    entry = f"row long, doc_id {id_type}, chars int, part long"
    (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), "text")
     .mapInArrow(address, f"{entry}, key long, owner long, body binary")
     .repartitionById(owners, F.col("owner").cast("int"))
     .mapInArrow(chain, f"{entry}, digest binary").write.parquet(f"{path}/entries"))
    return spark.read.parquet(f"{path}/entries")


def copy_groups(entries: DataFrame) -> DataFrame:
    """Choose what stays of each group of copies in an index.

    Of equal texts the longest original stays, then the smallest ``doc_id``
    (null last), then the first row, so exactly one row of a group is ``kept``
    even if ids repeat.  Returns one row per entry: (doc_id, keep_id,
    group_size, kept, text_sha256).  Null texts count as empty and form a group
    with texts of white space alone.
    """
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    by_part = entries.groupBy("digest", "part").agg(F.count("*").alias("n"), F.min(rank).alias("best"))
    groups = by_part.groupBy("digest").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"), F.collect_list("part").alias("parts"))
    return (entries.join(groups.select("digest", "group_size", "best", F.explode("parts").alias("part")), ["digest", "part"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))
