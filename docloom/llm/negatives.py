"""Mine hard negatives with exact integer scores from float32 matrix products.

Components become integers.  Their products are taken modulo several small
primes, in float32, where every sum stays below 2^24 and is therefore exact.
The Chinese remainder theorem gives the signed scores back from the remainders.
Anchors and candidates meet in blocks; windows choose among each block's best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.store import settle

_NONE = -(1 << 62)  # below every score
_EXACT = 1 << 24  # float32 holds all integers up to here
_WIDTH = 4096  # components of one product


def _primes(width: int, bound: float) -> list[int]:
    """The largest primes whose remainders can be summed exactly, enough of them to tell scores up to ``bound`` apart."""
    top = min(1023, int(2 * (_EXACT / max(width, 1)) ** 0.5))
    found: list[int] = []
    for p in range(top - 1 + top % 2, 2, -2):
        if all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            if np.prod([float(q) for q in found]) > 2.001 * bound + 2:
                return found
    raise ValueError("scores out of range")


def _centre(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders from -(p-1)/2 to (p-1)/2, in place; the second pass mends quotients that float32 rounded wrongly."""
    for _ in range(2):
        x -= np.rint(x * np.float32(1 / p)) * np.float32(p)
    return x


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 matrices whose products stay below 2^62, by remainders."""
    out = np.zeros((len(left), len(right)), np.int64)
    if not out.size:
        return out
    for start in range(0, left.shape[1], _WIDTH):
        a, b = left[:, start:start + _WIDTH], right[:, start:start + _WIDTH]
        longest = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max()) for m in (a, b)]
        primes, scale, digits = _primes(a.shape[1], longest[0] * longest[1]), 1, []
        for p in primes:
            small = [((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b)]
            digit = _centre(small[0] @ small[1].T, p)
            for q, known in zip(primes, digits, strict=False):  # digits of the score in the mixed base of the primes
                inverse = pow(q, -1, p)
                digit -= known
                digit *= np.float32(inverse - p if inverse > p // 2 else inverse)
                _centre(digit, p)
            digits.append(digit)
            out += digit.astype(np.int64) * scale
            scale *= p
    return out


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each row as (row, column, score); equal ones by column, which ``ids`` ascend with."""
    rows, cols, found = [], [], []
    at = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        col = scores.argmax(axis=1)
        score = scores[at, col]
        real = score > _NONE
        rows.append(at[real])
        cols.append(ids[col[real]])
        found.append(score[real])
        scores[at, col] = _NONE
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, cols, found))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _positives(n: int):
    def find(anchors: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("id")
        found = []
        for label, own in anchors.groupby("label"):
            same = points[points["label"] == label]
            if len(same):
                scores, ids = exact_products(_matrix(own["v"]), _matrix(same["v"])), same["id"].to_numpy()
                scores[own["id"].to_numpy()[:, None] == ids] = _NONE
                row, positive, score = _best(scores, ids, n)
                found.append(pd.DataFrame({"anchor": own["id"].to_numpy()[row], "positive": positive, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"anchor": [], "positive": [], "score": []}, dtype="int64")
    return find


def _negatives(n: int, low: int, high: int):
    def find(anchors: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(points):
            points = points.sort_values("id")
            ids = points["id"].to_numpy()
            scores = exact_products(_matrix(anchors["v"]), _matrix(points["v"]))
            scores[anchors["label"].to_numpy()[:, None] == points["label"].to_numpy()] = _NONE
            mined = anchors["positives"].map(list).to_list()
            for k in range(max(map(len, mined))):
                rows = np.array([r for r, p in enumerate(mined) if len(p) > k])
                positive, base = (np.array([mined[r][k][f] for r in rows], np.int64) for f in ("positive", "score"))
                least = np.array([-(-low * int(s) // 100) for s in base])[:, None]
                most = np.array([high * int(s) // 100 for s in base])[:, None]
                own = scores[rows]
                own[(own < least) | (own > most)] = _NONE
                row, negative, score = _best(own, ids, n)
                found.append(pd.DataFrame({"anchor": anchors["id"].to_numpy()[rows[row]], "positive": positive[row],
                                           "negative": negative, "positive_score": base[row], "score": score}))
        columns = ["anchor", "positive", "negative", "positive_score", "score"]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}, dtype="int64")
    return find


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, block: int = 4096) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    ``rows`` holds (vec_id, embedding, label); each component x counts as
    ``floor(scale * x)``, and a score is the inner product of two vectors.  An
    anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  For each, the ``negatives`` highest-scoring rows of other labels
    whose score lies between ``low`` and ``high`` percent of the positive's are
    returned: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Equal scores are ordered by ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part, and neither do vectors so long (2^31 after scaling)
    that scores could leave 64 bits.  Shorter vectors are filled up with zeros.
    Of rows that share an id, the one with the smallest label and vector counts.
    Blocks hold about ``block`` rows, whatever their labels, and every anchor
    meets every row once for its positives and once for its negatives.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    length2 = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    points = settle(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                    .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), scaled.alias("v"), is_anchor.alias("anchor"))
                    .where(length2 < 2.0 ** 62).groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
                    .select("id", "row.*"))
    width, n, n_anchors = points.agg(F.max(F.size("v")), F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = max(1, -(-n // block)), max(1, -(-n_anchors // block))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(max(width or 0, 1)) - F.size("v")))
    part = lambda k: F.pmod(F.xxhash64("id"), F.lit(k)).cast("int")
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    points = points.withColumn("v", filled)
    own = [F.col(c).alias(c) for c in ("id", "label", "v")]  # columns apart from the anchors'
    candidates = points.select(*own, part(blocks).alias("block"), every(anchor_blocks).alias("anchors")).groupBy("anchors", "block")
    anchors = points.where("anchor").select("id", "label", "v", part(anchor_blocks).alias("anchors"))

    def meet(side: DataFrame, find, schema: str) -> DataFrame:
        return side.withColumn("block", every(blocks)).groupBy("anchors", "block").cogroup(candidates).applyInPandas(find, schema)

    order = [F.desc("score"), "positive"]
    near = (meet(anchors, _positives(positives), "anchor long, positive long, score long")
            .withColumn("rank", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("rank") <= positives)
            .groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("positives")))
    mined = meet(anchors.join(near, F.col("id") == F.col("anchor")).drop("anchor"), _negatives(negatives, low, high),
                 "anchor long, positive long, negative long, positive_score long, score long")
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "negative")
    return (mined.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("negative").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
