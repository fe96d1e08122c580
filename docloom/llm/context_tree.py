"""Language-model scores by context-tree weighting over bytes.

Each byte of the running text is predicted bit by bit from the six bytes before
it, across word borders.  For every context length there is a
Krichevsky-Trofimov estimate; a node of the context tree weighs its own estimate
against its children's by how well each codes the training text.  The tree is
learned from, and applied to, distinct grams (a byte with its context) with
counts, so equal passages cost their bytes once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.store import settle
from docloom.llm.words import mix, text_slices, word_hashes

DEPTH = 6
BITS = 8  # of a gram, for each context byte
END = 255  # closes a text and stands before it; UTF-8 has no such byte
COMMON = 2_000_000  # entries that every task holds; the others travel
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[9:14] = 32
_CLEAN[END] = 254
_WORD = np.int64(-2**63)  # marks keys of words; those of grams are positive
_TOTALS = 4
_SMALL = 16.0


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log of the gamma function for x > 0 (Stirling's series after shifting small values up)."""
    shift = np.zeros_like(x)
    x = x.copy()
    while (low := x < _SMALL).any():
        shift[low] += np.log(x[low])
        x[low] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def kt_code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log probability of a bit sequence with these counts under the Krichevsky-Trofimov estimator."""
    zeros, ones = np.asarray(zeros, float), np.asarray(ones, float)
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability, and the weight of its own estimate."""
    both = np.logaddexp(own, below)
    return both - np.log(2), np.exp(own - both)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's bytes with their contexts, and where each row begins.

    A gram holds the context, latest byte first, and the predicted byte in its
    lowest 8 bits.  A-Z are lower-cased, words have one space between them.
    """
    data = np.insert(_CLEAN[data], np.repeat(offsets, DEPTH), END)
    after = np.append(data[1:], END)
    data = data[(data != 32) | ((after != 32) & (after != END))]
    data = data[(data != 32) | (np.append(END, data[:-1]) != END)]
    borders = np.flatnonzero(data == END).reshape(-1, DEPTH)  # the first of each row is the end of a text
    out = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(1, DEPTH + 1):
        out <<= BITS
        out |= data[DEPTH - k:len(data) - k]
    out <<= 8
    out |= data[DEPTH:]
    real = np.ones(len(out), bool)
    real[borders[1:, 1:] - DEPTH] = False
    sizes = borders[1:, 0] - borders[:-1, -1]
    return out[real], np.cumsum(sizes) - sizes


def _shorter(node: np.ndarray) -> np.ndarray:
    """The node whose context lacks the earliest byte."""
    return (node >> 8 + BITS << 8) | (node & 255)


class Subtree:
    """The parts of the tree under contexts of ``top`` bytes, for one bit of the next byte."""

    def __init__(self, gram: np.ndarray, count: np.ndarray, bit: int, top: int):
        byte, ones = gram & 255, (gram >> (7 - bit)) & 1
        self.bit, node = ones, (gram >> 8 << 8) | (byte >> (8 - bit)) | (1 << bit)
        self.levels, self.paths = [], []
        key, where = np.unique(node, return_inverse=True)
        zero, one = np.bincount(where, count * (1 - ones)), np.bincount(where, count * ones)
        coded = kt_code(zero, one)
        self.levels.append((zero, one, np.ones(len(key))))
        self.paths.append(where)
        for _ in range(DEPTH - top):
            key, up = np.unique(_shorter(key), return_inverse=True)
            zero, one, below = np.bincount(up, zero), np.bincount(up, one), np.bincount(up, coded)
            coded, weight = _weigh(kt_code(zero, one), below)
            self.levels.append((zero, one, weight))
            where = up[where]
            self.paths.append(where)
        self.key, self.coded = key, coded

    def chance(self) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's bit probability mixed over this subtree, and whether its top was seen in training."""
        mixed, seen = None, None
        for (zero, one, weight), where in zip(self.levels, self.paths, strict=True):
            total = zero[where] + one[where]
            own = (np.where(self.bit == 1, one[where], zero[where]) + 0.5) / (total + 1)
            w = weight[where]
            mixed = own if mixed is None else np.where(seen, w * own + (1 - w) * mixed, own)
            seen = total > 0
        return mixed, seen


def _gram_scores(counts: DataFrame) -> DataFrame:
    """log10 probability of every gram's byte: (gram, n, score)."""
    # contexts that end alike meet in one task, many endings to a task
    groups = max(1, -(-counts.count() // 100_000))
    keyed = counts.withColumn("head", F.pmod(F.xxhash64(F.shiftright("gram", 8 + BITS * (DEPTH - 2))), F.lit(groups)))

    def tops(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for bit in range(8):
            tree = Subtree(frame["gram"].to_numpy(), frame["n"].to_numpy(float), bit, 2)
            zero, one, _ = tree.levels[-1]
            out.append(pd.DataFrame({"key": _shorter(tree.key), "zero": zero, "one": one, "coded": tree.coded}))
        return pd.concat(out)

    # contexts of one byte: at most 256 * 255 rows, whatever the input
    ones = (keyed.groupBy("head").applyInPandas(tops, "key long, zero double, one double, coded double")
            .groupBy("key").agg(F.sum("zero").alias("zero"), F.sum("one").alias("one"), F.sum("coded").alias("below"))
            .orderBy("key").toPandas())
    coded, weight = _weigh(kt_code(ones["zero"], ones["one"]), ones["below"].to_numpy())
    root, up = np.unique(ones["key"].to_numpy() & 255, return_inverse=True)
    zero, one = np.bincount(up, ones["zero"], len(root)), np.bincount(up, ones["one"], len(root))
    _, root_weight = _weigh(kt_code(zero, one), np.bincount(up, coded, len(root)))
    shared = counts.sparkSession.sparkContext.broadcast(
        [(root, zero, one, root_weight), (ones["key"].to_numpy(), ones["zero"].to_numpy(), ones["one"].to_numpy(), weight)])

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        gram, total = frame["gram"].to_numpy(), np.zeros(len(frame))
        for bit in range(8):
            tree = Subtree(gram, frame["n"].to_numpy(float), bit, 2)
            mixed, seen = tree.chance()
            part = ((gram & 255) >> (8 - bit)) | (1 << bit)
            for level, key in ((1, (gram >> 8 + BITS * (DEPTH - 1) << 8) | part), (0, part)):
                keys, a, b, w = shared.value[level]
                at = np.searchsorted(keys, key)
                n = a[at] + b[at]
                own = (np.where(tree.bit == 1, b[at], a[at]) + 0.5) / (n + 1)
                mixed = np.where(seen, w[at] * own + (1 - w[at]) * mixed, own)
                seen = n > 0
            total += np.log10(mixed)
        return pd.DataFrame({"gram": gram, "n": frame["n"], "score": total})

    return keyed.groupBy("head").applyInPandas(score, "gram long, n long, score double")


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word of the rows, and the first word of each row and the end."""
    hashes, first = word_hashes(data, offsets)
    return hashes.view(np.int64) | _WORD, first


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys; empties ``parts``, whose memory the sorting needs."""
    key, n = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    parts.clear()
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    del order
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[at], np.add.reduceat(n, at) if len(key) else n


def _counts(docs: DataFrame, room: int = 4_000_000) -> DataFrame:
    """How often training texts hold each word and gram of any text: (key, n)."""

    def run(batches):
        parts, held = [], 0

        def rows(key, n):
            for at in range(0, len(key), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(key[at:at + 200_000]), pa.array(n[at:at + 200_000])], ["key", "n"])

        for batch in batches:
            training = batch.column("training")
            for weight, chosen in ((1, training), (0, pc.invert(training))):
                for _, _, data, offsets in text_slices(batch.column("text").filter(chosen)):
                    for keys in (grams(data, offsets)[0], _word_keys(data, offsets)[0]):
                        key, n = np.unique(keys, return_counts=True)
                        parts.append((key, n * weight))
                        held += len(key)
                    if held > room:
                        key, n = _merged(parts)
                        held = len(key)
                        if held > room // 2:
                            yield from rows(key, n)
                            held = 0
                        else:
                            parts.append((key, n))
        if parts:
            yield from rows(*_merged(parts))

    return docs.select("text", "training").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Table:
    """A fixed number of keys with a value each, looked up in whole arrays.

    Of keys that compete for a slot the last one gets it, so put the commonest last.
    """

    def __init__(self, key: np.ndarray, value: np.ndarray):
        self.shift = np.uint64(64 - max(4, (2 * len(key)).bit_length()))
        size = 1 << 64 - int(self.shift)
        self.keys, self.values = np.full(size, -1, np.int64), np.zeros(size)
        for turn in range(4):  # what finds no free slot in four turns is left out
            at = self._slots(key, turn)
            free = self.keys[at] == -1
            self.keys[at[free]] = key[free]
            placed = self.keys[at] == key
            self.values[at[placed]] = value[placed]
            key, value = key[~placed], value[~placed]

    def _slots(self, key: np.ndarray, turn: int) -> np.ndarray:
        return (mix(key.view(np.uint64) + np.uint64(turn)) >> self.shift).astype(np.int64)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys (0 where absent), and the places of absent ones."""
        at = self._slots(key, 0)
        hit = self.keys[at] == key
        out, left = np.where(hit, self.values[at], 0.0), np.flatnonzero(~hit)
        for turn in range(1, 4):
            at = self._slots(key[left], turn)
            hit = self.keys[at] == key[left]
            out[left[hit]] = self.values[at[hit]]
            left = left[~hit]
        return out, left


def _commonest(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` keys reach."""
    level = F.floor(F.log2(F.col("n") + 1) * 16)
    kept, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("keys"), F.min("n").alias("n")).collect(), reverse=True):
        kept += row["keys"]
        if kept > most:
            break
        least = row["n"]
    return 2**62 if least is None else least


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values from each row's first one on; ``first`` ends with their number."""
    return np.bincount(np.repeat(np.arange(len(first) - 1), np.diff(first)), values, len(first) - 1)


def score_texts(docs: DataFrame, training: F.Column, common: int = COMMON) -> DataFrame:
    """Score every text with a tree learned from the rows where ``training`` holds.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per doc_id:
    n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (word frequencies with one added to each) and
    score, both log10 probabilities.  ``score`` divided by the text's bytes
    gives its code length per byte.  Null and blank texts are just an end.
    Rows that repeat a doc_id are summed; null ids form one row.

    The ``common`` commonest words and grams are looked up where the texts are;
    the others are joined, so the result is the same for any ``common``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = docs.where("training").count()
    counts = settle(_counts(docs))
    total, distinct = counts.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    least = _commonest(counts, common)
    scores = _gram_scores(counts.where("key >= 0").withColumnRenamed("key", "gram"))
    table = settle(counts.where("key < 0 and n > 0").select("key", "n", F.col("n").cast("double").alias("found"))
                   .unionByName(scores.select(F.col("gram").alias("key"), "n", F.col("score").alias("found"))))
    near = table.where(F.col("n") >= least).toArrow().sort_by("n")
    shared = spark.sparkContext.broadcast((near.column("key").to_numpy(), near.column("found").to_numpy()))

    def split(batches):
        known = Table(*shared.value)
        base = lambda n: np.log10((n + 1) / (total + distinct + 1))
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(a, b - a)
                gram, starts = grams(data, offsets)
                starts = np.append(starts, len(gram))
                word, first = _word_keys(data, offsets)
                coded, far_grams = known.find(gram)
                seen, far_words = known.find(word)
                likely = base(seen)
                likely[far_words] = 0
                sums = [np.diff(first) + 1.0, _row_sums(seen > 0, first) + (texts > 0), _row_sums(likely, first) + base(texts), _row_sums(coded, starts)]
                # sums get keys that no word or gram has, spread over the join's tasks
                spread = (mix(ids.fill_null(0).to_numpy().view(np.uint64)) >> np.uint64(8)).view(np.int64)
                rows = np.arange(b - a)
                row = np.concatenate([np.searchsorted(starts, far_grams, "right") - 1, np.searchsorted(first, far_words, "right") - 1, *[rows] * _TOTALS])
                key = np.concatenate([gram[far_grams], word[far_words], *(spread | (k + 1 << 56) for k in range(_TOTALS))])
                value = np.concatenate([np.zeros(len(far_grams) + len(far_words)), *sums])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(key), pa.array(value)], ["doc_id", "key", "value"])

    pieces = docs.select("doc_id", "text").mapInArrow(split, "doc_id long, key long, value double")
    kind, found = F.shiftright("key", 56), F.coalesce("found", F.lit(0.0))
    add = lambda place, here, each: F.sum(F.when(kind == place, F.col("value")).when(here, each).otherwise(0.0))
    is_word = F.col("key") < 0
    return (pieces.join(table.select("key", "found"), "key", "left").groupBy("doc_id")
            .agg(add(1, F.lit(False), F.lit(0.0)).cast("long").alias("n_tokens"),
                 add(2, is_word & (found > 0), F.lit(1.0)).cast("long").alias("n_known"),
                 F.lit(total).cast("long").alias("train_tokens"),
                 add(3, is_word, F.log10((found + 1) / (total + distinct + 1))).alias("base_score"),
                 add(4, kind == 0, found).alias("score")))
