"""Score texts for toxicity after undoing disguised spellings.

A disguised word (``1d10t``, ``i d i o t``, ``iiidiot``) is read as the output
of a noisy channel: each character may stand for itself, for letters that it
resembles, or for nothing.  Viterbi decoding picks the letters that a character
language model and the channel's costs make likeliest.  Restored words carry
weights learned from labelled documents, and a logistic curve turns a text's
share of weighted words into a score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.store import settle
from docloom.llm.words import text_slices

#: Letters that a character may stand for in a disguised word.
LOOKALIKES = {"0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s",
              "7": "t", "+": "t", "8": "b", "9": "g", "6": "g", "(": "c"}
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
#: Costs in nats of reading a character as a lookalike and of skipping a sign, a digit, a doubled letter
#: or one of three and more equal letters.
AS_OTHER, SKIP_SIGN, SKIP_DIGIT, SKIP_DOUBLE, SKIP_RUN = 1.0, 3.0, 7.0, 5.0, 0.5

_EDGES = " .,;:?\"'`#%&*()[]{}<>|~_-/\\=^!"
_LONG_RUN = re.compile(r"(.)\1\1")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
_SIGNS = re.compile(r"[a-z]")
_PIECE = 60
#: Codes after the letters' 0 to 25: what may border a word, and what breaks it.
_EDGE, _OTHER = 26, 27


def _pieces(word: str) -> list[str]:
    """Parts of at most ``_PIECE`` characters that cover a word; each overlaps half of the one before."""
    step = _PIECE // 2
    return [word[k:k + _PIECE] for k in range(0, max(1, len(word) - step), step)]


@dataclass
class CharacterModel:
    """Trigram model over a-z; ``^`` opens and ``$`` closes a word."""

    counts: dict[str, float]
    totals: dict[str, float] = field(init=False)

    def __post_init__(self) -> None:
        totals: dict[str, float] = defaultdict(float)
        for gram, n in self.counts.items():
            totals[gram[:-1]] += n
        self.totals = dict(totals)

    def cost(self, before: str, letter: str) -> float:
        """-log P(letter | before), each order smoothed by the next shorter one."""
        p = 1 / 27
        for k in (0, 1, 2):
            context = before[len(before) - k:]
            p = (self.counts.get(context + letter, 0) + 3 * p) / (self.totals.get(context, 0) + 3)
        return -log(p)


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest letters behind a disguised lower-case word (Viterbi over its lattice)."""
    states = {"^^": (0.0, "")}  # last two letters -> cost, letters so far
    for run in _RUNS.finditer(word):
        char, length = run[1], len(run[0])
        for k in range(length):
            after: dict[str, tuple[float, str]] = {}
            for context, (cost, text) in states.items():
                if char in ALPHABET:
                    options = [(char, 0.0)]
                    if k:
                        options.append(("", SKIP_DOUBLE if length == 2 else SKIP_RUN))
                else:
                    options = [(x, AS_OTHER) for x in LOOKALIKES.get(char, "")]
                    options.append(("", SKIP_RUN if k else SKIP_DIGIT if char.isdigit() else SKIP_SIGN))
                for letter, extra in options:
                    key = (context + letter)[-2:]
                    total = cost + extra + (model.cost(context, letter) if letter else 0.0)
                    if key not in after or total < after[key][0]:
                        after[key] = total, text + letter
            states = after
    return min((cost + model.cost(context, "$"), text) for context, (cost, text) in states.items())[1]


class Restorer:
    """Splits texts into restored words; remembers what it has decoded."""

    KEPT = 300_000

    def __init__(self, model: CharacterModel):
        self.model, self.known = model, {}

    def word(self, raw: str) -> str:
        """The word without its disguise; a long disguised one comes as overlapping pieces between spaces."""
        found = self.known.get(raw)
        if found is None:
            found = raw.strip(_EDGES)
            if found and not found.isalpha() or _LONG_RUN.search(found):
                core = found.rstrip("$@").strip(_EDGES) if found[-3:] in ("$$$", "@@@") else found
                if _SIGNS.search(core) and (not core.isalpha() or _LONG_RUN.search(core)):
                    core = " ".join(restore(p, self.model) for p in _pieces(core))
                found = core
            if len(self.known) > self.KEPT:
                self.known.clear()
            self.known[raw] = found
        return found

    def words(self, text: str | None) -> Counter:
        """Restored words of a text with their counts, single letters in a row read as one word or, if many, as pieces that cover them."""
        raw = (text or "").lower().split()
        single = [k for k, w in enumerate(raw) if len(w) == 1]
        spelled: Counter = Counter()
        start = 0
        for k in range(1, len(single) + 1):
            if k == len(single) or single[k] != single[k - 1] + 1:
                if k - start >= 3:
                    spelled.update(_pieces("".join(raw[single[start]:single[k - 1] + 1])))
                start = k
        out: Counter = Counter()
        for w, n in (Counter(raw) + spelled).items():
            for part in self.word(w).split():
                out[part] += n
        return out


def _strings(values: Iterable[str]) -> pd.Series:
    """A plain column; pandas' own string columns can come in chunks, which Arrow structs don't take."""
    return pd.Series(list(values), dtype=object)


def _grams(word: str) -> set[str]:
    word = f"<{word}>"
    return {word} | {word[k:k + n] for n in (4, 5, 6) for k in range(len(word) - n + 1)}


@dataclass
class ToxicityModel:
    """Everything that scoring needs; its size is bounded by ``features`` and the alphabet."""

    letters: CharacterModel
    weights: dict[str, float]
    curve: tuple[float, float, float]

    def __post_init__(self) -> None:
        self.restorer, self.known = Restorer(self.letters), {}

    def signals(self, text: str | None) -> tuple[float, float]:
        words, heat, hits = self.restorer.words(text), 0.0, 0
        most = 1 + words.total() / 100  # one word repeated over and over says little
        known = self.known
        for w, n in words.items():
            weight = known.get(w)
            if weight is None:
                if len(known) > Restorer.KEPT:
                    known.clear()
                weight = known[w] = max((self.weights.get(g, 0.0) for g in _grams(w)), default=0.0)
            if weight:
                heat += weight * min(n, most)
                hits += 1
        return 10 * heat / (words.total() + 30), log1p(hits)

    def score(self, text: str | None) -> float:
        a, b, c = self.curve
        x, y = self.signals(text)
        return 1 / (1 + exp(-max(-500.0, min(500.0, a + b * x + c * y))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w)


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the letter trigrams of runs of letters between spaces or edge signs; other characters break them."""
    kind = np.full(256, _OTHER)
    kind[[32, 9, 10, 11, 12, 13, *_EDGES.encode()]] = _EDGE
    for k, letter in enumerate(ALPHABET.encode()):
        kind[letter] = kind[letter - 32] = k
    seen = np.zeros(28 ** 3, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch["text"]):
            row = np.insert(kind[data], offsets, _EDGE)
            code = (row[:-2] * 28 + row[1:-1]) * 28 + row[2:]
            seen += np.bincount(code[row[1:-1] < _EDGE], minlength=len(seen))
    code = np.flatnonzero(seen)
    yield pa.record_batch({"code": code, "n": seen[code]})


def letter_model(texts: DataFrame) -> CharacterModel:
    """Count letter trigrams over every ``text``; at most 28^3 sums reach the driver."""
    counts: dict[str, float] = defaultdict(float)
    for code, n in texts.select("text").mapInArrow(_trigrams, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        first, middle, last = code // 784, code // 28 % 28, code % 28
        if _OTHER in (first, last):
            continue
        if first == _EDGE:
            counts[f"^^{ALPHABET[middle]}"] += n
        gram = f"{'^' if first == _EDGE else ALPHABET[first]}{ALPHABET[middle]}{'$' if last == _EDGE else ALPHABET[last]}"
        counts[gram] += n
    for gram, n in list(counts.items()):
        for k in (1, 2):
            counts[gram[k:]] += n
    return CharacterModel(dict(counts))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 6000, features: int = 400) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Letters are counted in all texts.  Words and the curve are learned from
    ``most`` labelled documents, chosen by a hash of their id before any text is
    fetched, and the ``features`` words and word parts that speak most for the
    toxic class are kept.  Null labels are left out, a document labelled both
    ways is toxic, and of rows that share an id the smallest text is read.
    Without examples of both classes every text gets the same score.
    """
    ids = docs.select("doc_id")
    picked = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = settle(docs.select("doc_id", "text").join(F.broadcast(settle(picked)), "doc_id")
                  .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).repartition(32, "doc_id"))
    restorer = Restorer(letter_model(docs))

    def words(frames):
        for f in frames:
            for toxic, part in f.groupby("toxic"):
                seen: Counter = Counter()
                for text in part["text"]:
                    seen.update(list(restorer.words(text)))
                yield pd.DataFrame({"word": _strings(seen), "toxic": int(toxic), "n": list(seen.values())})

    def parts(frames):
        for f in frames:
            bad, good = Counter(), Counter()
            for w, a, b in zip(f["word"], f["bad"], f["good"], strict=True):
                for g in _grams(w):
                    if a:
                        bad[g] += a
                    good[g] += b
            yield pd.DataFrame({"part": _strings(good), "bad": [bad[g] for g in good], "good": list(good.values())})

    sizes = {bool(r[0]): r[1] for r in rows.groupBy("toxic").count().collect()}
    n_bad, n_good = sizes.get(True, 0), sizes.get(False, 0)
    if not n_bad or not n_good:
        share = (n_bad + 0.5) / (n_bad + n_good + 1)
        return ToxicityModel(restorer.model, {}, (log(share / (1 - share)), 0.0, 0.0))
    by_word = (rows.mapInPandas(words, "word string, toxic int, n long").groupBy("word")
               .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    strong = (by_word.mapInPandas(parts, "part string, bad long, good long").groupBy("part")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .withColumn("odds", odds).where(f"odds > 2 and bad >= {max(3, n_bad // 100)}")
              .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "part").limit(features).collect())
    model = ToxicityModel(restorer.model, {r["part"]: r["odds"] for r in strong}, (0.0, 0.0, 0.0))

    def signals(frames):
        for f in frames:
            found = [model.signals(t) for t in f["text"]]
            yield pd.DataFrame({"x": [a for a, _ in found], "y": [b for _, b in found], "toxic": f["toxic"].to_numpy()})

    seen = rows.mapInPandas(signals, "x double, y double, toxic int").toPandas()  # at most ``most`` rows
    return ToxicityModel(model.letters, model.weights, _fit_curve(seen[["x", "y"]].to_numpy(), seen["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add ``column``, the chance from 0 to 1 that each row's ``text`` is toxic.

    Every other column stays.  Null and empty texts get the score of a text
    without any telling word.  A column that already has this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.letters, model.weights, model.curve))
    ready: list[ToxicityModel] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not ready:
            ready.append(ToxicityModel(*shared.value))
        return pd.Series([ready[0].score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
