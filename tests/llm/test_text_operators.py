"""Text operators against plain Python versions on small rows, odd ones included."""

from __future__ import annotations

import os
import re
import time
from collections import Counter
from contextlib import suppress
from functools import cache
from math import exp, lgamma, log, log10, pi
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.llm.context_tree import DEPTH, kt_code, score_texts
from docloom.llm.line_dedup import drop_repeated_lines
from docloom.llm.mixing import mix_sources, source_targets, take_mix
from docloom.llm.ngram_join import jaccard_components
from docloom.llm.personal_data import find_personal_data
from docloom.llm.pieces import Transducer, encode_documents
from docloom.llm.toxicity import CharacterModel, Restorer, restore, score_toxicity, train_toxicity
from docloom.llm.training_order import permuted, read_slots, write_training_order

WORDS = [f"w{k}" for k in range(40)]
SCHEMA = "doc_id long, text string, source string, n long, key string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random ones, exact and near copies, blanks, and one very long text."""
    r = np.random.default_rng(5)
    out: dict[int, str | None] = {}
    for k in range(60):
        words = list(r.choice(WORDS, 30))
        out[10 * k] = " ".join(words)
        if k % 3 == 0:
            words[int(r.integers(30))] = "edited"
            out[10 * k + 1] = " ".join(words)
        if k % 4 == 0:
            out[10 * k + 2] = out[10 * k].upper()
    return out | {901: None, 902: "", 903: " \n\t ", 904: "one two", 905: "ONE  two", 906: " ".join(r.choice(WORDS, 30_000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _sets(texts):
    out = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        out[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    return out


def test_jaccard_components_match_all_pairs(docs, texts):
    sets = _sets(texts)
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r[0]: (r[1], r[2]) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert len(set(label.values())) < len(label) - 10


def test_jaccard_accepts_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(rows).collect()), key=str) == [(1, 2, 1), (1, 2, 1), (None, 2, None)]
    assert jaccard_components(rows.limit(0)).collect() == []


def test_line_windows_drop_later_passages(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, f"intro\n{passage}\nend"), (2, f"other\n\n{passage}\n\nlast"), (3, "first line\nsecond line"), (4, None), (None, passage), (5, "")]
    got = dict(map(tuple, drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == {1: rows[0][1], 2: "other\n\n\nlast", 3: rows[2][1], 4: None, None: passage, 5: ""}


def test_repeated_sentences_go_from_long_lines_and_short_texts(spark):
    passage = " ".join(f"The {k} sentence of this passage is {k}." for k in ("first", "second", "third"))
    rows = [(1, f"Here begins another document. {passage} Yes. It goes on."), (2, f"This one starts unlike the other. {passage} It ends so.\nlast"),
            (3, "a short text"), (4, "a short text"), (5, "Yes. It goes on.")]
    got = dict(map(tuple, drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == dict(rows) | {2: "This one starts unlike the other. It ends so.\nlast", 4: ""}


def test_mix_meets_targets(spark):
    r = np.random.default_rng(1)
    rows = [(k, "w " * int(r.integers(1, 60)), "abcd"[k % 4] if k < 1900 else None) for k in range(2000)]
    docs = spark.createDataFrame(rows + [(2001, None, "a"), (2002, "", "z")], "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ["a", "b", "c", "d", None]} | {"z": 0}
    order, weight = ["a", "b", "c", "d", "z", None], dict(zip(["a", "b", "c", "d", "z", None], [5, 2, 1, 5, 2, 1], strict=True))
    full: set = set()
    while True:  # share out again what full sources leave
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        more = {s for s in order if target[s] > 3 * size[s]}
        if not more:
            break
        full |= more
    assert len(got) == len(rows) + 2 and (got.taken <= 3 * got["size"]).all()
    by_id = {k: s for k, _, s in rows} | {2001: "a", 2002: "z"}
    for source, part in got.groupby(got.doc_id.map(lambda i: by_id[i] or "-")):
        want = target[None if source == "-" else source]
        assert np.allclose(part.target, want) and abs(part.taken.sum() - want) <= 60


def test_personal_data_spans(spark):
    # made-up contact data
    text = "é mail a.b@x.org, +1 (555) 010-9999 at 10.0.0.1 or 999.1.1.1; card 4111 1111 1111 1111 token = \"ab12cd34\" https://x.org/a."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "@ + :// 1.2.3 a@b")], "doc_id long, text string")
    got = {r[0]: [(s["kind"], text[s["start"]:s["end"]]) for s in r[1]] for r in find_personal_data(rows).collect()}
    assert got == {1: [("email", "a.b@x.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                       ("account", "ab12cd34"), ("url", "https://x.org/a")], 2: [], 3: []}


def test_pieces_equal_the_models_own_encoding(docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("no tokenizer files")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r[0]: r for r in encode_documents(docs, path).collect()}
    assert all(got[i][1] == model.encode(t or "") and got[i][2] for i, t in texts.items())


def test_shortest_path_takes_the_best_weights():
    pieces = {"a": (0, -3.0), "b": (1, -3.0), "ab": (2, -1.0), "ba": (3, -1.5), "aba": (4, -5.0)}
    model = Transducer(pieces, list(range(10, 266)), merges=False)
    assert model.shortest_path("abab") == [2, 2] and model.shortest_path("aba") == [2, 0]
    assert model.shortest_path("é") == [10 + b for b in "é".encode()]


@pytest.fixture(scope="module")
def letters() -> CharacterModel:
    counts: Counter = Counter()
    for word in ["idiot", "stupid", "clown", "the", "line", "road"] * 40:
        for k in range(len(word) + 1):
            for n in (1, 2, 3):
                counts[f"^^{word}$"[k + 3 - n:k + 3]] += 1
    return CharacterModel(dict(counts))


def test_disguised_words_are_restored(letters):
    assert [restore(w, letters) for w in ("1d10t", "iiidiooot", "s7up!d", "cl.o.w.n")] == ["idiot", "idiot", "stupid", "clown"]


def test_long_disguises_are_read_to_their_end(letters):
    for before in range(90, 160, 7):  # made-up texts, the insult at different places of the pieces
        road = ("theroadline" * 20)[:before]
        for text in (" ".join(f"{road}idiot{road}"), f"{road}1d10t{road}"):
            assert any("idiot" in w for w in Restorer(letters).words(text)), text


def test_toxicity_is_learned_and_holds_out(spark):
    r = np.random.default_rng(2)
    rows = [(k, " ".join([*r.choice(WORDS, 40), *(["vile", "nasty"] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", None)], "doc_id long, text string, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, docs.where("doc_id % 2 = 0 or doc_id % 3 = 0"))).toPandas()
    known = scored[scored.doc_id < 400]
    assert ((known.toxicity >= 0.3) == (known.toxic == 1)).mean() > 0.99
    assert (scored[scored.doc_id >= 500].toxicity < 0.3).all()


def _plain_tree_score(training: list[bytes], text: bytes) -> float:
    """Context-tree weighting in plain Python, node by node; texts have single spaces and no end."""
    lead, end = b"\xff" * DEPTH, b"\xff"
    seen: dict[tuple[bytes, str], list[int]] = {}

    def bits(t):
        data = lead + t + end
        for at in range(DEPTH, len(data)):
            byte = f"{data[at]:08b}"
            yield from ((data[at - DEPTH:at], byte[:k], int(byte[k])) for k in range(8))

    for context, part, bit in (x for t in training for x in bits(t)):
        for size in range(DEPTH + 1):
            seen.setdefault((context[DEPTH - size:], part), [0, 0])[bit] += 1

    def code(zeros, ones):
        return lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)

    @cache
    def weighted(context, part):
        """A node's log probability and the weight of its own estimate."""
        own = code(*seen[context, part])
        if len(context) == DEPTH:
            return own, 1.0
        below = sum(weighted(c, part)[0] for c in (bytes([b]) + context for b in range(256)) if (c, part) in seen)
        both = np.logaddexp(own, below)
        return both - log(2), exp(own - both)

    score = 0.0
    for context, part, bit in bits(text):
        chance, left = 0.0, 1.0
        for size in range(DEPTH + 1):
            node = context[DEPTH - size:], part
            counts = seen.get(node, [0, 0])
            last = size == DEPTH or (context[DEPTH - size - 1:], part) not in seen
            weight = 1.0 if last else weighted(*node)[1]
            chance += left * weight * (counts[bit] + 0.5) / (sum(counts) + 1)
            left *= 1 - weight
            if last:
                break
        score += log10(chance)
    return score


@pytest.mark.parametrize("common", [0, 20, 10_000])
def test_context_tree_scores(spark, common):
    assert kt_code(np.array([2.0]), np.array([1.0]))[0] == pytest.approx(np.log(0.5 * 0.75 * (0.5 / 3)))
    texts = {1: "the cat  the dog\n", 2: "\tThe cat", 3: "zebra the", 4: None, 5: "dog the cat the", 6: " \n", 7: "thé ÿ"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 3, common).collect()}
    words = {i: (t or "").lower().encode().split() for i, t in texts.items()}
    counts = Counter(w for i in (1, 2) for w in [*words[i], None])
    assert set(got) == set(texts)
    for i, found in words.items():
        tokens = [*found, None]
        want = sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), 8)
        assert got[i].base_score == pytest.approx(want)
        assert got[i].score == pytest.approx(_plain_tree_score([b" ".join(words[k]) for k in (1, 2)], b" ".join(found)))
    assert got[1].score > got[5].score  # the same words in another order


def test_chances_of_short_texts_sum_to_less_than_one(spark):
    letters = [chr(b) for b in range(33, 127) if not 65 <= b <= 90]
    docs = spark.createDataFrame([(k, w) for k, w in enumerate(["", *letters])] + [(999, "a"), (998, "b")], "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") >= 998).toPandas().set_index("doc_id").score
    assert 0.05 < (10 ** scores.drop([998, 999])).sum() < 1


def test_permutation_is_a_bijection():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 3)) == list(range(size))
    assert (permuted(np.arange(1000), 1000, 3) != permuted(np.arange(1000), 1000, 4)).any()


def test_training_order_round_trip(spark, docs, texts, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    from docloom.llm.training_order import PATTERN, _ranks

    ranks = _ranks(None)
    coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    index = write_training_order(docs, str(tmp_path / "order"), length=64, per_shard=16).toPandas().sort_values("slot")
    assert index.slot.tolist() == list(range(len(index)))
    stored = read_slots(str(tmp_path / "order"), 0, len(index), 64, 16)
    assert (read_slots(str(tmp_path / "order"), 17, 3, 64, 16) == stored[17:20]).all()
    got = Counter(np.concatenate([row[:n] for row, n in zip(stored, index.n_tokens, strict=True)]).tolist())
    want = Counter(t for x in texts.values() for t in [*coder.encode_ordinary(x or ""), len(ranks)])
    assert got - want == Counter({len(ranks): got[len(ranks)] - want[len(ranks)]}) - Counter() and not want - got
    assert {i for ids in index.doc_ids for i in ids} == set(texts)
    assert re.fullmatch(r"shard-\d{8}\.bin", sorted(p.name for p in (tmp_path / "order").glob("shard*.bin"))[0])


def test_training_order_drops_its_shuffled_copies(spark, docs, tmp_path):
    pytest.importorskip("tiktoken")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizer files")
    disks = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffled() -> dict[str, int]:
        sizes = {}
        for path in (p for d in disks for p in Path(d).glob("*/shuffle_*.data")):
            with suppress(FileNotFoundError):  # Spark deletes files in the background
                sizes[str(path)] = path.stat().st_size
        return sizes

    written, found = [], []
    for passes in (1, 3):
        before, folder = shuffled(), str(tmp_path / f"order{passes}")
        index = write_training_order(docs, folder, length=64, per_shard=16, passes=passes).toPandas().sort_values("slot")
        found.append(index.astype({"doc_ids": str}).to_dict("records"))
        written.append(read_slots(folder, 0, len(index), 64, 16))
        left = lambda old=before: sum(n for p, n in shuffled().items() if p not in old)
        for _ in range(50):
            if left() < written[-1].nbytes / 20:
                break
            time.sleep(0.2)
        assert left() < written[-1].nbytes / 20
    assert found[0] == found[1] and (written[0] == written[1]).all()


def test_repeated_ids_lose_no_unique_text(spark):
    shared, own = "\n".join(f"shared line {k}" for k in range(4)), "\n".join(f"own line {k}" for k in range(4))
    docs = spark.createDataFrame([(1, shared), (5, shared), (5, own), (None, shared)], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_repeated_lines(docs).collect()) == sorted(["", own, shared, shared])


def test_texts_with_little_left_go(spark):
    lines = [f"line {k} of the first text" for k in range(20)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines, "one more"])), (3, "\n".join([*lines[:5], *"abcdefgh"]))],
                                 "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, least_left=0.01).collect()}
    assert kept == {1: "\n".join(lines), 2: "one more", 3: "\n".join("abcdefgh")}
    assert {r["doc_id"] for r in drop_repeated_lines(docs, least_left=0.05).collect()} == {1, 3}


def test_mix_takes_rows_without_id_by_their_own_share(spark):
    rows = [(None, f"{k} " * 10, "a") for k in range(40)] + [(None, "same words here", "b")] * 30 + [(k, "x " * 10, "c") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame([("a", 400), ("b", 90), ("c", 600)], "source string, source_size long")).collect()}
    words = {r["source"]: r["n"] for r in take_mix(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert all(abs(words[s] - targets[s]) <= 12 for s in targets)
