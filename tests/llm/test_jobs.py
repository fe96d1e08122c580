"""Outputs of the registered corpus jobs against plain Python on the given documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from math import log10

import pytest

from docloom.llm import jobs
from docloom.llm.toxicity import AS_OTHER, LOOKALIKES, SKIP_DIGIT, SKIP_DOUBLE, SKIP_RUN, SKIP_SIGN, CharacterModel, restore
from docloom.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\v\f\r"
WORD = re.compile(f"[^{SPACE}]+")


@pytest.fixture(scope="module")
def documents(spark, sf0001) -> dict[int, dict]:
    return {r["doc_id"]: r.asDict() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def _remainder(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def _luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _base_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and _luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, good) in enumerate(plain) for m in re.finditer(pattern, text) if good(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data_equals_the_plain_patterns(spark, sf0001, documents):
    rows = jobs.find_personal_data(spark, sf0001).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    for r in rows:
        spans = _base_spans(documents[r["doc_id"]]["text"] or "")
        counts = Counter(s.split(":")[0] for s in spans)
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(r["spans"].split(","))


def test_likelihood_counts_and_base(spark, sf0001, documents):
    lower = {i: d["text"].translate({c: c + 32 for c in range(65, 91)}) if d["text"] else "" for i, d in documents.items()}
    tokens = {i: [*WORD.findall(t), None] for i, t in lower.items()}
    counts = Counter(w for i, ws in tokens.items() if _remainder(i, 7) != 2 for w in ws)
    for r in jobs.score_document_likelihood(spark, sf0001).collect():
        ws = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            _remainder(r["doc_id"], 7) == 2, len(ws), sum(w in counts for w in ws), counts.total())
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in ws))
        assert r["score"] < 0


def test_toxicity_finds_held_out_documents(spark, sf0001, documents):
    rows = jobs.score_document_toxicity(spark, sf0001).collect()
    assert len(rows) == len(documents) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (_remainder(r["doc_id"], 4) == 2) for r in rows)


def test_mix_of_all_documents(spark, sf0001, documents):
    rows = jobs.mix_document_sources(spark, sf0001).collect()
    sizes = {i: len(WORD.findall(d["text"] or "")) for i, d in documents.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    of_source = Counter()
    for i, d in documents.items():
        of_source[d["source"]] += sizes[i]
    assert all(r["source_size"] == of_source[documents[r["doc_id"]]["source"]] for r in rows)


def test_exact_copies_of_all_documents(spark, sf0001, documents):
    bodies = {i: (d["text"] or "").translate({ord(c): None for c in SPACE}) for i, d in documents.items()}
    groups = {}
    for i, body in bodies.items():
        groups.setdefault(body, []).append((-len(documents[i]["text"] or ""), i))
    for r in jobs.exact_copy_groups(spark, sf0001).collect():
        members = groups[bodies[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"]) == (min(members)[1], len(members)) and r["kept"] == (r["doc_id"] == r["keep_id"])


def _readings(word, model):
    """Every way to read a word through the channel, with its cost."""
    runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", word)]
    ways = [("^^", 0.0)]
    for char, length in runs:
        for k in range(length):
            if char.isalpha():
                options = [(char, 0.0)] + ([("", SKIP_DOUBLE if length == 2 else SKIP_RUN)] if k else [])
            else:
                options = [(x, AS_OTHER) for x in LOOKALIKES.get(char, "")] + [("", SKIP_RUN if k else SKIP_DIGIT if char.isdigit() else SKIP_SIGN)]
            ways = [(text + x, cost + extra + (model.cost(text[-2:], x) if x else 0)) for text, cost in ways for x, extra in options]
    return min((cost + model.cost(text[-2:], "$"), text[2:]) for text, cost in ways)


def test_decoding_finds_the_cheapest_reading():
    counts = Counter()
    for word in ["idiot", "stupid", "clown", "tall", "line"] * 20:
        for k in range(len(word) + 1):
            for n in (1, 2, 3):
                counts[f"^^{word}$"[k + 3 - n:k + 3]] += 1
    model = CharacterModel(dict(counts))
    for word in ("1d10t", "ta11", "iidd!ot", "c|0wn", "s7.upp1d", "1!n3", "77aa"):
        assert restore(word, model) == _readings(word, model)[1], word


def _plain_removal(docs, width=3):
    """Lines that later occurrences of repeated windows cover go; the lines hold no sentence ends."""
    seen, gone = set(), {i: set() for i, _ in docs}
    for i, text in sorted(docs):
        lines = [k for k, x in enumerate(text.split("\n")) if x.strip()]
        for a in range(max(1, len(lines) - width + 1)):
            window = lines[a:a + width]
            key = tuple(text.split("\n")[k].strip() for k in window)
            if key in seen:
                gone[i].update(window)
            elif key:
                seen.add(key)
    return {i: "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i]) for i, text in docs}


def test_repeated_passages_equal_a_plain_search(spark):
    import random
    r = random.Random(4)
    docs = [(i, "\n".join(r.choice(["one", "two ", "three", "", "four", f"own {i}"]) for _ in range(r.randrange(0, 14)))) for i in range(120)]
    docs.append((500, "\n".join(f"line {k}" for k in range(20_000))))  # a very long text
    docs.append((501, "\n".join(["first", *(f"line {k}" for k in range(9_000, 20_000))])))
    got = {x["doc_id"]: x["text"] for x in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == _plain_removal(docs)


@pytest.mark.parametrize("job", [jobs.find_personal_data, jobs.mix_document_sources, jobs.drop_repeated_passages, jobs.score_document_likelihood,
                                 jobs.score_document_toxicity, jobs.exact_copy_groups, jobs.jaccard_document_groups])
def test_jobs_take_empty_tables(spark, sf0001, tmp_path, job):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
