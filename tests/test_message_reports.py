"""Reports on the order and timing of messages, against plain Python loops."""

from __future__ import annotations

import re

import pytest

from docloom.jobs import documents as jobs
from tests.compare import duck, normalise
from tests.replay import latest_docs

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _pairs(doc):
    messages = doc["messages"] or []
    return list(zip(range(2, len(messages) + 1), messages, messages[1:]))


def _role(message):
    return (message["role"] or "").strip().lower()


@SCALES
def test_turn_order_violations(spark, data_root, scale):
    want = []
    for doc in latest_docs(f"{data_root}/{scale}"):
        for position, a, b in _pairs(doc):
            for kind, back in (("turn", lambda x, y: y <= x), ("ts", lambda x, y: y < x)):
                if a[kind] is not None and b[kind] is not None and back(a[kind], b[kind]):
                    want.append((doc["_id"], position, kind))
    assert normalise(jobs.turn_order_violations(spark, f"{data_root}/{scale}").collect()) == normalise(want)


@SCALES
def test_response_latency(spark, data_root, scale):
    found = {}
    for doc in latest_docs(f"{data_root}/{scale}"):
        for _, a, b in _pairs(doc):
            if _role(a) == "user" and _role(b) == "assistant" and a["ts"] and b["ts"] and b["ts"] >= a["ts"]:
                found.setdefault(doc["tenant_id"], []).append((b["ts"] - a["ts"]).total_seconds())
    want = [(tenant, len(s), sum(s) / len(s), max(s)) for tenant, s in found.items()]
    got = sorted(map(tuple, jobs.response_latency(spark, f"{data_root}/{scale}").collect()))
    assert len(got) == len(want)
    for row, expected in zip(got, sorted(want)):
        assert row == pytest.approx(expected)


@SCALES
def test_segments_split_at_pauses_over_half_an_hour(spark, data_root, scale):
    want = []
    for doc in latest_docs(f"{data_root}/{scale}"):
        segments = []
        for m in sorted((m for m in doc["messages"] or [] if m["ts"]), key=lambda m: m["ts"]):
            if not segments or (m["ts"] - segments[-1][-1]["ts"]).total_seconds() > 1800:
                segments.append([])
            segments[-1].append(m)
        for number, s in enumerate(segments, 1):
            want.append((doc["_id"], number, s[0]["ts"], s[-1]["ts"], len(s), sum(_role(m) == "user" for m in s)))
    assert normalise(jobs.segment_turns_by_gap(spark, f"{data_root}/{scale}").collect()) == normalise(want)


@SCALES
def test_field_null_profile(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    profile = jobs.field_null_profile(spark, data_dir).collect()
    for name, *got in profile:
        counts = f'SELECT count("{name}"), count(*) - count("{name}"), count(DISTINCT "{name}") FROM convo_docs'
        assert [tuple(got)] == duck(data_dir, counts)[1], name


@pytest.mark.parametrize("job", [jobs.conversation_stats, jobs.tenant_daily_activity, jobs.top_users_by_messages,
                                 jobs.response_latency, jobs.dedupe_latest_version])
def test_message_texts_are_not_shuffled(spark, sf0001, capsys, job):
    job(spark, sf0001).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    shuffled = [step for step in steps if re.match(r"\s*\(\d+\) Exchange", step)]
    assert shuffled and not any(re.search(r"\bmessages#\d+\b(?!L)", step) for step in shuffled)
