"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs,
URL schemes and words that announce an identifier.  From each anchor a small
parser expands to the span's borders and validates it, so the rest of the text
is never matched against any pattern.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Words that announce an identifier right after them.
CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api key", "access key", "iban", "account",
        "acct", "ssn", "passport", "username", "user id", "customer id", "licence no", "license no")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9]+")
_URL = re.compile(r"://[^\s<>\"'`|\\^{}]+")
_VALUE = re.compile(r"(?:\s?(?:no|nr|number|id)\b\.?)?\s{0,3}[:=#]?\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_/+.-]{3,}[A-Za-z0-9])")
_SPAN = "array<struct<kind:string,start:int,end:int>>"


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "digit") for d in "0123456789"),
                       *((c, "account") for c in CUES)]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, position in ``KINDS``, end), in order; a kind's own spans don't overlap."""
    spans, ends, seen = [], [0] * len(KINDS), 0
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # only A-Z change
    for last, (kind, size) in _anchors().iter(lower):
        at = last - size + 1
        if kind == "digit":
            if at < seen:
                continue
            seen = _RUN.match(text, at).end()
            if at >= ends[1] and (m := _IP.match(text, at)):
                ends[1] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
                    spans.append((at, 1, m.end()))
            if at >= ends[2] and (m := _CARD.match(text, at)):
                ends[2] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((at, 2, m.end()))
        elif kind == "email":
            start = at
            while start > ends[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                ends[0] = m.end()
                spans.append((start, 0, m.end()))
        elif kind == "phone":
            if m := _PHONE.match(text, at):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((at, 3, m.end()))
        elif kind == "url":
            start = at
            while start > ends[4] and at - start < 12 and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _URL.match(text, at)):
                ends[4] = at + len(m[0].rstrip(".,;:!?)]"))
                if ends[4] > at + 3:
                    spans.append((start, 4, ends[4]))
        elif at >= ends[5] and (at == 0 or not text[at - 1].isalnum()):
            m = _VALUE.match(text, last + 1)
            if m and m.start(1) > last + 1 and any(c.isdigit() for c in m[1]):
                ends[5] = m.end(1)
                spans.append((m.start(1), 5, m.end(1)))
    return sorted(spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    doc_id and spans, ordered by start and then by ``KINDS``; positions count
    code points, the end is exclusive.  Null and empty texts have no spans.
    """

    def run(batches):
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t or "")]
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {_SPAN}")
