"""SentencePiece encoding and decoding as shortest paths of a weighted transducer.

The transducer maps text to pieces in three composed parts: the normaliser
(a leading space, every space as U+2581), an arc for each piece, and an arc
to byte pieces for each character that no piece has.  Every arc has a weight,
and a text's encoding is the path of least total weight.

Merge-trained (BPE) models don't choose pieces by weight but by merging
neighbours in order of score.  Their result is the only path on which every
two neighbouring pieces, taken alone, merge back into just these two; arcs
that break this have infinite weight.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
_CHUNK = re.compile(" +[^ ]*|[^ ]+")
MODEL = "piece_bpe_32k.model"


def _last_merge(piece: str, pieces: dict[str, tuple[int, float]]) -> tuple[str, str] | None:
    """The two parts that merging neighbours, best score first, joins last; None if it never forms ``piece``."""
    parts, halves = list(piece), None
    while len(parts) > 1:
        best = max(((pieces[a + b][1], -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                    if a + b in pieces), default=None)
        if best is None:
            return None
        k = -best[1]
        halves = parts[k], parts[k + 1]
        parts[k:k + 2] = ["".join(halves)]
    return halves


class Transducer:
    """A compiled piece vocabulary; ``merges`` tells merge-trained from weighted pieces."""

    KEPT = 500_000

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool):
        self.byte_ids, self.merges = byte_ids, merges
        self.split = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.bytes_of = {i: p.encode() for p, (i, _) in pieces.items()} | {b: bytes([k]) for k, b in enumerate(byte_ids)}
        self.unknown = 10 + max((-w for _, w in pieces.values()), default=0)
        self.pieces = pieces
        if merges:  # when each piece forms (never undone: -1), and the two parts that form it
            self.halves = {p: _last_merge(p, pieces) for p in pieces if len(p) > 1}
            self.formed = {p: -pieces[p][1] if len(p) > 1 else -1.0 for p in pieces}
            self.pieces = {p: v for p, v in pieces.items() if len(p) == 1 or self.halves[p]}
        self.prefixes = {p[:k] for p in self.pieces for k in range(1, len(p) + 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def may_follow(self, a: str, b: str) -> bool:
        """Whether merging keeps the border between ``a`` and ``b``.

        Going back in time from the two finished pieces, the parts that touch
        the border must never have been able to merge before the next merge
        that did happen; of equal merges the left one comes first.
        """
        x, y, limit, formed = a, b, (float("inf"), 0), self.formed
        known = True
        while True:
            across = formed.get(x + y)
            if across is not None and (across, 1) < limit:
                known = False
                break
            if len(x) == 1 == len(y):
                break
            if formed[x] > formed[y]:
                limit, x = (formed[x], 0), self.halves[x][1]
            else:
                limit, y = (formed[y], 2), self.halves[y][0]
        if len(self.pairs) > self.KEPT:
            self.pairs.clear()
        self.pairs[a, b] = known
        return known

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the path of least weight through ``text`` (already normalised)."""
        pieces, prefixes, merges, pairs = self.pieces, self.prefixes, self.merges, self.pairs
        size = len(text)
        cost: list[float | None] = [0.0] + [None] * size
        last: list[str] = [""] * (size + 1)
        for start in range(size):
            here, left = cost[start], last[start]
            if here is None:
                continue
            free = not merges or left not in pieces
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                if piece not in pieces:
                    if piece not in prefixes:
                        break
                    continue
                best = cost[end]
                if merges:  # no two finite paths end at one place
                    if best is not None:
                        continue
                    if not free:
                        known = pairs.get((left, piece))
                        if not (self.may_follow(left, piece) if known is None else known):
                            continue
                    cost[end], last[end] = here + 1, piece
                elif best is None or here - pieces[piece][1] < best:
                    cost[end], last[end] = here - pieces[piece][1], piece
            if text[start] not in pieces and (cost[start + 1] is None or here + self.unknown < cost[start + 1]):
                cost[start + 1], last[start + 1] = here + self.unknown, text[start]
        ids: list[int] = []
        while size:
            piece = last[size]
            ids += [pieces[piece][0]] if piece in pieces else [self.byte_ids[b] for b in reversed(piece.encode())]
            size -= len(piece)
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a stretch that no piece crosses; frequent short ones stay at hand."""
        found = self.older.get(chunk) or array("i", self.shortest_path(chunk.replace(" ", SPACE))).tobytes()
        if len(chunk) <= 40:
            if len(self.chunks) > self.KEPT:
                self.older, self.chunks = self.chunks, {}
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        text = " " + text.replace(SPACE, " ")
        parts = _CHUNK.findall(text) if self.split else [text]
        return np.frombuffer(b"".join([self.chunks.get(p) or self._chunk(p) for p in parts]), np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


def load_transducer(path: str | None = None) -> Transducer:
    """Compile a SentencePiece model file; by default the one in ``TOKENIZER_DIR``."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
        raise ValueError("only models with the identity normaliser and a leading space are supported")
    table = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(len(table))
    pieces = {table.id_to_piece(i): (i, table.get_score(i)) for i in ids
              if not (table.is_control(i) or table.is_unknown(i) or table.is_byte(i) or table.is_unused(i))}
    return Transducer(pieces, [table.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                      model.trainer_spec.model_type == model.trainer_spec.BPE)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    doc_id, piece_ids and round_trip (whether decoding gives the text back;
    only a text that itself has U+2581 fails).  Null and empty texts have no
    pieces.  The vocabulary, which no input enlarges, is broadcast.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(load_transducer(model_path))

    def run(batches):
        model = compiled.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found, good = [], []
                for text in part.column("text").to_pylist():
                    ids = model.encode(text or "")
                    found.append(ids)
                    good.append(model.decode(ids.tolist()) == (text or ""))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                     pa.array(good)], ["doc_id", "piece_ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, round_trip boolean")
