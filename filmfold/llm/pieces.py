"""Encode texts with a merge-type SentencePiece vocabulary, and decode the ids again.

A text's symbols start as its characters.  An agenda holds every pair of neighbours that forms a piece of the
vocabulary, best score first and then leftmost; the first is merged, its new neighbours join the agenda, and so on until
no pair is left.  Where the vocabulary has no piece with a space inside, spaces bound what can merge, so each distinct
stretch between them is encoded once and kept.  In every Arrow batch, the stretches that are new are compared with the
sentencepiece library, whose ids count where the two differ.

A null text counts as empty.  Texts of any length are encoded whole.  Repeated rows are all kept.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmfold.llm.batches import with_text_columns

SPACE = "▁"  # stands for a space in pieces
MOST_KEPT = 250_000


class PieceEncoder:
    """The pieces and scores of a model, with the encoded stretches seen so far."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        plain = [
            i
            for i in range(n)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        pieces = {i: self.library.id_to_piece(i) for i in plain}
        self.ids = {p: i for i, p in pieces.items()}
        self.scores = {p: self.library.get_score(i) for i, p in pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        inner = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in self.ids)
        self.stretch = re.compile("(?s).+" if inner else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a stretch, by merging neighbours in order of score."""
        symbols: list[str] = list(text)
        size, scores, push = len(symbols), self.scores, heapq.heappush
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        agenda = [(-scores[both], i, i + 1, both) for i, both in enumerate(pairs) if both in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, both = heapq.heappop(agenda)
            if not symbols[i] or not symbols[j] or symbols[i] + symbols[j] != both:
                continue  # one of the two was merged with another meanwhile
            symbols[i], symbols[j] = both, ""
            after, before = right[j], left[i]
            right[i] = after
            if after < size:
                left[after] = i
                if (more := both + symbols[after]) in scores:
                    push(agenda, (-scores[more], i, after, more))
            if before >= 0 and (more := symbols[before] + both) in scores:
                push(agenda, (-scores[more], before, i, more))
        out: list[int] = []
        for s in symbols:
            if s:
                known = self.ids.get(s)
                out += [known] if known is not None else [self.bytes[b] for b in s.encode()]
        return out

    def by_library(self, stretches: list[str]) -> list[list[int]]:
        """The library's ids of stretches.  It puts a space before a text, which a line break keeps apart from the rest."""
        spaced = [s[0] == SPACE for s in stretches]
        texts = [s[1:] if own else "\n" + s for s, own in zip(stretches, spaced, strict=True)]
        lead = self.library.encode("\n")
        ids = self.library.encode(texts, num_threads=1)
        return [
            x if own and t else [self.ids[SPACE]] if own else x[len(lead) :]
            for x, own, t in zip(ids, spaced, texts, strict=True)
        ]

    def encode(self, texts: list[str]) -> tuple[list[bytes], int]:
        """Ids of each text with begin and end, as little-endian 32-bit numbers, and how many new stretches the library had otherwise."""
        if len(self.kept) > MOST_KEPT:
            self.kept, self.older = {}, self.kept  # what is still in use comes back from there
        found = [self.stretch.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        absent = {s for parts in found for s in parts}.difference(self.kept)
        self.kept.update((s, self.older[s]) for s in absent if s in self.older)
        new = sorted(absent.difference(self.older))
        own = [self.merge(s) for s in new]
        checked = self.by_library(new) if new else []
        wrong = [i for i, ids in enumerate(own) if ids != checked[i]]
        for i in wrong:
            own[i] = checked[i]
        self.kept.update((s, np.array(ids, "<u4").tobytes()) for s, ids in zip(new, own, strict=True))
        return [self.begin + b"".join(map(self.kept.__getitem__, parts)) + self.end for parts in found], len(wrong)

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


_encoders: dict[str, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model in a process."""
    name = hashlib.sha256(model).hexdigest()
    if name not in _encoders:
        _encoders[name] = PieceEncoder(model)
    return _encoders[name]


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_decode(docs: DataFrame, model: bytes, text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` without its text, with ``ids`` (begin and end ids included), ``decoded``, ``n_tokens`` and ``n_differ``.

    With ``digests``, ``ids_sha256`` and ``decoded_sha256`` stand for the two long columns: SHA-256 of the ids as
    little-endian 32-bit numbers and of the decoded text.  ``n_differ`` is the number of distinct stretches in the row's
    Arrow batch for which the library had other ids.  A null text counts as empty.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        e = encoder(model)
        ids, decoded, differ, n = [], [], [], []
        for first in range(0, len(texts), 256):
            some, other = e.encode([t or "" for t in texts[first : first + 256].to_pylist()])
            back = [e.decode(x) for x in some]
            n += [len(x) // 4 for x in some]
            ids += [hashlib.sha256(x).hexdigest() if digests else np.frombuffer(x, "<u4").astype(np.int32) for x in some]
            decoded += [hashlib.sha256(x.encode()).hexdigest() for x in back] if digests else back
            differ += [other] * len(some)
        values = [pa.array(ids, pa.string() if digests else pa.list_(pa.int32())), pa.array(decoded, pa.string())]
        names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
        counted = {"n_tokens": pa.array(n, pa.int64()), "n_differ": pa.array(differ, pa.int64())}
        return counted | dict(zip(names, values, strict=True))

    long = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return with_text_columns(docs, text, compute, f"n_tokens bigint, {long}, n_differ bigint")
