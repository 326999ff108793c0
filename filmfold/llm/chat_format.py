r"""Conversations as training texts, with the places that the loss covers.

Each turn is written as ``### role: text</turn>`` and a line break.  Inside roles and texts a backslash splits every string that marks a
turn, and is doubled itself, so that what people write can't pass for markup and comes back exactly.

A partition's rows arrive in order of conversation and turn.  For some whole conversations at a time, the lengths of all segments give
their offsets in the output, and headers and contents are copied there, into one Arrow buffer, by index.

Null roles and texts count as empty.  A null turn comes first, rows with equal turns follow by role and text, and repeated rows are all
kept.  Rows without a conversation id form one conversation.  Texts of any length are written whole, but a conversation must fit in one
value of a column (2 GB).  Columns that are not named are dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, NAMED, CLOSE = "### ", ": ", "</turn>\n"
IN_TEXTS = ("###", "</turn>")  # what a backslash splits in texts
IN_ROLES = (*IN_TEXTS, NAMED)
LEARNED = "assistant"
TOGETHER = 8 << 20  # bytes of text that are put together at a time, or one longer conversation
STEP = 1 << 20  # bytes that one index array covers


class Cells:
    """The bytes of a string column and where each value begins and ends in them."""

    def __init__(self, column: pa.Array) -> None:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, where, data = column.buffers()
        offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        self.data, self.offsets = whole[offsets[0] : offsets[-1]], offsets - offsets[0]

    def places(self, word: bytes) -> np.ndarray:
        """Where ``word`` begins inside a value."""
        at = np.flatnonzero(self.data[: max(0, len(self.data) - len(word) + 1)] == word[0])
        for k, byte in enumerate(word[1:], 1):
            at = at[self.data[at + k] == byte]
        row = lambda x: np.searchsorted(self.offsets, x, "right")
        return at[row(at) == row(at + len(word) - 1)]

    def escape(self, words: tuple[str, ...]) -> Cells:
        """Put a backslash before every backslash and before the second byte of every one of ``words``."""
        marks = [np.flatnonzero(self.data == ord("\\")), *[self.places(w.encode()) + 1 for w in words]]
        before = np.unique(np.concatenate(marks))
        if len(before):
            self.data = np.insert(self.data, before, ord("\\"))
            self.offsets = self.offsets + np.searchsorted(before, self.offsets)
        return self

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def code_points(self) -> np.ndarray:
        filled = np.flatnonzero(self.lengths())
        out = np.zeros(len(self.offsets) - 1, np.int64)
        if len(filled):
            out[filled] = np.add.reduceat((self.data & 0xC0) != 0x80, self.offsets[filled], dtype=np.int64)
        return out

    def copy_to(self, out: np.ndarray, starts: np.ndarray) -> None:
        """Write every value at its start in ``out``."""
        shift = starts - self.offsets[:-1]
        for low in range(0, len(self.data), STEP):
            high = min(low + STEP, len(self.data))
            a, b = np.searchsorted(self.offsets, low, "right") - 1, np.searchsorted(self.offsets, high)
            inside = np.minimum(self.offsets[a + 1 : b + 1], high) - np.maximum(self.offsets[a:b], low)
            out[np.arange(low, high) + np.repeat(shift[a:b], inside)] = self.data[low:high]


def assemble(roles: pa.Array, texts: pa.Array, firsts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The formatted conversations and their loss spans; ``firsts`` are each one's first row, and the number of rows at the end."""
    learned = np.flatnonzero(pc.fill_null(pc.equal(roles, LEARNED), False).to_numpy(zero_copy_only=False))
    role, text = Cells(roles).escape(IN_ROLES), Cells(texts).escape(IN_TEXTS)

    def ends(role_sizes: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
        """Where each of a turn's five segments ends, counted over all turns."""
        sizes = np.empty((len(roles), 5), np.int64)
        sizes[:, 0], sizes[:, 2], sizes[:, 4] = len(OPEN), len(NAMED), len(CLOSE)
        sizes[:, 1], sizes[:, 3] = role_sizes, text_sizes
        return np.cumsum(sizes).reshape(sizes.shape)

    at = ends(role.lengths(), text.lengths())
    buffer = pa.allocate_buffer(int(at[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for k, mark in ((0, OPEN), (2, NAMED), (4, CLOSE)):
        out[(at[:, k] - len(mark))[:, None] + np.arange(len(mark))] = np.frombuffer(mark.encode(), np.uint8)
    role.copy_to(out, at[:, 0])
    text.copy_to(out, at[:, 2])
    bounds = np.concatenate(([0], at[:, -1]))[firsts].astype(np.int32)
    chats = pa.Array.from_buffers(pa.string(), len(firsts) - 1, [None, pa.py_buffer(bounds), buffer])

    points = ends(role.code_points(), text.code_points())
    before = np.concatenate(([0], points[:, -1]))[firsts]
    base = before[np.searchsorted(firsts, learned, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(points[learned, k] - base) for k in (2, 3)], ["start", "end"])
    return chats, pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, firsts).astype(np.int32)), spans)


def _formatted(pieces: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole conversations, put together in batches of bounded size."""
    wide = lambda k: pa.chunked_array([p.column(k).cast(pa.large_string()) for p in pieces]).combine_chunks()
    ids = pa.chunked_array([p.column(0) for p in pieces]).combine_chunks()
    if not len(ids):
        return
    roles, texts = wide(1), wide(2)
    runs = pc.run_end_encode(ids, run_end_type=pa.int64())
    firsts = np.concatenate(([0], runs.run_ends.to_numpy()))
    size = np.concatenate(([0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())))[firsts]
    a = 0
    while a < len(firsts) - 1:
        b = max(a + 1, int(np.searchsorted(size, size[a] + TOGETHER, "right")) - 1)
        rows = slice(firsts[a], firsts[b])
        chats, loss = assemble(roles[rows], texts[rows], firsts[a : b + 1] - firsts[a])
        yield pa.RecordBatch.from_arrays([runs.values[a:b], chats, loss], names=["id", "chat", "loss"])
        a = b


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted rows; a conversation that may go on in the next batch is held back."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column(0), run_end_type=pa.int64())
        goes_on = not held or runs.values[0].as_py() == last
        last = runs.values[-1].as_py()
        if len(runs.values) == 1 and goes_on:
            held.append(batch)
            continue
        cut = runs.run_ends[-2].as_py() if len(runs.values) > 1 else 0
        yield from _formatted([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield from _formatted(held)


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation ``key``, its ``chat``, and ``loss``: spans of the assistant's texts in it, in code points, end exclusive."""
    rows = turns.select(
        F.col(key).alias("id"), F.col(role).alias("role"), F.col(text).alias("text"), F.col(turn).alias("turn")
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    span = T.StructType().add("start", "long").add("end", "long")
    out = T.StructType([T.StructField("id", rows.schema["id"].dataType)]).add("chat", "string").add("loss", T.ArrayType(span))
    return ordered.mapInArrow(_stream, out).withColumnRenamed("id", key)


def unescaped(text: Column) -> Column:
    """What was written, from its form in a chat."""
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"\\([\s\S])", "$1")).otherwise(text)


def turns_of(chat: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, NAMED, 1)
        text = F.substring(turn, F.length(role) + len(NAMED) + 1, F.length(turn))
        return F.struct(unescaped(F.substring(role, len(OPEN) + 1, F.length(role))).alias("role"), unescaped(text).alias("text"))

    parts = F.split(chat, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def learned_texts(chat: Column, loss: Column) -> Column:
    """The texts under the loss, as they were written."""
    return F.transform(loss, lambda s: unescaped(F.substring(chat, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
