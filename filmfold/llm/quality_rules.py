"""Quality rules as a cascade: a text meets rules one after another and leaves at the first that rejects it.

Counts of words, symbols, repeated lines and repeated word windows are made for every text, and two limits on them
come first.  What is left meets the rules of the cascade.  Their cost and how many texts each rejects are measured on
such texts of a sample, and the rule with the most rejections per second comes first.  The order saves time and never changes which
texts are kept.

A null text counts as empty.  Texts of any length are counted whole.  Repeated rows are all kept.  An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.batches import sample_of, with_text_columns
from filmfold.llm.wordhash import TextChunk, chunks, repeats, windows

SYMBOLS = b"#*$%&|<>"
LOWER = bytes(range(97, 123))
UPPER = bytes(range(65, 91))
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
SAMPLE = 400
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_SPACES = b" \t\n\x0b\x0c\r"


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def many_symbols(data: bytes) -> bool:
    """More than one symbol for each ten words."""
    return 10 * _count(data, SYMBOLS) > len(data.split())


def shouting(data: bytes) -> bool:
    """More capitals than small letters, in a text with at least 20 capitals."""
    capitals = _count(data, UPPER)
    return capitals >= 20 and capitals > _count(data, LOWER)


def stuttering(data: bytes) -> bool:
    """More than three words in ten repeat the word before."""
    words = data.split()
    return 10 * sum(map(eq, words, words[1:])) > 3 * len(words)


def same_lines(data: bytes) -> bool:
    """More than half of the lines with words repeat an earlier one."""
    lines = [x for x in data.split(b"\n") if x.strip(_SPACES)]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[bytes], bool]


RULES = tuple(Rule(f.__name__, f) for f in (many_symbols, shouting, stuttering, same_lines))


def counts(chunk: TextChunk) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated windows."""
    space = np.isin(chunk.data, np.frombuffer(_SPACES, np.uint8))
    _, _, line_of = lines = chunk.lines()
    _, later = repeats(chunk.hashes(lines[0], lines[1], fold_case=False), line_of)
    keys = windows(chunk.words(fold_case=False), WINDOW)
    inside = chunk.text_of[: len(keys)] == chunk.text_of[WINDOW - 1 :][: len(keys)]  # none runs on into the next text
    at = np.flatnonzero(inside)
    twice, _ = repeats(keys[at], chunk.text_of[at])
    covered = np.zeros(len(chunk.text_of) + 1, np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + WINDOW, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0
    per_text = lambda of: np.bincount(of, minlength=chunk.n_texts).astype(np.int64)
    return {
        "n_words": chunk.n_words.astype(np.int64),
        "word_chars": chunk.count(~space & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": chunk.count(_SYMBOL[chunk.data]),
        "n_dup_lines": per_text(line_of[later]),
        "n_repeat_words": per_text(chunk.text_of[in_repeat]),
    }


def base_failed(counted: dict[str, np.ndarray]) -> np.ndarray:
    """Which texts have too few words or too many in repeated windows."""
    n = counted["n_words"]
    return (n < FEWEST_WORDS) | (100 * counted["n_repeat_words"] > MOST_REPEATED_PERCENT * n)


def order_rules(docs: DataFrame, key: str, text: str, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """The rules in the order of the cascade, from what they take and reject on about ``sample`` texts.

    Texts that the base limits reject don't count, as no rule meets them.  The rule with the most rejections per second comes first,
    then the one with the most among the texts that this leaves, and so on; equal ones as given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seconds, rejected = [], []
            for chunk in chunks(batch.column(0)):
                for i in np.flatnonzero(~base_failed(counts(chunk))):
                    data = chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes()
                    times, told = [time.perf_counter()], []
                    for rule in rules:
                        told.append(bool(rule.rejects(data)))
                        times.append(time.perf_counter())
                    seconds.append(np.diff(times))
                    rejected.append(told)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seconds, pa.list_(pa.float64())), pa.array(rejected, pa.list_(pa.bool_()))], names=["seconds", "rejected"]
            )

    rows = sample_of(docs, key, sample).select(text).mapInArrow(run, "seconds array<double>, rejected array<boolean>").collect()
    return cascade(rules, np.array([r["seconds"] for r in rows]), np.array([r["rejected"] for r in rows]))


def cascade(rules: Sequence[Rule], seconds: np.ndarray, rejected: np.ndarray) -> list[Rule]:
    """Order rules by rejections per second among the texts that earlier ones leave; a row of each array is a text."""
    out, open_ = [], list(range(len(rules)))
    while open_:
        rate = [rejected[:, i].sum() / (seconds[:, i].sum() + 1e-9) if len(seconds) else 0 for i in open_]
        best = open_.pop(int(np.argmax(rate)))
        out.append(rules[best])
        if len(seconds):
            left = ~rejected[:, best]
            seconds, rejected = seconds[left], rejected[left]
    return out


def judge(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES, sample: int = SAMPLE
) -> DataFrame:
    """``docs`` without its text, with the counts, ``base_failed``, ``kept`` and ``rejected_by``.

    ``rejected_by`` names the rule at which a text left the cascade; with more than one to reject it, that is the one
    that came first in this run.  A null text counts as empty and fails for its few words.
    """
    ordered = order_rules(docs, key, text, rules, sample)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        parts, failed, by = [], [], []
        for chunk in chunks(texts):
            parts.append(counted := counts(chunk))
            bad = base_failed(counted)
            failed.append(bad)
            for i in range(chunk.n_texts):
                data = b"" if bad[i] else chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes()
                by.append("base" if bad[i] else next((r.name for r in ordered if r.rejects(data)), None))
        joined = {k: pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in names}
        return joined | {
            "base_failed": pa.array(np.concatenate(failed) if failed else [], pa.bool_()),
            "kept": pa.array([x is None for x in by], pa.bool_()),
            "rejected_by": pa.array(by, pa.string()),
        }

    schema = ", ".join(f"{n} bigint" for n in names) + ", base_failed boolean, kept boolean, rejected_by string"
    return with_text_columns(docs, text, compute, schema)
