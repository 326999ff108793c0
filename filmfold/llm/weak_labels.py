"""A quality classifier learned without labels.

Simple heuristics vote on every text: good, bad, or no vote.  Expectation-maximisation over the counts of vote patterns
estimates how each heuristic votes on good and on bad texts, and with that how likely a text with given votes is good.  These
likelihoods are the labels for a linear scorer on hashed byte trigrams and on how much a text repeats itself, which then
scores every text.

A null text counts as empty.  Texts of any length are read whole.  Repeated rows are all kept.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.batches import sample_of, with_text_columns
from filmfold.llm.quality_rules import counts
from filmfold.llm.wordhash import TextChunk, chunks

NO_VOTE, BAD, GOOD = 0, 1, 2
LABELLERS = ("symbols", "marks", "capitals", "exclamations", "stutter", "repeated_windows", "same_lines", "word_length")
REPEATS = 3
BUCKETS = 1 << 14
SCALE = 100.0
SAMPLE = 2500


@dataclass(frozen=True)
class Traits:
    """What is known of each text of a chunk: every labeller's vote, and the shares of words and lines that repeat."""

    votes: np.ndarray
    repeats: np.ndarray


def traits(chunk: TextChunk) -> Traits:
    of = counts(chunk)
    n, data = np.maximum(of["n_words"], 1), chunk.data
    capitals = chunk.count((data >= 65) & (data < 91))
    small = chunk.count((data >= 97) & (data < 123))
    marks = chunk.count(_MARK[data])
    words = chunk.words(fold_case=False)
    again = np.flatnonzero((words[1:] == words[:-1]) & (chunk.text_of[1:] == chunk.text_of[:-1]))
    stutter = np.bincount(chunk.text_of[again], minlength=chunk.n_texts) / n
    lines = np.maximum(np.bincount(chunk.lines()[2], minlength=chunk.n_texts), 1)
    windows, same_lines = of["n_repeat_words"] / n, of["n_dup_lines"] / lines
    length = of["word_chars"] / n

    def vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
        return np.where(bad, BAD, np.where(good, GOOD, NO_VOTE))

    cast = [
        vote(of["n_symbols"] > 0.1 * n),
        vote(marks > 0.4 * n, marks < 0.3 * n),
        vote((capitals > small) & (capitals >= 20)),
        vote(chunk.count(data == 33) > 0.2 * n),
        vote(stutter > 0.3),
        vote(windows > 0.2),
        vote(same_lines > 0.5),
        vote((length < 2) | (length > 20), (length > 3) & (length < 12)),
    ]
    votes = np.where(of["n_words"][:, None] > 0, np.stack(cast, axis=1), NO_VOTE)
    return Traits(votes, np.stack([stutter, windows, same_lines], axis=1))


_MARK = np.zeros(256, bool)  # ASCII that is no letter, digit, space or control character
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True
_PLACES = 3 ** np.arange(len(LABELLERS))


@dataclass(frozen=True)
class LabelModel:
    """How likely texts are good by pattern of votes, and each labeller's share of right votes among its votes."""

    good: np.ndarray
    accuracy: np.ndarray


def fit_labels(patterns: np.ndarray, n: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns seen ``n`` times each.

    It starts from the majority of votes, and counts a tie with two votes or more for bad as bad: most labellers look for one
    fault, and only a few can vote good.
    """
    every = np.arange(3 ** len(LABELLERS))[:, None] // _PLACES % 3
    weight = np.bincount(patterns, weights=n, minlength=len(every)).astype(float)
    for_good, for_bad = (every == GOOD).sum(axis=1), (every == BAD).sum(axis=1)
    good = np.where((for_bad >= 2) & (for_bad >= for_good), 0.1, 0.9)
    cast = (every[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        part = np.stack((weight * (1 - good), weight * good))
        votes = np.einsum("cp,plv->clv", part, cast)
        share = (votes + 0.1) / (part.sum(axis=1) + 0.3)[:, None, None]
        prior = (part.sum(axis=1) + 1) / (part.sum() + 2)
        log = np.log(prior)[:, None] + np.einsum("plv,clv->cp", cast, np.log(share))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    right, voted = votes[0, :, BAD] + votes[1, :, GOOD], votes[:, :, [BAD, GOOD]].sum(axis=(0, 2))
    return LabelModel(good, (right + 1) / (voted + 2))


def _buckets(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that begins at each byte but the last two."""
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(18)


def vote_patterns(docs: DataFrame, text: str, features: bool = False) -> DataFrame:
    """``pattern`` of every text, with ``bucket`` and ``share`` arrays of its features if ``features`` are wanted."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        patterns, bucket, share = [np.empty(0, np.int64)], [], []
        for chunk in chunks(texts):
            known = traits(chunk)
            patterns.append(known.votes @ _PLACES)
            for i in range(chunk.n_texts if features else 0):
                own, n = np.unique(_buckets(chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]]), return_counts=True)
                bucket.append(np.append(own.astype(np.int32), np.arange(BUCKETS, BUCKETS + REPEATS, dtype=np.int32)))
                share.append(np.append(n / max(1, n.sum()), known.repeats[i] / 10).astype(np.float32))
        out = {"pattern": pa.array(np.concatenate(patterns), pa.int64())}
        if features:
            out |= {"bucket": pa.array(bucket, pa.list_(pa.int32())), "share": pa.array(share, pa.list_(pa.float32()))}
        return out

    more = ", bucket array<int>, share array<float>" if features else ""
    return with_text_columns(docs.select(text), text, compute, "pattern bigint" + more)


def fit_scorer(bucket: list[np.ndarray], share: list[np.ndarray], good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a logistic model of the labels ``good``, its constant last."""
    sizes = np.array([len(b) for b in bucket], np.int64)
    at = np.concatenate([*bucket, np.empty(0, np.int32)]).astype(np.int64)
    x = SCALE * np.concatenate([*share, np.empty(0, np.float32)]).astype(float)
    row = np.repeat(np.arange(len(sizes)), sizes)
    weights, mean, square = np.zeros((3, BUCKETS + REPEATS + 1))
    for step in range(1, steps + 1 if len(sizes) else 0):
        score = np.bincount(row, x * weights[at], minlength=len(sizes)) + weights[-1]
        off = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slope = np.append(np.bincount(at, x * off[row], minlength=BUCKETS + REPEATS), off.sum()) / len(sizes) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def classify(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` without its text, with ``label`` (how likely its votes make it good), ``score`` and ``kept``.

    The votes of all texts fit the label model.  The scorer is fitted on about ``sample`` texts and scores all.  A text that is null
    or has no word gets the score 0 and is not kept.
    """
    seen = vote_patterns(docs, text).groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()  # 3**8 at most
    labels = fit_labels(np.array([r[0] for r in seen], np.int64), np.array([r[1] for r in seen], np.int64))
    rows = vote_patterns(sample_of(docs, key, sample), text, features=True).toArrow()
    rows = rows.sort_by("pattern")
    weights = fit_scorer(
        [np.asarray(b) for b in rows["bucket"].to_numpy()],
        [np.asarray(s) for s in rows["share"].to_numpy()],
        labels.good[rows["pattern"].to_numpy()],
    )

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        label, score = [np.empty(0)], [np.empty(0)]
        for chunk in chunks(texts):
            known = traits(chunk)
            label.append(np.where(chunk.n_words > 0, labels.good[known.votes @ _PLACES], 0.0))
            total = np.concatenate(([0.0], np.cumsum(weights[_buckets(chunk.data)]))) if len(chunk.data) > 2 else np.zeros(1)
            begin = np.minimum(chunk.offsets[:-1], len(total) - 1)
            end = np.clip(chunk.offsets[1:] - 2, begin, len(total) - 1)
            raw = weights[-1] + SCALE * (total[end] - total[begin]) / np.maximum(end - begin, 1)
            raw += SCALE / 10 * known.repeats @ weights[BUCKETS:-1]
            score.append(np.where(chunk.n_words > 0, 1 / (1 + np.exp(-np.clip(raw, -30, 30))), 0.0))
        label, score = np.concatenate(label), np.concatenate(score)
        return {"label": pa.array(label), "score": pa.array(score), "kept": pa.array(score >= 0.5)}

    return with_text_columns(docs, text, compute, "label double, score double, kept boolean")


def votes_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The votes on each text, in the order of ``LABELLERS``."""
    for chunk in chunks(texts):
        yield from traits(chunk).votes
