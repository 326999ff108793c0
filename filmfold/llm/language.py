"""Language identification by rank-order profiles.

A profile is a list of the most frequent n-grams of a language, most frequent first; n-grams are runs of one to
three UTF-8 bytes of the lower-cased letters, with one gap between words.  A text gets the language whose profile
ranks the text's own most frequent n-grams most alike: the sum over these n-grams of how far they are out of
place, where one that the profile lacks counts as far as the profile is long.

Texts of any length are read whole.  Rows with a null text or language teach nothing.  Repeated rows are told each on their own.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmfold.llm.batches import with_text_columns
from filmfold.llm.wordhash import TextChunk, chunks

PROFILE = 400
UNDETERMINED = "und"
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def _grams(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a chunk's texts as numbers, and where each text's begin; three for each byte that is kept."""
    letter = _LETTER[chunk.data]
    first = np.zeros(len(letter), bool)
    first[chunk.offsets[:-1][chunk.n_words > 0]] = True
    follows = np.concatenate(([False], letter[:-1])) if len(letter) else letter
    kept = letter | follows | first  # of a run of other bytes, one stays as the gap
    where = np.concatenate(([0], np.cumsum(kept)))[chunk.offsets]
    code = np.where(letter, chunk.data, 32)[kept].astype(np.int32)
    after = np.concatenate((code[1:], [32, 32])).astype(np.int32)
    out = np.empty((len(code), 3), np.int32)
    out[:, 0] = code
    out[:, 1] = code | after[: len(code)] << 8
    out[:, 2] = out[:, 1] | after[1:][: len(code)] << 16
    return out.ravel(), 3 * where


def _top(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    grams, counts = np.unique(codes, return_counts=True)
    order = np.sort((-counts.astype(np.int64) << 24) + grams)[:size]
    return (order & 0xFFFFFF).astype(np.int32)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def gram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang, gram, n`` over all whole texts with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for chunk in chunks(_lower(batch.column(1)), 1 << 21):
                codes, where = _grams(chunk)
                own = langs[chunk.first : chunk.first + chunk.n_texts]
                for name in sorted(set(own)):
                    parts = [codes[where[i] : where[i + 1]] for i in np.flatnonzero(own == name)]
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n.astype(np.int64))],
                        names=["lang", "gram", "n"],
                    )

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), text)
    counted = known.mapInArrow(run, "lang string, gram int, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Profiles:
    """Languages, the n-grams of any profile in ascending order, and each one's rank in each profile."""

    langs: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> Profiles:
    """Profiles of every language in ``docs``: ``size`` n-grams for each, which is all that the driver gets."""
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        gram_counts(docs, text, lang)
        .filter(F.col("gram") != 32)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= size)
        .collect()
    )
    langs = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int32)
    ranks = np.full((len(grams), len(langs)), -1, np.int32)
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), langs.index(r["lang"])] = r["rank"] - 1
    return Profiles(langs, grams, ranks, size)


def _nearest(codes: np.ndarray, p: Profiles) -> tuple[int, float]:
    own = _top(codes[codes != 32], p.size)
    at = np.minimum(np.searchsorted(p.grams, own), len(p.grams) - 1)
    ranks = np.where((p.grams[at] == own)[:, None], p.ranks[at], -1)
    out_of_place = np.where(ranks < 0, p.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
    best = int(np.argmin(out_of_place))
    return best, 1.0 - float(out_of_place[best]) / (p.size * len(own))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``: 1 for a text ranked just like its profile, 0 for none alike.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no language was learned.
    Between languages equally near, the first by name is taken.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        langs, scores = [], []
        lower = _lower(texts)
        for chunk in chunks(lower):
            codes, where = _grams(chunk)
            plain = chunk.count((chunk.data >= 97) & (chunk.data < 123))
            for i in range(chunk.n_texts):
                letters = plain[i] or any(c.isalpha() for c in lower[chunk.first + i].as_py() or "")
                best, score = _nearest(codes[where[i] : where[i + 1]], profiles) if letters and profiles.langs else (-1, 0.0)
                langs.append(profiles.langs[best] if best >= 0 else UNDETERMINED)
                scores.append(score)
        return {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}

    return with_text_columns(docs, text, compute, "lang_pred string, score double")
