"""The most similar movies by text: an exact top-k join of sparse vectors, block by block.

Movies are packed into blocks.  Each block meets every block, and a movie's similarities to all movies of the other block are summed in one
array, through the lists of movies that share its terms.  Only its ``k`` best of that block leave the task, so no pair is ever stored or
shuffled for a shared term, however common the term.  The best of all blocks are the result.

Every movie is compared with the whole catalogue: time grows with the square of the number of movies, memory with the size of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmfold.session import materialize

BLOCK = 16384  # movies in a block, about
DIGITS = 9  # of a similarity; movies equal in these are ranked by id
PACK = "ids binary, starts binary, terms array<string>, places binary, weights binary"


class Block(NamedTuple):
    """Movies by id; from ``starts`` on, each has its terms, as places in ``terms``, and their weights."""

    ids: np.ndarray
    starts: np.ndarray
    terms: pa.Array
    places: np.ndarray
    weights: np.ndarray


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of a partition as one block."""
    some = [b for b in batches if b.num_rows]
    if not some:
        return
    rows = pa.Table.from_batches(some).combine_chunks()
    ids = rows["id"].to_numpy()
    terms = rows["term"].chunk(0).dictionary_encode()
    order = np.argsort(ids, kind="stable")
    ids, starts = np.unique(ids[order], return_index=True)
    places, weights = terms.indices.to_numpy()[order].astype(np.int32), rows["weight"].to_numpy()[order]
    starts = np.append(starts, len(order)).astype(np.int64)
    packed = [ids.tobytes(), starts.tobytes(), terms.dictionary.to_pylist(), places.tobytes(), weights.tobytes()]
    types = [pa.binary(), pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(packed, types, strict=True)], names=Block._fields)


def _unpack(batch: pa.RecordBatch, row: int, prefix: str = "") -> Block:
    read = lambda name, kind: np.frombuffer(batch[prefix + name][row].as_buffer(), kind)
    return Block(read("ids", np.int64), read("starts", np.int64), batch[prefix + "terms"][row].values, read("places", np.int32), read("weights", float))


def best_in_block(movies: Block, others: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, similar_id, similarity): the ``k`` of ``others`` most like each of ``movies``, ties to the smaller id; fewer if they share no term."""
    by_term = np.argsort(others.places, kind="stable")
    listed = np.repeat(np.arange(len(others.ids)), np.diff(others.starts))[by_term]
    weights = others.weights[by_term]
    ends = np.cumsum(np.bincount(others.places, minlength=len(others.terms))).tolist()
    begins = [0, *ends[:-1]]
    known = pc.fill_null(pc.index_in(movies.terms, value_set=others.terms), -1).to_numpy(zero_copy_only=False)[movies.places]

    scores = np.zeros(len(others.ids))
    own = np.searchsorted(others.ids, movies.ids)
    found = []
    for m, movie in enumerate(movies.ids):
        scores.fill(0.0)
        mine = slice(movies.starts[m], movies.starts[m + 1])
        for term, weight in zip(known[mine].tolist(), movies.weights[mine].tolist(), strict=True):
            if term >= 0:
                at = slice(begins[term], ends[term])
                scores[listed[at]] += weight * weights[at]
        if own[m] < len(scores) and others.ids[own[m]] == movie:
            scores[own[m]] = 0.0
        least = np.partition(scores, -k)[-k] if k < len(scores) else 0.0
        near = np.flatnonzero(scores >= max(least - 10.0**-DIGITS, 10.0**-DIGITS / 2))
        score = np.round(scores[near], DIGITS)
        best = np.lexsort((near, -score))[:k]  # movies stand by id
        found.append((np.full(len(best), movie), others.ids[near[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def similar(vectors: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``id, similar_id, rank, similarity`` of each movie's ``k`` nearest others, from ``id, term, weight`` with weights above 0.

    Only similarities above 0 count, so a movie may have fewer rows.  Any term may belong to any share of the movies.
    """
    index = materialize(vectors.filter("id is not null").select(F.col("id").cast("bigint"), "term", F.col("weight").cast("double")))
    n_blocks = max(1, -(-index.select("id").distinct().count() // block))
    blocks = materialize(index.repartition(n_blocks, "id").mapInArrow(_pack, PACK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                out = best_in_block(_unpack(batch, row), _unpack(batch, row, "other_"), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=["id", "similar_id", "similarity"])

    # A row here is a whole block, so this is every movie against every movie.
    meetings = blocks.crossJoin(blocks.toDF(*[f"other_{c}" for c in blocks.columns]))
    near = meetings.mapInArrow(run, "id bigint, similar_id bigint, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("id", "similar_id", "rank", "similarity")
