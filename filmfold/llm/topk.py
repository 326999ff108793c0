"""Exact top-k search by inner product, pruned block by block.

Each component x of a vector becomes the integer floor(64 x), and a vector's components are its terms.  Rows are
packed into shards, and a shard's rows into blocks of rows alike, with the least and greatest value of every term.
These bound the score that a query can have in a block.  Each query meets the blocks of a shard in order of their
bounds and stops at the first whose bound is below its k-th score so far.  The k best of all shards are the result.

Every group of queries meets every shard once, so the work is that of comparing a fixed set of queries with all rows,
spread over as many tasks as there are such meetings.  Vectors that are null, or hold null or non-finite components, take
no part, and a query only meets vectors of its own length.  Scores are exact while their sums stay below 2^53.

An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.llm.tables import saved

SCALE = 64.0
SHARD = 4096
BLOCK = 256
PACK = "dim int, ids binary, terms binary"


def _whole(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _pack(vectors: DataFrame, rows: int, schema: str = PACK) -> DataFrame:
    """Rows of up to ``rows`` vectors of one length, as (length, ids, terms)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(dim: int) -> pa.RecordBatch:
            parts = waiting.pop(dim)
            ids, terms = (np.concatenate(x) for x in zip(*parts, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([terms.tobytes()], pa.binary())],
                names=["dim", "ids", "terms"],
            )

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
            starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
            for dim in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dim)
                for k in range(0, len(own), rows):
                    some = own[k : k + rows]
                    terms = values[(starts[some][:, None] + np.arange(dim)).ravel()].reshape(len(some), dim)
                    if sum(len(p[0]) for p in waiting.get(dim, [])) + len(some) > rows:
                        yield packed(dim)
                    waiting.setdefault(dim, []).append((ids[some].astype(np.int64), terms))
        for dim in list(waiting):
            yield packed(dim)

    return vectors.mapInArrow(run, schema)


def _blocks(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts rows alike together, and where each block of it begins.

    Rows are halved at the median of the term that varies most, again and again, until a part fits into a block.
    """
    parts, done = [np.arange(len(terms))], []
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK or not terms.shape[1]:
            done.append(part)
            continue
        widest = int(np.argmax(terms[part].var(axis=0)))
        order = part[np.argsort(terms[part, widest], kind="stable")]
        parts += [order[len(order) // 2 :], order[: len(order) // 2]]
    return np.concatenate(done), np.cumsum([0, *map(len, done)])


def best_in_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of each query's ``k`` best rows in a shard, ties to the smaller id; its own row is left out."""
    order, starts = _blocks(terms)
    ids, terms = ids[order], terms[order]
    most = np.maximum.reduceat(terms, starts[:-1])
    least = np.minimum.reduceat(terms, starts[:-1])
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    turn = np.argsort(-bounds, axis=1, kind="stable")
    n = len(queries)
    scores = np.full((n, k), -np.inf)
    found = np.full((n, k), np.iinfo(np.int64).max)
    open_ = np.arange(n)
    for step in range(bounds.shape[1]):
        block = turn[open_, step]
        # A bound equal to the k-th score may still hold a smaller id.
        going = bounds[open_, block] >= scores[open_, -1]
        open_, block = open_[going], block[going]
        if not len(open_):
            break
        for b in np.unique(block):
            mine = open_[block == b]
            rows = slice(starts[b], starts[b + 1])
            new = queries[mine] @ terms[rows].T
            new[query_ids[mine][:, None] == ids[rows][None, :]] = -np.inf
            both = np.concatenate((scores[mine], new), axis=1)
            names = np.concatenate((found[mine], np.broadcast_to(ids[rows], new.shape)), axis=1)
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[mine], found[mine] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    of, at = np.nonzero(scores > -np.inf)
    return query_ids[of], found[of, at], scores[of, at].astype(np.int64)


def search(
    vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", shard: int = SHARD
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each row that ``is_query`` picks.

    Rows that share an id count as one row's copies: none is found for that id as a query, and each keeps its place in
    others' results.
    """
    whole = vectors.filter(_whole(F.col(vector)) & F.col(key).isNotNull())
    pick = [F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")]
    shards = saved(_pack(whole.select(*pick), shard), "vector-shards")
    groups = saved(
        _pack(whole.filter(is_query).select(*pick).distinct(), shard).toDF("q_dim", "q_ids", "q_terms"), "query-groups"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                if batch["dim"][r].as_py() != (dim := batch["q_dim"][r].as_py()):
                    continue
                ids, terms, q_ids, q_terms = (batch[c][r].as_py() for c in ("ids", "terms", "q_ids", "q_terms"))
                ids, q_ids = np.frombuffer(ids, np.int64), np.frombuffer(q_ids, np.int64)
                terms = np.frombuffer(terms, float).reshape(len(ids), dim)
                q_terms = np.frombuffer(q_terms, float).reshape(len(q_ids), dim)
                out = best_in_shard(q_ids, q_terms, ids, terms, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=["query_id", "vec_id", "score"])

    # A row here is a whole shard or a whole group of queries, so this is every query against every row, in blocks.
    meetings = shards.repartition(max(1, shards.count())).crossJoin(groups)
    near = meetings.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
