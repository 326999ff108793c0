"""Exact n-gram Jaccard join of all texts, as the groups that its links form.

Two texts link if their sets of word n-grams have a Jaccard similarity of ``SIMILAR`` percent or more.

1. Every text is reduced to its set's size, a digest, a bitmap and tile keys; texts with equal sets become one node.
2. A tile holds the nodes that share a key.  In order of size, a node is compared with those in its size band, up to the
   size that can still link.  A bitmap has a bit for the parity of how many n-grams hash to it, so the bits in which two
   bitmaps differ are at most as many as the n-grams that only one set has, which bounds the overlap from above.
   What the bound lets through is kept as a spanning forest: enough to know which nodes may belong together.
3. The sets of these nodes are made once more from their texts, each for its one group, and compared exactly, as sorted
   arrays, wherever the bitmaps leave a link open.  The links found form the final groups.

A key joins the least n-grams under ``ROWS`` hash orders, and a node has ``BANDS`` keys.  A pair that links shares one with
probability 1 - (1 - 0.8**3)**40 or more, so it is missed once in 10**12: as rare as two n-grams with one hash.

Tiles and groups of any size are dealt in blocks of ``BLOCK`` nodes, each two blocks in a task of their own, and no list of
pairs is made.

A text without words links with none.  Texts of any length are compared whole.  Repeated rows are copies of each other.  An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.batches import with_text_columns
from filmfold.llm.components import components
from filmfold.llm.tables import saved
from filmfold.llm.wordhash import U64, chunks, mix, windows

WORDS = 5
SIMILAR = 80
ROWS, BANDS = 3, 40
BLOCK = 2048
LEAST_BITS, MOST_BITS = 64, 4096
_ORDERS = mix(np.arange(1, ROWS * BANDS + 1, dtype=U64)) | U64(1)


def shingle_sets(texts: pa.Array, width: int = WORDS) -> Iterator[list[np.ndarray]]:
    """The sorted set of hashed word n-grams of every text, by chunk; fewer words count as one n-gram, none as no n-gram."""
    for chunk in chunks(texts):
        words = chunk.words()
        ends = np.cumsum(chunk.n_words)
        yield [np.unique(windows(words[e - n : e], min(width, n))) if n else words[:0] for e, n in zip(ends, chunk.n_words, strict=True)]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parities of the n-grams by hash, with a bit for each n-gram or more, as 64-bit numbers."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(U64)


def _folded(maps: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps at a smaller width, which is what fewer hash bits would have given."""
    while maps.shape[1] > width:
        half = maps.shape[1] // 2
        maps = maps[:, :half] ^ maps[:, half:]
    return maps


def tile_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each of some sets that are not empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    keys = np.empty((len(sets), BANDS), U64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, U64)
        for order in _ORDERS[band * ROWS : (band + 1) * ROWS]:
            key = mix(key ^ np.minimum.reduceat((joined ^ (order >> U64(7))) * order, starts))
        keys[:, band] = key
    return keys.view(np.int64)


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n, node, bits, keys`` per row; ``node`` digests the set and is null without n-grams."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        n, nodes, bits, keys = [], [], [], []
        for sets in shingle_sets(texts):
            full = [s for s in sets if len(s)]
            own = iter(tile_keys(full) if full else ())
            for s in sets:
                n.append(len(s))
                nodes.append(hashlib.md5(s.tobytes()).digest() if len(s) else None)
                bits.append(bitmap(s).tobytes() if len(s) else None)
                keys.append(next(own) if len(s) else None)
        return {
            "n": pa.array(n, pa.int64()),
            "node": pa.array(nodes, pa.binary()),
            "bits": pa.array(bits, pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        }

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", compute, "n bigint, node binary, bits binary, keys array<bigint>")


def _forest(n: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray], similar: int) -> Iterator[tuple[int, int]]:
    """Links that join what is linked among nodes sorted by size; ``linked(i, others)`` flags the others that i links with.

    A node found through a link is not compared with what is already in its group.
    """
    left = np.ones(len(n), bool)
    for first in range(len(n)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            i = queue.pop()
            low = np.searchsorted(100 * n, similar * n[i], "left")
            high = np.searchsorted(similar * n, 100 * n[i], "right")
            others = low + np.flatnonzero(left[low:high])
            if len(others):
                for j in others[linked(i, others)].tolist():
                    left[j] = False
                    queue.append(j)
                    yield i, j


class _Bitmaps:
    """Bitmaps of nodes sorted by size, compared at the width of the smaller one."""

    def __init__(self, n: np.ndarray, bits: list[bytes], similar: int) -> None:
        self.n, self.similar = n, similar
        self.width = np.array([len(b) // 8 for b in bits])
        self.at = {}
        for w in np.unique(self.width).tolist():
            # From here on, nodes are as wide or wider.
            start = int(np.searchsorted(self.width, w))
            rows = [_folded(np.frombuffer(b, U64)[None, :], w)[0] for b in bits[start:]]
            self.at[w] = start, np.stack(rows)

    def may_link(self, i: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), bool)
        widths = np.minimum(self.width[i], self.width[others])
        for w in np.unique(widths).tolist():
            start, maps = self.at[w]
            some = widths == w
            apart = np.bitwise_count(maps[others[some] - start] ^ maps[i - start]).sum(axis=1, dtype=np.int64)
            both = self.n[others[some]] + self.n[i]
            # overlap <= (both - apart) / 2, and a link needs overlap * (100 + similar) >= similar * both
            out[some] = (both - apart) * (100 + self.similar) >= 2 * self.similar * both
        return out


def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """The rows of each run of equal values in the first ``width`` columns of a sorted partition."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in range(width)]
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        change[0] = last is not None and last != tuple(k[0] for k in keys)
        last = tuple(k[-1] for k in keys)
        start = 0
        for cut in np.flatnonzero(change).tolist():
            if cut > start:
                held.append(batch.slice(start, cut - start))
            yield pa.Table.from_batches(held)
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _dealt(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Rows of each group in blocks: every two blocks of a group meet under one ``group, left, right``."""
    parts = F.ceil(F.col(size) / BLOCK).cast("int")
    return (
        rows.withColumn("_own", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("left", F.least("_own", "_other"))
        .withColumn("right", F.greatest("_own", "_other"))
        .drop("_own", "_other")
        .repartition(group, "left", "right")
        .sortWithinPartitions(group, "left", "right", "n")
    )


def _links(pairs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])


def possible_links(nodes: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``a, b``: links that join all nodes which tiles and bitmaps leave possible."""
    keys = nodes.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    tiles = keys.join(shared, "key").join(nodes.select("node", "n", "bits"), "node").select("key", "node", "n", "bits", "size")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[bytes, bytes]] = set()
        for tile in _runs(batches, 3):
            if tile.num_rows > 1:
                names, n = tile["node"].to_pylist(), tile["n"].to_numpy()
                maps = _Bitmaps(n, tile["bits"].to_pylist(), similar)
                found.update((names[i], names[j]) for i, j in _forest(n, maps.may_link, similar))
            if len(found) > 50_000:
                yield _links(list(found))
                found = set()
        yield _links(list(found))

    dealt = _dealt(tiles, "key", "size").select("key", "left", "right", "node", "n", "bits")
    return dealt.mapInArrow(run, "a binary, b binary")


def exact_links(sets: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``a, b``: links that join all nodes of ``root, size, node, n, shingles`` which link within a root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, 3):
            names, n = group["node"].to_pylist(), group["n"].to_numpy()
            own = [np.frombuffer(x, U64) for x in group["shingles"].to_pylist()]
            maps = _Bitmaps(n, [bitmap(s).tobytes() for s in own], similar)

            def linked(i: int, others: np.ndarray, n=n, own=own, maps=maps) -> np.ndarray:
                out = maps.may_link(i, others)
                near = others[out]
                if len(near):
                    joined = np.concatenate([own[j] for j in near])
                    at = np.minimum(np.searchsorted(own[i], joined), len(own[i]) - 1)
                    starts = np.cumsum(n[near]) - n[near]
                    overlap = np.add.reduceat((own[i][at] == joined).astype(np.int64), starts)
                    out[out] = 100 * overlap >= similar * (n[near] + n[i] - overlap)
                return out

            yield _links([(names[i], names[j]) for i, j in _forest(n, linked, similar)])

    dealt = _dealt(sets, "root_key", "size").select("root_key", "left", "right", "node", "n", "shingles")
    return dealt.mapInArrow(run, "a binary, b binary")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: int = SIMILAR) -> DataFrame:
    """``key, n_shingles, component_id`` for every row: the least id that links lead to, its own included.

    A text that is null or has no word has no n-grams and links with nothing.  Rows that repeat an id each count with
    their own text.
    """
    sketches = saved(sketch(docs, key, text), "shingle-sketches")
    nodes = saved(
        sketches.filter("n > 0")
        .groupBy("node")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "bits", "keys")]),
        "shingle-nodes",
    )
    maybe = components(possible_links(nodes, similar))
    sizes = maybe.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    wanted = saved(
        maybe.join(sizes, "root")
        .join(nodes.select("node", "id"), "node")
        .select("id", F.col("node").alias("wanted"), F.xxhash64("root").alias("root_key"), "size"),
        "possible-groups",
    )

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        packed = [s.tobytes() for sets in shingle_sets(texts) for s in sets]
        return {
            "node": pa.array([hashlib.md5(x).digest() for x in packed], pa.binary()),
            "n": pa.array([len(x) // 8 for x in packed], pa.int64()),
            "shingles": pa.array(packed, pa.binary()),
        }

    again = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(wanted.hint("shuffle_hash"), "id")
    sets = with_text_columns(again, "text", compute, "node binary, n bigint, shingles binary").filter("node = wanted")
    groups = components(exact_links(sets, similar))
    named = groups.join(nodes.select("node", "id"), "node")
    least = named.groupBy("root").agg(F.min("id").alias("least"))
    known = saved(named.join(least, "root").select("node", "least"), "similar-groups")
    nodes_least = nodes.select("node", "id").join(known, "node", "left").select("node", F.coalesce("least", "id").alias("least"))
    return sketches.join(nodes_least, "node", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )
