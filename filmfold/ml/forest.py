"""A random forest on sparse rows, whose work grows with the values that rows hold and not with all features.

Trees grow level by level, all at once.  In each pass the tasks that hold rows lead them down the trees so far and count labels by node,
feature and value; rows without a value of a feature count as zero and are found by subtraction.  The counts of a tree then meet, and
each of its nodes takes the split that lowers the Gini impurity most.  The driver learns only the chosen splits.

All counts are whole numbers, and what is random depends on ids, trees and nodes alone: rows give the same forest however they are spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CODES = 1 << 16  # values are compared by their sign, their exponent and seven more bits
ZERO = CODES // 2
STRIDE = 1 << 32  # between rows, above any feature
BLOCK_ROWS = 1024  # rows handled at once: their values fit a core's cache
POISSON = np.cumsum([np.exp(-1) / d for d in (1, 1, 2, 6, 24, 120, 720, 5040)])  # how often a tree draws a row
TALLIES = "tree int, cells array<bigint>, counts array<bigint>"
SPLITS = "tree int, node int, feature int, code int, total array<bigint>, low array<bigint>"


def _codes(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the values."""
    bits = (values.astype(np.float32).view(np.uint32) >> 16).astype(np.int64)
    return np.where(bits < ZERO, ZERO + bits, CODES - bits)


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (the finisher of SplitMix64)."""
    x = numbers.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _entries(features: str) -> list[Column]:
    """The places and values of a vector column, dense or sparse."""
    vector = F.unwrap_udt(F.col(features))
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    return [places.alias("places"), vector["values"].alias("values")]


class _Block:
    """The non-zero values of some rows, by row and feature."""

    def __init__(self, places: pa.Array, values: pa.Array) -> None:
        self.n = len(places)
        sizes = np.diff(places.offsets.to_numpy())
        row, feature = np.repeat(np.arange(self.n), sizes), places.flatten().to_numpy().astype(np.int64)
        code = _codes(values.flatten().to_numpy())
        held = code != ZERO
        self.row, self.feature, self.code = row[held], feature[held], code[held]
        self.keys = np.append(self.row * STRIDE + self.feature, np.iinfo(np.int64).max)
        self.codes = np.append(self.code, ZERO)

    def nodes(self, rows: np.ndarray, feature: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Where these rows end in a tree; the children of node i are 2i + 1 and 2i + 2."""
        node, first = np.zeros(len(rows), np.int64), rows * STRIDE
        moving = np.arange(len(rows)) if feature[0] >= 0 else np.arange(0)
        while len(moving):
            at = node[moving]
            key = first[moving] + feature[at]
            place = np.searchsorted(self.keys, key)
            value = np.where(self.keys[place] == key, self.codes[place], ZERO)
            node[moving] = after = 2 * at + 1 + (value > code[at])
            moving = moving[feature[after] >= 0]
        return node


@dataclass
class Forest:
    """Settings of a forest: each node looks at about as many features, drawn at random, as the root of their number."""

    trees: int
    depth: int
    seed: int

    def fit(self, train: DataFrame) -> ForestModel:
        """Learn ``label``, a class from 0, by the vector ``features``; ``id`` decides how often each tree draws a row."""
        label = F.col("label").cast("int").alias("label")
        rows = train.select(F.xxhash64("id").alias("draw"), label, *_entries("features")).persist(StorageLevel.MEMORY_AND_DISK)
        n_features = len(train.select("features").first()[0])
        classes = max(2, rows.agg(F.max("label")).first()[0] + 1)
        nodes = 2 ** (self.depth + 1) - 1
        feature, code = np.full((self.trees, nodes), -1, np.int32), np.zeros((self.trees, nodes), np.int32)
        counts = np.zeros((self.trees, nodes, classes), np.int64)
        grows = np.zeros((self.trees, nodes), bool)
        grows[:, 0] = True
        for level in range(self.depth):
            until = 2 ** (level + 1) - 1
            tally = _tallies(feature[:, :until], code[:, :until], grows[:, :until], n_features, classes, self.seed + level)
            found = rows.mapInArrow(tally, TALLIES).groupBy("tree").applyInArrow(_splits(n_features, classes), SPLITS).toArrow()
            tree, node, chosen, at = (found[c].to_numpy() for c in ("tree", "node", "feature", "code"))
            total, low = (_flat(found[c]).reshape(-1, classes) for c in ("total", "low"))
            counts[tree, node], feature[tree, node], code[tree, node] = total, chosen, at
            grows[:] = False
            split = chosen >= 0
            for side, part in ((1, low), (2, total - low)):
                child = tree[split], 2 * node[split] + side
                counts[child] = part[split]
                grows[child] = part[split].max(axis=1) < part[split].sum(axis=1)
            if not grows.any():
                break
        rows.unpersist()
        return ForestModel(feature, code, counts)


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks)])


def _tallies(feature: np.ndarray, code: np.ndarray, grows: np.ndarray, n_features: int, classes: int, seed: int):
    """Counts of labels in the nodes that grow: by node, feature, code and label, and by node and label alone."""
    share = min(int(np.ceil(np.sqrt(n_features)) / n_features * 2**32), 2**32 - 1)

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for b in (b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, b.num_rows, BLOCK_ROWS)):
            block = _Block(b["places"], b["values"])
            spread = (_scrambled(block.feature + 1) >> np.uint64(32)).astype(np.uint32)
            blocks.append((block, b["draw"].to_numpy().view(np.uint64), b["label"].to_numpy().astype(np.int64), spread))
        for tree in np.flatnonzero(grows.any(axis=1)).tolist():
            random = np.random.default_rng([seed, tree])
            factor = np.uint32(random.integers(2**31) * 2 + 1)
            turns = random.integers(0, 2**32, grows.shape[1], np.uint32)
            cells, counts = [], []
            for block, draw, label, spread in blocks:
                chance = _scrambled(draw + _scrambled(np.array([tree + 1]))) / 2.0**64
                drawn = np.searchsorted(POISSON, chance, side="right")
                rows = np.flatnonzero(drawn)
                node = block.nodes(rows, feature[tree], code[tree])
                live = grows[tree][node]
                rows, node = rows[live], node[live]
                cells.append(((node * (n_features + 1) + n_features) * CODES) * classes + label[rows])
                counts.append(drawn[rows])
                turn, place = np.zeros(block.n, np.uint32), np.full(block.n, -1)
                turn[rows], place[rows] = turns[node], node
                seen = np.flatnonzero(spread * factor + turn[block.row] < share)
                seen = seen[place[block.row[seen]] >= 0]
                row = block.row[seen]
                spot = (place[row] * (n_features + 1) + block.feature[seen]) * CODES + block.code[seen]
                cells.append(spot * classes + label[row])
                counts.append(drawn[row])
            if sum(map(len, cells)):
                cell, same = np.unique(np.concatenate(cells), return_inverse=True)
                count = np.bincount(same, np.concatenate(counts)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "cells": _listed(cell), "counts": _listed(count)})

    return tally


def _listed(numbers: np.ndarray, size: int | None = None) -> pa.Array:
    """Lists of ``size`` numbers each, or one list of all."""
    ends = np.arange(0, len(numbers) + 1, size) if size else [0, len(numbers)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int64()))


def _splits(n_features: int, classes: int):
    """The best split of each node of a tree (feature -1: none), with the labels of all its rows and of those that go low."""

    def split(told: pa.Table) -> pa.Table:
        cell, same = np.unique(_flat(told["cells"]), return_inverse=True)
        spot, label = np.divmod(cell, classes)
        spot, at = np.unique(spot, return_inverse=True)
        counts = np.zeros((len(spot), classes), np.int64)
        counts[at, label] = np.bincount(same, _flat(told["counts"]))
        # A group is what a node knows of one feature; the feature after the last stands for all of the node's rows.
        groups, begins = np.unique(spot // CODES, return_index=True)
        sums = np.add.reduceat(counts, begins)
        whole = groups % (n_features + 1) == n_features
        nodes, totals = groups[whole] // (n_features + 1), sums[whole]
        zeros = totals[np.searchsorted(nodes, groups // (n_features + 1))] - sums
        spot, counts = np.append(spot, groups * CODES + ZERO), np.concatenate([counts, zeros])
        held = (counts.sum(axis=1) > 0) & (spot // CODES % (n_features + 1) != n_features)
        order = np.flatnonzero(held)[np.argsort(spot[held], kind="stable")]
        spot, counts = spot[order], counts[order]

        feature, code, low = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), totals.copy()
        # Between neighbours of one group lies a place to split.
        group = spot // CODES
        cut = np.flatnonzero(group[1:] == group[:-1])
        if len(cut):
            before = np.cumsum(counts, axis=0) - counts
            below = before[cut + 1] - before[np.searchsorted(group, group[cut])]
            node = np.searchsorted(nodes, group[cut] // (n_features + 1))
            purity = lambda n: (n.astype(float) ** 2).sum(axis=1) / n.sum(axis=1)
            gain = purity(below) + purity(totals[node] - below) - purity(totals)[node]
            best = np.lexsort((cut, -gain, node))
            best = best[np.unique(node[best], return_index=True)[1]]
            best = best[gain[best] > 1e-9 * totals[node[best]].sum(axis=1)]
            to, at = node[best], cut[best]
            feature[to], code[to], low[to] = group[at] % (n_features + 1), (spot[at] % CODES + spot[at + 1] % CODES) // 2, below[best]
        as_int = lambda numbers: pa.array(numbers, pa.int32())
        return pa.table({
            "tree": as_int(np.full(len(nodes), told["tree"][0].as_py())), "node": as_int(nodes), "feature": as_int(feature),
            "code": as_int(code), "total": _listed(totals.ravel(), classes), "low": _listed(low.ravel(), classes),
        })

    return split


class ForestModel:
    """Per tree and node the feature that splits it (-1: a leaf), the highest code that goes low, and how often each class was there."""

    def __init__(self, feature: np.ndarray, code: np.ndarray, counts: np.ndarray) -> None:
        self.feature, self.code, self.counts = feature, code, counts

    def transform(self, rows: DataFrame, probability: str = "probability", prediction: str = "prediction") -> DataFrame:
        """``rows`` with the mean share of each class in the leaves that a row falls into, and the likeliest class."""
        feature, code = self.feature, self.code
        shares = self.counts / np.maximum(self.counts.sum(axis=2, keepdims=True), 1)

        @F.arrow_udf("array<double>")
        def mean_shares(places: pa.Array, values: pa.Array) -> pa.Array:
            total = np.zeros((len(places), shares.shape[2]))
            for i in range(0, len(places), BLOCK_ROWS):
                block = _Block(places.slice(i, BLOCK_ROWS), values.slice(i, BLOCK_ROWS))
                for f, c, s in zip(feature, code, shares, strict=True):
                    total[i : i + block.n] += s[block.nodes(np.arange(block.n), f, c)]
            ends = pa.array(np.arange(0, total.size + 1, total.shape[1]), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(total.ravel() / len(feature)))

        told = rows.withColumn(probability, mean_shares(*_entries("features")))
        likeliest = F.array_position(probability, F.array_max(probability)) - 1
        return told.withColumn(prediction, likeliest.cast("double")).withColumn(probability, array_to_vector(probability))

    def save(self, folder: str) -> None:
        tree, node = np.nonzero(self.counts.sum(axis=2))
        columns = {"tree": tree, "node": node, "feature": self.feature[tree, node], "code": self.code[tree, node]}
        counts = _listed(self.counts[tree, node].ravel(), self.counts.shape[2])
        table = pa.table({**{name: pa.array(c, pa.int32()) for name, c in columns.items()}, "counts": counts})
        SparkSession.active().createDataFrame(table).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, folder: str) -> ForestModel:
        table = SparkSession.active().read.parquet(folder).toArrow()
        tree, node = table["tree"].to_numpy(), table["node"].to_numpy()
        shape = tree.max() + 1, node.max() + 1
        feature, code = np.full(shape, -1, np.int32), np.zeros(shape, np.int32)
        feature[tree, node], code[tree, node] = table["feature"].to_numpy(), table["code"].to_numpy()
        told = _flat(table["counts"]).reshape(len(tree), -1)
        counts = np.zeros((*shape, told.shape[1]), np.int64)
        counts[tree, node] = told
        return cls(feature, code, counts)
