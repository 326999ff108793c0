"""Logistic regressions of many classes on the same rows, fitted side by side.

Each round is one pass over the rows for all classes.  A class's coefficients, its gradient and the memory of its optimiser (L-BFGS with
a diagonal start) stay on the executors: tasks that hold rows get the coefficients and give partial gradients, and one task for each
class adds them up and takes the next step.  The driver learns only which classes have settled, and at the end the coefficients.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 2048  # rows that are multiplied at once
GROUP_ROWS = 4000  # fewer in a task aren't worth the coefficients that it gets
MEMORY = 6  # steps that the optimiser remembers
Block = tuple[np.ndarray, ...]


def _blocks(rows: Iterable) -> Iterator[Block]:
    """Sparse blocks of rows, each with a last feature that is always 1: by row, and by feature for the gradients."""
    held: list = []
    for row in rows:
        held.append(row)
        if len(held) == BLOCK_ROWS:
            yield _block(held)
            held = []
    if held:
        yield _block(held)


def _block(rows: list) -> Block:
    places, values = [], []
    for features, _ in rows:
        dense = not hasattr(features, "indices")
        places.append(np.append(np.arange(len(features)) if dense else features.indices, len(features)))
        values.append(np.append(features.values, 1.0))
    sizes = np.array([len(p) for p in places])
    column, value = np.concatenate(places), np.concatenate(values).astype(np.float32)
    order = np.argsort(column, kind="stable")
    columns, first = np.unique(column[order], return_index=True)
    row = np.repeat(np.arange(len(rows)), sizes)[order]
    labels = np.array([labels for _, labels in rows], dtype=np.int8)
    return np.cumsum(sizes) - sizes, column, value, columns, first, row, value[order], labels


def _gradients(blocks: list[Block], asked: list[tuple[int, np.ndarray]], weights: np.ndarray, first: bool) -> Iterator[tuple]:
    """For each class asked for: its loss over these rows, the gradient, and in the first round the curvature of each coefficient."""
    if not blocks or not asked:
        return
    classes = np.array([k for k, _ in asked])
    x = np.stack([w for _, w in asked], axis=1)
    loss, slope = np.zeros(len(classes)), np.zeros(x.shape)
    bend = np.zeros(x.shape) if first else None
    for starts, column, value, columns, begins, row, by_column, labels in blocks:
        margin = np.add.reduceat(x[column] * value[:, None], starts).astype(np.float64)
        y = labels[:, classes]
        weight = np.where(y == 1, weights[classes, 1], weights[classes, 0])
        loss += (weight * np.logaddexp(0, np.where(y == 1, -margin, margin))).sum(axis=0)
        off = (weight * (0.5 * (1 + np.tanh(margin / 2)) - y)).astype(np.float32)
        slope[columns] += np.add.reduceat(off[row] * by_column[:, None], begins)
        if first:
            bend[columns] += np.add.reduceat(weight[row] * (by_column**2)[:, None] / 4, begins)
    for i, k in enumerate(classes.tolist()):
        yield k, (loss[i], slope[:, i].astype(np.float32), bend[:, i] if first else None)


@dataclass
class _Fit:
    """How far the fit of one class is: ``trial`` is the point that the next round measures."""

    trial: np.ndarray
    point: np.ndarray | None = None
    loss: float = np.inf
    slope: np.ndarray | None = None
    start: np.ndarray | None = None
    direction: np.ndarray | None = None
    length: float = 1.0
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    settled: bool = False

    def measured(self, parts: list[tuple], penalty: float, tolerance: float) -> _Fit:
        """Take the trial point if it is good enough, and choose the next one."""
        held = np.append(self.trial[:-1], 0.0)  # the intercept bears no penalty
        loss = sum(p[0] for p in parts) + penalty / 2 * float(held @ held)
        slope = np.sum([p[1] for p in parts], axis=0, dtype=np.float64) + penalty * held
        if self.point is None:
            self.start = (1 / (np.sum([p[2] for p in parts], axis=0) + penalty)).astype(np.float32)
        elif not loss <= self.loss + 1e-4 * self.length * float(self.slope @ self.direction):
            self.length /= 4
            self.settled = self.length < 1e-6
            return self._aim()
        else:
            moved, turned = self.trial - self.point, slope - self.slope
            if moved @ turned > 0:
                self.steps = [*self.steps, (moved, turned.astype(np.float32))][-MEMORY:]
        self.point, self.loss, self.slope, self.length = self.trial, loss, slope, 1.0
        self.settled = float(slope @ (self.start * slope)) <= tolerance * loss
        self.direction = -self._scaled(slope)
        return self._aim()

    def _aim(self) -> _Fit:
        self.trial = (self.point + self.length * self.direction).astype(np.float32)
        return self

    def _scaled(self, slope: np.ndarray) -> np.ndarray:
        """The gradient times the inverse curvature that the remembered steps tell."""
        out, used = slope.copy(), []
        for moved, turned in reversed(self.steps):
            a = (moved @ out) / (moved @ turned)
            out -= a * turned
            used.append(a)
        out *= self.start
        if self.steps:
            moved, turned = self.steps[-1]
            out *= (moved @ turned) / (turned @ (self.start * turned))
        for (moved, turned), a in zip(self.steps, reversed(used), strict=True):
            out += (a - (turned @ out) / (moved @ turned)) * moved
        return out


def _beside(left: RDD, right: RDD) -> RDD:
    """The partitions of both, side by side as lists."""
    return left.glom().zip(right.glom())


def fit_classes(
    train: DataFrame, weights: dict[int, tuple[float, float]], penalty: float, tolerance: float, rounds: int
) -> dict[int, np.ndarray]:
    """Coefficients, and last the intercept, of each class of ``weights``, which gives what rows outside and inside the class weigh.

    ``train`` has ``features`` and ``labels``, an array with 1 at each class of the row.  The loss is the weighted sum over the rows plus
    half the penalty times the squared coefficients.  A class settles when a step promises less than ``tolerance`` of its loss.
    """
    sc = train.sparkSession.sparkContext
    size = len(train.select("features").first()[0]) + 1
    groups = max(1, min(sc.defaultParallelism, -(-train.count() // GROUP_ROWS)))
    blocks = train.select("features", "labels").repartition(groups).rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    table = np.ones((max(weights) + 1, 2))
    for k, pair in weights.items():
        table[k] = pair
    place = {k: i for i, k in enumerate(weights)}
    tasks = min(len(weights), sc.defaultParallelism)
    at = lambda k: place[k] % tasks
    fits = sc.parallelize(list(weights), tasks).map(lambda k: (k, _Fit(np.zeros(size, np.float32)))).partitionBy(tasks, at)
    fits.persist(StorageLevel.MEMORY_AND_DISK)
    for n in range(rounds):
        asked = fits.filter(lambda f: not f[1].settled).flatMap(lambda f: [(g, (f[0], f[1].trial)) for g in range(groups)])
        told = _beside(blocks, asked.partitionBy(groups, int)).flatMap(
            lambda both, first=n == 0: _gradients(both[0], [a for _, a in both[1]], table, first)
        )

        def step(both: tuple[list, list]) -> Iterator[tuple[int, _Fit]]:
            parts: dict[int, list] = {}
            for k, part in both[1]:
                parts.setdefault(k, []).append(part)
            for k, fit in both[0]:
                yield k, fit.measured(parts[k], penalty, tolerance) if k in parts else fit

        after = _beside(fits, told.partitionBy(tasks, at)).flatMap(step).persist(StorageLevel.MEMORY_AND_DISK)
        after.localCheckpoint()  # else each round would keep the shuffled data of all before it
        settled = after.map(lambda f: f[1].settled).collect()  # a flag for each class
        fits.unpersist()
        fits = after
        if all(settled):
            break
    found = dict(fits.mapValues(lambda f: f.point).collect())  # the models
    fits.unpersist()
    blocks.unpersist()
    return found
