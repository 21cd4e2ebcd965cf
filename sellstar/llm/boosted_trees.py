"""Gradient-boosted trees for a few numeric features, small enough to send to every task.

Spark holds the examples and adds up what each split needs to know, so any number of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sellstar.session import keep

DEPTH = 3
BINS = 32
#: Slopes and bends are whole multiples of its inverse, so their sums do not depend on the order of rows.
UNIT = 2.0 ** 20
BLOCK_ROWS = 20_000


class Trees(NamedTuple):
    """Complete binary trees: for each, the feature and limit of its splits and its leaves."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            total += leaves[descend(rows, features, limits, DEPTH) - len(features)]
        return 1 / (1 + np.exp(-total))


def descend(rows: np.ndarray, features: np.ndarray, limits: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after so many splits of a tree."""
    node, each = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for _ in range(levels):
        node = 2 * node + 1 + (rows[each, features[node]] > limits[node])
    return node


def matrix(features: pa.Array) -> np.ndarray:
    """Rows of features as numbers."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def binned(cuts: list[np.ndarray]) -> Column:
    """How many cuts each feature of a row exceeds, a byte each."""

    @F.arrow_udf("binary")
    def place(features: pa.Array) -> pa.Array:
        if not len(features):
            return pa.array([], pa.binary())
        bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(
            cuts, matrix(features).T, strict=True)], axis=1).astype(np.uint8)
        return pa.array([row.tobytes() for row in bins], pa.binary())

    return place("features")


def blocks(rows: Iterator[Row]) -> Iterator[tuple]:
    """Bins, numbers and labels of many rows together."""

    def block(part: list[Row]) -> tuple:
        bins = np.frombuffer(b"".join(bytes(r.bins) for r in part), np.uint8).reshape(len(part), -1)
        return bins, np.array([r.n for r in part], float), np.array([r.ones for r in part], float)

    part = []
    for row in rows:
        part.append(row)
        if len(part) == BLOCK_ROWS:
            yield block(part)
            part = []
    if part:
        yield block(part)


def fit(rows: DataFrame, rounds: int = 40, rate: float = 0.3) -> Trees:
    """Boost trees on the logistic loss; each split is the best of up to 32 limits a feature.

    Each row has ``features`` (an array of doubles) and stands for ``n`` examples, ``ones`` of them
    with label 1.  All examples count in every split.
    """
    width = len(rows.select("features").first().features)
    points = [float(p) for p in np.linspace(0, 1, BINS + 1)[1:-1]]
    cuts = [np.unique(limits) for limits in rows.select(*(
        F.percentile(F.col("features")[i], points, F.col("n")).alias(f"f{i}") for i in range(width))).first()]
    examples = keep(rows.select(binned(cuts).alias("bins"), "n", "ones").groupBy("bins").agg(
        F.sum("n").alias("n"), F.sum("ones").alias("ones")), "examples")
    totals = examples.agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.count("*").alias("rows")).first()
    share = min(max(totals.ones / totals.n, 0.01), 0.99)
    inner = 2 ** DEPTH - 1
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64),
                  np.zeros((0, inner)), np.zeros((0, inner + 1)))
    # Each split reads all blocks, so there are only as many tasks as blocks.
    held = examples.coalesce(1 + totals.rows // BLOCK_ROWS).rdd.mapPartitions(blocks).cache()

    def sums(trees: Trees, features: np.ndarray, limits: np.ndarray, level: int) -> np.ndarray:
        """Slope and bend of the loss for each node of a level, feature and bin."""
        shape = (2 ** level, width, BINS)

        def add(parts: Iterator[tuple]) -> Iterator[np.ndarray]:
            total = np.zeros((2, int(np.prod(shape))))
            for bins, n, ones in parts:
                p = trees.probability(bins)
                node = descend(bins, features, limits, level) - (2 ** level - 1)
                cell = ((node[:, None] * width + np.arange(width)) * BINS + bins).ravel()
                for own, values in zip(total, (ones - n * p, n * p * (1 - p)), strict=True):
                    own += np.bincount(cell, np.repeat(np.rint(values * UNIT), width), len(own))
            yield total

        return held.mapPartitions(add).treeReduce(np.add).reshape(2, *shape) / UNIT

    for _ in range(rounds):
        features, limits = np.zeros(inner, np.int64), np.full(inner, float(BINS))
        leaves = np.zeros(inner + 1)
        for level in range(DEPTH):
            slopes, bends = np.cumsum(sums(trees, features, limits, level), axis=-1)
            for k in range(2 ** level):
                g, h = slopes[k], bends[k]
                left, right = g ** 2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                f, cut = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[f, cut] > 1e-6:
                    features[2 ** level - 1 + k], limits[2 ** level - 1 + k] = f, cut
                else:
                    f, cut = 0, BINS - 1
                if level == DEPTH - 1:
                    sides = np.array([[g[f, cut], h[f, cut]], [g[f, -1] - g[f, cut], h[f, -1] - h[f, cut]]])
                    leaves[2 * k:2 * k + 2] = rate * sides[:, 0] / (sides[:, 1] + 1)
        trees = Trees(trees.start, np.vstack([trees.features, features]),
                      np.vstack([trees.limits, limits]), np.vstack([trees.leaves, leaves]))
    held.unpersist()
    limits = [[cuts[f][int(cut)] if cut < len(cuts[f]) else np.inf for f, cut in zip(*tree, strict=True)]
              for tree in zip(trees.features, trees.limits, strict=True)]
    return trees._replace(limits=np.array(limits).reshape(-1, inner))
