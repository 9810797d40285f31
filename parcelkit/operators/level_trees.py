"""Regression trees of limited depth, grown level by level on binned features.

Rows are stored as blocks: a byte per feature, the label, and one number that the caller
updates between trees, such as the prediction so far or the row's weight. For each level
every task sums two statistics of its rows per node, feature and bin; the sums of a node
meet in one task, which picks the best split. The driver sees one row per node.

A split is scored by what it adds to Σ G² / (H + l2) over the nodes, and a leaf is worth
G / (H + l2). With G the weighted label and H the weight, that is an ordinary regression
tree; with G the residual and H 1, a step of second-order boosting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.session import cut_lineage

BINS = 256
BLOCK = "bins binary, label binary, state binary"


@dataclass
class Tree:
    """Nodes in heap order: the children of node i are 2 i + 1 and 2 i + 2. A leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n, np.int64), np.zeros(n))

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``bins``; rows go right if their bin is above the cut."""
        node = np.zeros(len(bins), np.int64)
        for _ in range(len(self.feature).bit_length() - 1):
            feature = self.feature[node]
            right = bins[np.arange(len(bins)), feature] > self.cut[node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value[self.nodes(bins)]


def bin_edges(train: DataFrame, n_features: int) -> list[np.ndarray]:
    """Upper ends of at most ``BINS`` bins per feature, at its quantiles; ``train`` has an array ``x``."""
    shares = [i / BINS for i in range(1, BINS)] + [1.0]
    row = train.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in range(n_features)]).first()
    return [np.unique(np.array(ends or [0.0], float))[:-1] for ends in row]


def to_bins(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, i], "left") for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def blocks_of(train: DataFrame, edges: Sequence[np.ndarray], start: float) -> DataFrame:
    """``train`` (x, y) as stored blocks whose state is ``start`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1)
                yield block(to_bins(x, edges), np.asarray(batch.column(1)), np.full(batch.num_rows, start))

    return cut_lineage(train.select("x", F.col("y").cast("double")).mapInArrow(run, BLOCK))


def block(bins: np.ndarray, label: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in (bins, label, state)], ["bins", "label", "state"])


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bins, label, state in zip(*[c.to_pylist() for c in batch.columns]):
            label = np.frombuffer(label)
            yield np.frombuffer(bins, np.uint8).reshape(len(label), -1), label, np.frombuffer(state)


Statistics = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def best_split(g: np.ndarray, h: np.ndarray, l2: float, least_h: float) -> tuple[int, int, float, float, float, float]:
    """(feature, cut, G and H left, G and H right) from sums per feature and bin; feature -1 if no split helps."""
    total_g, total_h = g[0].sum(), h[0].sum()
    left_g, left_h = np.cumsum(g, axis=1), np.cumsum(h, axis=1)
    right_g, right_h = total_g - left_g, total_h - left_h
    allowed = (left_h >= least_h) & (right_h >= least_h) & (left_h > 0) & (right_h > 1e-12 * total_h)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - total_g**2 / (total_h + l2)
    gain = np.where(allowed, gain, -np.inf)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    if not gain[feature, cut] > 1e-12 * max(1.0, total_g**2):
        return -1, 0, total_g, total_h, 0.0, 0.0
    return int(feature), int(cut), left_g[feature, cut], left_h[feature, cut], right_g[feature, cut], right_h[feature, cut]


def grow_tree(rows: DataFrame, depth: int, statistics: Statistics, l2: float = 0.0, least_h: float = 0.0) -> Tree:
    """One tree on stored blocks; ``statistics`` gives G and H of each row from its label and state."""
    tree = Tree.root(depth)
    for level in range(depth):
        first = 2**level - 1

        def sums(batches: Iterator[pa.RecordBatch], tree: Tree = tree, first: int = first) -> Iterator[pa.RecordBatch]:
            total = None
            for bins, label, state in read_blocks(batches):
                node = tree.nodes(bins) - first
                open_rows = node >= 0  # the others ended in a leaf further up
                bins, node = bins[open_rows], node[open_rows]
                size = (first + 1) * BINS
                own = np.array(
                    [
                        [np.bincount(node * BINS + bins[:, f], s[open_rows], size) for f in range(bins.shape[1])]
                        for s in statistics(label, state)
                    ]
                ).reshape(2, bins.shape[1], first + 1, BINS)
                total = own if total is None else total + own
            if total is not None:
                met = np.flatnonzero(total[1, 0].sum(axis=1) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(met, pa.int32()), pa.array([total[:, :, n].tobytes() for n in met], pa.binary())], ["node", "sums"]
                )

        def split(key: tuple, parts: pa.Table) -> pa.Table:
            every = np.sum([np.frombuffer(s) for s in parts.column("sums").to_pylist()], axis=0).reshape(2, -1, BINS)
            names = ["node", "feature", "cut", "g1", "h1", "g2", "h2"]
            return pa.table([pa.array([v]) for v in (int(key[0].as_py()), *map(float, best_split(*every, l2, least_h)))], names)

        schema = "node long, feature double, cut double, g1 double, h1 double, g2 double, h2 double"
        found = rows.mapInArrow(sums, "node int, sums binary").groupBy("node").applyInArrow(split, schema).collect()
        for r in found:
            node = first + r["node"]
            if r["feature"] < 0:
                tree.value[node] = r["g1"] / (r["h1"] + l2)
                continue
            tree.feature[node], tree.cut[node] = int(r["feature"]), int(r["cut"])
            tree.value[2 * node + 1], tree.value[2 * node + 2] = r["g1"] / (r["h1"] + l2), r["g2"] / (r["h2"] + l2)
        if all(r["feature"] < 0 for r in found):
            break
    return tree


def with_state(rows: DataFrame, change: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The stored blocks with a new state, made from bins, label and old state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, label, state in read_blocks(batches):
            yield block(bins, label, change(bins, label, state))

    return cut_lineage(rows.mapInArrow(run, BLOCK))


@dataclass
class TreeSum:
    """Trees and their weights: predictions are a weighted sum, or the weighted median."""

    edges: list[np.ndarray]
    trees: list[Tree]
    weights: np.ndarray
    start: float
    median: bool = False
    prediction_col: str = "pred"

    def predict(self, x: np.ndarray) -> np.ndarray:
        if not self.trees:
            return np.full(len(x), self.start)
        bins = to_bins(x, self.edges)
        each = np.stack([t.predict(bins) for t in self.trees])
        if not self.median:
            return self.start + self.weights @ each
        order = np.argsort(each, axis=0, kind="stable")
        reached = np.cumsum(self.weights[order], axis=0) >= 0.5 * self.weights.sum()
        return each[order[reached.argmax(axis=0), np.arange(len(x))], np.arange(len(x))]

    def transform(self, df: DataFrame) -> DataFrame:
        @F.pandas_udf("double")
        def predicted(x: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

        return df.withColumn(self.prediction_col, predicted(vector_to_array("features")))


def prepared(train: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Stored rows (x, y) and the edges of their bins; none for an empty table."""
    rows = cut_lineage(train.select(vector_to_array("features").alias("x"), "y"))
    first = rows.first()
    return rows, bin_edges(rows, len(first["x"])) if first else []


def boost(train: DataFrame, n_trees: int = 100, depth: int = 6, rate: float = 0.3, l2: float = 1.0, least_h: float = 1.0) -> TreeSum:
    """Second-order boosting of squared error on ``features`` and ``y``, with penalised leaf weights."""
    rows, edges = prepared(train)
    start = rows.agg(F.avg("y")).first()[0] or 0.0
    blocks, trees = blocks_of(rows, edges, start), []
    for _ in range(n_trees if edges else 0):
        tree = grow_tree(blocks, depth, lambda label, so_far: (label - so_far, np.ones_like(label)), l2, least_h)
        trees.append(tree)
        blocks = with_state(blocks, lambda bins, label, so_far, tree=tree: so_far + rate * tree.predict(bins))
    return TreeSum(edges, trees, np.full(len(trees), rate), start)


def adaptive_boost(train: DataFrame, n_trees: int = 50, depth: int = 3) -> TreeSum:
    """AdaBoost.R2 with linear loss: each tree learns most from the rows its forerunners missed furthest."""
    rows, edges = prepared(train)
    blocks, trees, weights = blocks_of(rows, edges, 1.0), [], []
    for _ in range(n_trees if edges else 0):
        tree = grow_tree(blocks, depth, lambda label, weight: (weight * label, weight))

        def errors(batches: Iterator[pa.RecordBatch], tree: Tree = tree) -> Iterator[pa.RecordBatch]:
            for bins, label, weight in read_blocks(batches):
                missed = np.abs(label - tree.predict(bins))
                sums = {"weighted": [float(weight @ missed)], "weight": [float(weight.sum())], "most": [float(missed.max())], "n": [len(label)]}
                yield pa.RecordBatch.from_pydict(sums)

        found = blocks.mapInArrow(errors, "weighted double, weight double, most double, n long")
        weighted, weight, most, n = found.agg(F.sum("weighted"), F.sum("weight"), F.max("most"), F.sum("n")).first()
        loss = weighted / weight / most if most else 0.0
        if loss >= 0.5 and trees:
            break
        trees.append(tree)
        if loss <= 0 or loss >= 0.5:  # a perfect tree, or a first one that is no better than chance, stands alone
            weights.append(1.0)
            break
        odds = loss / (1 - loss)
        weights.append(math.log(1 / odds))
        scale = n / weight  # only their proportions count, so weights stay near 1
        blocks = with_state(
            blocks, lambda bins, label, w, tree=tree: w * scale * odds ** (1 - np.abs(label - tree.predict(bins)) / most)
        )
    return TreeSum(edges, trees, np.array(weights), 0.0, median=True)
