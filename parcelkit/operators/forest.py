"""Regression forests whose trees are grown and kept across the cluster.

Every tree draws its own sample of all rows. As long as a node holds more rows than one task
should, tasks add up sums per feature and bin and the driver notes one split per node; these
first levels are the top of the tree. The rows of each node below go to one task, which grows
the rest, a piece of the tree. Pieces stay in a table: no machine ever holds the whole forest.
To predict, groups of pieces meet parts of the rows, and what they add to each row is summed.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.level_trees import BINS, BLOCK, best_split, block, read_blocks, to_bins
from parcelkit.operators.subtrees import NODE, grow, leaves
from parcelkit.session import cut_lineage

# Training rows that one task grows a piece of a tree from.
TASK_ROWS = 500_000
# Pieces and rows that meet in one task of a prediction.
GROUP_BYTES = 128 << 20
PART_ROWS = 4_000_000
# Chances of a row to be drawn at most 0, 1, 2... times into a sample as large as the table.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def bin_edges(rows: DataFrame, n_features: int) -> list[np.ndarray]:
    """Upper ends of at most ``BINS`` bins per feature of the array ``x``: between its values if they are few, else at quantiles."""
    x = [F.col("x")[i] for i in range(n_features)]
    distinct = rows.agg(*[F.approx_count_distinct(c) for c in x]).first()
    shares = [i / BINS for i in range(1, BINS)] + [1.0]
    few = [F.collect_set(c) if n <= 2 * BINS else F.array(F.lit(None).cast("double")) for c, n in zip(x, distinct)]
    found = rows.agg(*few, *[F.percentile_approx(c, shares, 10_000) for c in x]).first()
    edges = []
    for n, values, ends in zip(distinct, found[:n_features], found[n_features:]):
        if n <= 2 * BINS and len(values) <= BINS:
            values = np.sort(np.array(values, float))
            edges.append((values[1:] + values[:-1]) / 2)
        else:
            edges.append(np.unique(np.array(ends, float))[:-1])
    return edges


def spread(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def times_drawn(row_hash: np.ndarray, tree: int, bootstrap: bool) -> np.ndarray:
    """How often each row is in the sample of ``tree``; all are once without ``bootstrap``."""
    if not bootstrap:
        return np.ones(len(row_hash))
    share = spread(row_hash + spread(np.array([tree + 1], np.uint64))) >> np.uint64(11)
    return np.searchsorted(DRAWN, share / float(1 << 53), "right").astype(float)


def whole_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Bins, labels and row hashes of all blocks of a partition."""
    parts = list(read_blocks(batches))
    if not parts:
        return None
    bins, label, row_hash = (np.concatenate(c) for c in zip(*parts))
    return bins, label, row_hash.view(np.uint64)


@dataclass
class Forest:
    """``pieces`` (tree, piece, nodes) hang below the leaves of ``tops``; ``sizes`` are their (tree, piece, bytes)."""

    pieces: DataFrame
    tops: list[np.ndarray]
    edges: list[np.ndarray]
    sizes: list[tuple[int, int, int]]
    importances: np.ndarray
    prediction_col: str

    @property
    def n_trees(self) -> int:
        return len(self.tops)

    @property
    def n_grown(self) -> int:
        """Trees that count: the sample drawn from a very small table can be empty."""
        return len({tree for tree, *_ in self.sizes})

    def feature_importances(self) -> np.ndarray:
        """Impurity importance per feature, adding up to 1 (0 for all if no tree splits)."""
        return self.importances

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the mean prediction of all trees."""
        spark, edges, tops = df.sparkSession, self.edges, self.tops
        # Stored, so that the number of each row holds.
        rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    bins = to_bins(np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1), edges)
                    yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[0].as_py()]), pa.array([bins.tobytes()])], ["first", "bins"])

        asked = rows.select("_row", vector_to_array("features").alias("x")).mapInArrow(pack, "first long, bins binary")
        n_parts = math.ceil(rows.count() / PART_ROWS) or 1
        wanted = math.ceil(2 * spark.sparkContext.defaultParallelism / n_parts)
        total = sum(size for *_, size in self.sizes)
        n_groups = max(1, math.ceil(total / GROUP_BYTES), min(wanted, len(self.sizes)))
        groups, before = [], 0
        for tree, piece, size in self.sizes:
            groups.append((tree, piece, before * n_groups // max(total, 1)))
            before += size
        group_of = spark.createDataFrame(groups, "tree int, piece int, group int")
        parts = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part")
        trees = self.pieces.select("tree", "piece", "nodes").join(F.broadcast(group_of), ["tree", "piece"]).select("*", parts)
        each_group = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group")
        asked = asked.select("*", F.pmod(F.xxhash64("first"), F.lit(n_parts)).cast("int").alias("part")).select("*", each_group)

        def predict(trees: pa.Table, asked: pa.Table) -> pa.Table:
            trees = trees.sort_by([("tree", "ascending"), ("piece", "ascending")])
            pieces = [
                (t, p, np.frombuffer(n.as_buffer(), NODE))
                for t, p, n in zip(trees.column("tree").to_pylist(), trees.column("piece").to_pylist(), trees.column("nodes"))
            ]
            blocks = [np.frombuffer(b.as_buffer(), np.uint8).reshape(-1, len(edges)) for b in asked.column("bins")]
            sums = [np.zeros(len(b)) for b in blocks]
            for tree, piece, nodes in pieces:
                value = np.ascontiguousarray(nodes["value"])
                for bins, so_far in zip(blocks, sums):
                    if len(tops[tree]) == 1:
                        so_far += value[leaves(nodes, bins)]
                    else:
                        own = leaves(tops[tree], bins) == piece
                        so_far[own] += value[leaves(nodes, bins[own])]
            return pa.table({"first": asked.column("first"), "group": asked.column("group"), "sums": pa.array([s.tobytes() for s in sums], pa.binary())})

        n_trees = self.n_grown

        def add(found: pa.Table) -> pa.Table:
            found = found.sort_by("group")
            total = sum(np.frombuffer(s.as_buffer()) for s in found.column("sums"))
            return pa.table({"_row": np.arange(len(total)) + found.column("first")[0].as_py(), "_mean": total / n_trees})

        trees, asked = (side.repartition(n_groups * n_parts, "group", "part") for side in (trees, asked))
        met = trees.groupBy("group", "part").cogroup(asked.groupBy("group", "part")).applyInArrow(predict, "first long, group int, sums binary")
        means = met.groupBy("first").applyInArrow(add, "_row long, _mean double")
        return rows.join(means, "_row", "left").withColumn(self.prediction_col, F.col("_mean")).drop("_row", "_mean")

    def save(self, path: str) -> None:
        self.pieces.write.parquet(os.path.join(path, "pieces"))
        rest = {
            "tops": [t.tolist() for t in self.tops],
            "edges": [e.tolist() for e in self.edges],
            "sizes": self.sizes,
            "importances": self.importances.tolist(),
        }
        self.pieces.sparkSession.createDataFrame([(json.dumps(rest),)], "forest string").write.parquet(os.path.join(path, "forest"))

    @classmethod
    def load(cls, path: str, prediction_col: str) -> Forest:
        spark = SparkSession.active()
        rest = json.loads(spark.read.parquet(os.path.join(path, "forest")).first()[0])
        tops = [np.array([tuple(n) for n in t], NODE) for t in rest["tops"]]
        edges = [np.array(e, float) for e in rest["edges"]]
        sizes = [tuple(s) for s in rest["sizes"]]
        return cls(spark.read.parquet(os.path.join(path, "pieces")), tops, edges, sizes, np.array(rest["importances"]), prediction_col)


def grow_tops(
    blocks: DataFrame, n_trees: int, n_rows: int, n_features: int, max_depth: int, drawn: Callable
) -> tuple[list[np.ndarray], list[list[int]], np.ndarray]:
    """(tops, depth of each of their nodes, fall in squared error per tree and feature).

    A leaf of a top has feature 0 if its rows are few enough for one task, and -1 if nothing splits them.
    """
    tops, depths = [np.zeros(1, NODE) for _ in range(n_trees)], [[0] for _ in range(n_trees)]
    gains = np.zeros((n_trees, n_features))
    for top in tops:
        top["left"], top["count"] = -1, n_rows
    while True:
        large = [np.flatnonzero((t["left"] < 0) & (t["feature"] == 0) & (t["count"] > TASK_ROWS)) for t in tops]
        if not any(map(len, large)):
            return tops, depths, gains

        def sums(batches: Iterator[pa.RecordBatch], tops: list = tops, large: list = large) -> Iterator[pa.RecordBatch]:
            held = whole_partition(batches)
            for tree in range(n_trees) if held else ():
                bins, label, row_hash = held
                weight, at = drawn(row_hash, tree), leaves(tops[tree], bins)
                for node in large[tree]:
                    own = np.flatnonzero((at == node) & (weight > 0))
                    w, x = weight[own], bins[own]
                    both = [[np.bincount(x[:, f], s, BINS) for f in range(n_features)] for s in (w * label[own], w)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree], pa.int32()), pa.array([node], pa.int32()), pa.array([np.array(both).tobytes()])], ["tree", "node", "sums"]
                    )

        def split(key: tuple, parts: pa.Table) -> pa.Table:
            every = np.sum([np.frombuffer(s) for s in parts.column("sums").to_pylist()], axis=0).reshape(2, -1, BINS)
            values = [float(k.as_py()) for k in key] + [float(v) for v in best_split(*every, 0.0, 0.0)]
            return pa.table([pa.array([v]) for v in values], ["tree", "node", "feature", "cut", "g1", "h1", "g2", "h2"])

        schema = "tree double, node double, feature double, cut double, g1 double, h1 double, g2 double, h2 double"
        found = blocks.mapInArrow(sums, "tree int, node int, sums binary").groupBy("tree", "node").applyInArrow(split, schema)
        tops = [t.copy() for t in tops]
        for r in sorted(found.collect()):  # a row per node of more than TASK_ROWS rows
            tree, node = int(r["tree"]), int(r["node"])
            top, depth = tops[tree], depths[tree][node] + 1
            if r["feature"] < 0 or depth > max_depth:
                h = r["h1"] + r["h2"]
                top["feature"][node], top["value"][node], top["count"][node] = -1, (r["g1"] + r["g2"]) / h, h
                continue
            children = np.zeros(2, NODE)
            children["left"], children["count"] = -1, (r["h1"], r["h2"])
            top["left"][node], top["feature"][node], top["cut"][node] = len(top), r["feature"], r["cut"]
            top["count"][node] = r["h1"] + r["h2"]
            tops[tree] = np.concatenate([top, children])
            depths[tree] += [depth, depth]
            before = (r["g1"] + r["g2"]) ** 2 / (r["h1"] + r["h2"])
            gains[tree, int(r["feature"])] += r["g1"] ** 2 / r["h1"] + r["g2"] ** 2 / r["h2"] - before


def grow_forest(
    train: DataFrame,
    n_trees: int,
    key: Sequence[str],
    label: str = "y",
    prediction_col: str = "pred",
    seed: int = 42,
    bootstrap: bool = True,
    max_depth: int = 30,
) -> Forest:
    """Fit regression trees to ``features`` and ``label``, all features tried at every split.

    How often a row is drawn into the sample of a tree depends on its ``key`` and ``seed`` only.
    """
    spark = train.sparkSession
    row_hash = F.xxhash64(F.lit(seed), *key)
    rows = cut_lineage(train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), row_hash.alias("h")))
    n_rows, mean = rows.agg(F.count(F.lit(1)), F.avg("y")).first()
    if not n_rows:
        raise ValueError("a forest needs rows to learn from")
    d = len(rows.first()["x"])
    edges = bin_edges(rows, d)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1)
                yield block(to_bins(x, edges), np.asarray(batch.column(1)) - mean, np.asarray(batch.column(2)))

    blocks = cut_lineage(rows.mapInArrow(pack, BLOCK))

    def drawn(row_hash: np.ndarray, tree: int) -> np.ndarray:
        return times_drawn(row_hash, tree, bootstrap)

    tops, depths, gains = grow_tops(blocks, n_trees, n_rows, d, max_depth, drawn)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = whole_partition(batches)
        for tree in range(n_trees) if held else ():
            bins, label, row_hash = held
            weight, at = drawn(row_hash, tree), leaves(tops[tree], bins)
            for piece in np.flatnonzero((tops[tree]["left"] < 0) & (tops[tree]["feature"] == 0)):
                own = np.flatnonzero((at == piece) & (weight > 0))
                if len(own):
                    columns = [pa.array([tree], pa.int32()), pa.array([piece], pa.int32())]
                    columns += [pa.array([a[own].tobytes()]) for a in (bins, label, row_hash)]
                    yield pa.RecordBatch.from_arrays(columns, ["tree", "piece", "bins", "label", "state"])

    n_bins = np.array([len(e) + 1 for e in edges])

    def finish(key: tuple, parts: pa.Table) -> pa.Table:
        tree, piece = (k.as_py() for k in key)
        bins, label, row_hash = whole_partition(parts.select(["bins", "label", "state"]).to_batches())
        order = np.argsort(row_hash, kind="stable")
        bins, label, row_hash = np.ascontiguousarray(bins[order].T), label[order], row_hash[order]
        nodes, gain = grow(bins, label, drawn(row_hash, tree), n_bins, max_depth - depths[tree][piece])
        nodes["value"] += mean
        return pa.table(
            {"tree": pa.array([tree], pa.int32()), "piece": pa.array([piece], pa.int32()), "nodes": [nodes.tobytes()], "gains": [gain.tobytes()]}
        )

    dealt = blocks.mapInArrow(deal, f"tree int, piece int, {BLOCK}")
    # The work lies in the growing and not in the bytes, by which Spark would put many pieces into one task.
    n_pieces = sum(int(((t["left"] < 0) & (t["feature"] == 0)).sum()) for t in tops)
    dealt = dealt.repartition(max(1, n_pieces), "tree", "piece")
    pieces = dealt.groupBy("tree", "piece").applyInArrow(finish, "tree int, piece int, nodes binary, gains binary")
    ended = []
    for tree, top in enumerate(tops):
        for piece in np.flatnonzero((top["left"] < 0) & (top["feature"] < 0)):
            leaf = top[piece : piece + 1].copy()
            leaf["value"] += mean
            ended.append((tree, int(piece), bytearray(leaf.tobytes()), bytearray(np.zeros(d).tobytes())))
    if ended:
        pieces = pieces.unionByName(spark.createDataFrame(ended, pieces.schema))
    pieces = cut_lineage(pieces)
    sizes = []
    for r in pieces.select("tree", "piece", F.octet_length("nodes").alias("n"), "gains").orderBy("tree", "piece").collect():
        sizes.append((r["tree"], r["piece"], r["n"]))
        gains[r["tree"]] += np.frombuffer(r["gains"])
    shares = gains / np.where(gains.sum(axis=1) > 0, gains.sum(axis=1), 1)[:, None]
    weight = shares.sum(axis=0)
    return Forest(pieces.drop("gains"), tops, edges, sizes, weight / weight.sum() if weight.sum() else weight, prediction_col)
