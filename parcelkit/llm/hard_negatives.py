"""Mine hard negatives: for each anchor and each of its best matches of the same label, the
best rows of other labels that score neither too near the match nor too far below it.

Every vector is stored with a summary: mean and deviation of its segments, first of the
whole vector, then of quarters and sixteenths. For two segments of n components the inner
product is n·(mean·mean') plus or minus n·(deviation·deviation') at most. Sums of these
bounds rule out most pairs that cannot matter, coarse segments first; only the pairs that
remain are scored in full. All scores are whole numbers, so results do not depend on how
the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.session import cut_lineage

# Components are scaled by this and rounded down.
SCALE = 256
SEGMENTS = (1, 4, 16)
# Larger scaled components could take a score out of the range of a long.
MOST = 1 << 24
# Anchors that are compared with all rows in one pass: some 10 MB with 64 components, sent to every task.
PASS_ANCHORS = 20_000
TILE_ROWS, TILE_ANCHORS = 4096, 512
NOTHING = -np.inf


def segment_edges(dims: int, segments: int) -> np.ndarray:
    """First component of each segment; there are at most as many segments as components."""
    return np.unique(np.linspace(0, dims, min(segments, dims), endpoint=False).astype(int))


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per row and segment, level by level: mean and deviation, times the root of the segment's length."""
    out = []
    for segments in SEGMENTS:
        edges = segment_edges(vectors.shape[1], segments)
        size = np.diff(np.r_[edges, vectors.shape[1]])
        mean = np.add.reduceat(vectors, edges, axis=1) / size
        spread = np.add.reduceat(vectors**2, edges, axis=1) / size - mean**2
        out += [mean * np.sqrt(size), np.sqrt(np.maximum(spread, 0) * size)]
    return np.hstack(out).astype(np.float32)


@dataclass
class Vectors:
    """Some rows: ids, labels, whole-number components and their summaries."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    summary: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, dims: int) -> Vectors:
        def matrix(name: str, kind) -> np.ndarray:
            joined = b"".join(batch.column(name).to_pylist())
            return np.frombuffer(joined, kind).reshape(batch.num_rows, -1) if joined else np.empty((batch.num_rows, 0), kind)

        return cls(
            np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), matrix("parts", np.int32).astype(float), matrix("summary", np.float32)
        )

    def some(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.parts[rows], self.summary[rows])


def quantised(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, label, parts, summary) of the rows that can be scored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.asarray(lists.value_lengths().fill_null(0))
            values = lists.flatten()
            known = np.asarray(values.is_valid())
            flat = np.full((batch.num_rows, dims), 0.0)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            flat[row, place] = np.where(known, np.asarray(values.fill_null(0.0), float), np.nan)
            scaled = np.floor(flat * SCALE)
            usable = (np.abs(scaled) <= MOST).all(axis=1) & np.asarray(lists.is_valid()) & np.asarray(batch.column(1).is_valid())
            usable &= np.asarray(batch.column(0).is_valid())
            scaled = scaled[usable]
            columns = [batch.column(0).filter(pa.array(usable)), batch.column(1).filter(pa.array(usable))]
            columns += [pa.array([r.tobytes() for r in m], pa.binary()) for m in (scaled.astype(np.int32), summaries(scaled))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "parts", "summary"])

    typed = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    return typed.mapInArrow(run, "vec_id long, label long, parts binary, summary binary")


def scores_between(rows: Vectors, anchors: Vectors, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) for the rows that may score from ``low`` to ``high`` with any anchor.

    Scores that the bounds rule out are left as minus infinity.
    """
    kept = np.arange(len(rows.ids))
    open_pairs = np.ones((len(kept), len(anchors.ids)), bool)
    length = np.sqrt((anchors.summary[:, :2].astype(float) ** 2).sum(axis=1))
    at = 0
    for segments in SEGMENTS:
        n = len(segment_edges(anchors.parts.shape[1], segments))
        mean, spread = slice(at, at + n), slice(at + n, at + 2 * n)
        at += 2 * n
        own = rows.summary[kept]
        middle, radius = own[:, mean] @ anchors.summary[:, mean].T, own[:, spread] @ anchors.summary[:, spread].T
        # Summaries are rounded to 24 bits.
        radius += 1 + 1e-5 * np.sqrt((own[:, :2].astype(float) ** 2).sum(axis=1))[:, None] * length
        open_pairs &= (middle + radius >= low) & (middle - radius <= high)
        some = open_pairs.any(axis=1)
        kept, open_pairs = kept[some], open_pairs[some]
    if 20 * open_pairs.sum() < open_pairs.size:
        scores = np.full(open_pairs.shape, NOTHING)
        row, column = np.nonzero(open_pairs)
        scores[row, column] = exact(rows.parts[kept[row]], anchors.parts[column], "ij,ij->i")
    else:
        scores = np.where(open_pairs, exact(rows.parts[kept], anchors.parts, "ik,jk->ij"), NOTHING)
    return kept, scores


def exact(left: np.ndarray, right: np.ndarray, form: str) -> np.ndarray:
    """Inner products of whole numbers; in floating point only where nothing can be lost."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(left.shape[1], 1)
    if most < 2**53:
        return left @ right.T if form == "ik,jk->ij" else np.einsum(form, left, right)
    return np.einsum(form, left.astype(np.int64), right.astype(np.int64))


class Best:
    """The ``k`` best (score, id) found so far for each of ``n`` columns; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.column, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self.least = np.full(n, NOTHING)

    def add(self, columns: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer a score of each row of ``scores`` to each column; minus infinity is no offer."""
        offered = (scores >= self.least[columns]) & (scores > NOTHING)
        if len(ids) > self.k and offered.sum() > 4 * self.k * len(columns):
            enough = np.partition(np.where(offered, scores, NOTHING), len(ids) - self.k, axis=0)[len(ids) - self.k]
            offered &= scores >= enough
        row, column = np.nonzero(offered)
        if not len(row):
            return
        every = np.r_[self.column, columns[column]]
        score, found = np.r_[self.score, scores[row, column]], np.r_[self.id, ids[row]]
        order = np.lexsort((found, -score, every))
        every, score, found = every[order], score[order], found[order]
        head = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        rank = np.arange(len(every)) - np.repeat(head, np.diff(np.r_[head, len(every)]))
        stay = rank < self.k
        self.column, self.score, self.id = every[stay], score[stay], found[stay]
        last = rank == self.k - 1
        self.least[every[last]] = score[last]

    def batch(self, names: list[str]) -> pa.RecordBatch:
        columns = [self.column, self.id, self.score.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def tiles(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[Vectors]:
    for batch in batches:
        for low in range(0, batch.num_rows, TILE_ROWS):
            yield Vectors.read(batch.slice(low, TILE_ROWS), dims)


def best_matches(rows: DataFrame, anchors, dims: int, k: int) -> DataFrame:
    """(anchor, vec_id, score): per task, the ``k`` best other rows of each anchor's own label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = Vectors.read(pa.ipc.open_stream(anchors.value[0]).read_all(), dims)
        best = Best(len(every.ids), k)
        for tile in tiles(batches, dims):
            for first in range(0, len(every.ids), TILE_ANCHORS):
                columns = np.arange(first, min(first + TILE_ANCHORS, len(every.ids)))
                own = every.some(columns)
                kept, scores = scores_between(tile, own, best.least[columns], np.full(len(columns), np.inf))
                match = (tile.labels[kept][:, None] == own.labels) & (tile.ids[kept][:, None] != own.ids)
                best.add(columns, tile.ids[kept], np.where(match, scores, NOTHING))
        yield best.batch(["anchor", "vec_id", "score"])

    return rows.mapInArrow(run, "anchor long, vec_id long, score long")


def best_negatives(rows: DataFrame, anchors, dims: int, k: int) -> DataFrame:
    """(pair, vec_id, score): per task, the ``k`` best rows of other labels between the limits of each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, owner, lowest, highest = anchors.value
        every = Vectors.read(pa.ipc.open_stream(table).read_all(), dims)
        best = Best(len(owner), k)
        for tile in tiles(batches, dims):
            for first in range(0, len(every.ids), TILE_ANCHORS):
                own = every.some(slice(first, first + TILE_ANCHORS))
                pairs = np.arange(*np.searchsorted(owner, [first, first + TILE_ANCHORS]))
                low, high = np.full(len(own.ids), np.inf), np.full(len(own.ids), NOTHING)
                column = owner[pairs] - first
                np.minimum.at(low, column, np.maximum(lowest[pairs], best.least[pairs]))
                np.maximum.at(high, column, highest[pairs])
                kept, scores = scores_between(tile, own, low, high)
                scores = np.where(tile.labels[kept][:, None] != own.labels, scores, NOTHING)[:, column]
                inside = (scores >= lowest[pairs]) & (scores <= highest[pairs])
                best.add(pairs, tile.ids[kept], np.where(inside, scores, NOTHING))
        yield best.batch(["pair", "vec_id", "score"])

    return rows.mapInArrow(run, "pair long, vec_id long, score long")


def ranked(found: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best rows of each key over all tasks, with ``rank`` from 1."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, least_tenths: int = 3, most_tenths: int = 9
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for which ``is_anchor`` holds.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). A
    score is the inner product of the vectors' components, each times 256 and rounded down.
    An anchor's positives are the best other rows of its label; a pair's negatives are the
    best rows of other labels from ``least_tenths`` to ``most_tenths`` tenths of the
    positive's score. Higher scores come first, then smaller ids.

    Rows without an id, a label or a vector, and vectors with a missing, infinite or
    undefined component or one beyond 65,536, take no part. Missing components at the end of
    a shorter vector are 0. Rows that share a vec_id are rows of their own, but never each
    other's match. Other columns are ignored. An empty table gives an empty result.

    Anchors pass over the table in blocks of a fixed size, so no task and no broadcast grows
    with the table.
    """
    spark = vectors.sparkSession
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    dims = max(dims, 1)
    rows = cut_lineage(quantised(vectors, dims))
    chosen = rows.filter(is_anchor)
    passes = -(-chosen.count() // PASS_ANCHORS)
    results = None
    for number in range(passes):
        block = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number) if passes > 1 else chosen
        table = block.orderBy("vec_id", "label", "parts").toArrow()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        anchors = sink.getvalue().to_pybytes()
        matches = ranked(best_matches(rows, spark.sparkContext.broadcast((anchors,)), dims, positives), "anchor", positives)
        # At most ``positives`` rows for each anchor of the block.
        pairs = matches.orderBy("anchor", "rank").toArrow()
        owner, positive, score = (np.asarray(pairs.column(c)) for c in ("anchor", "vec_id", "score"))
        limits = (-(-least_tenths * score // 10), most_tenths * score // 10)
        found = best_negatives(rows, spark.sparkContext.broadcast((anchors, owner, *limits)), dims, negatives)
        ids = np.asarray(table.column("vec_id"))[owner] if len(owner) else owner
        names = spark.createDataFrame(
            pa.table({"_pair": np.arange(len(owner)), "anchor_id": ids, "positive_id": positive, "positive_score": score})
        )
        own = ranked(found, "pair", negatives).join(F.broadcast(names), F.col("pair") == F.col("_pair"))
        own = cut_lineage(
            own.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
        results = own if results is None else results.unionByName(own)
    if results is None:
        return spark.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    return results
