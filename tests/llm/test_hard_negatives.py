"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score long"


def expected(rows, positives=5, negatives=10):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, va, la in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in usable)
        for p, i, _ in [s for s in scored if s[2] == la and s[1] != a][:positives]:
            near = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out |= {(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("dims, spread", [(24, 1.0), (24, 0.05), (1, 1.0)])
def test_same_as_all_pairs(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(hn, "PASS_ANCHORS", 9)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(4, dims))
    rows = []
    for i in range(300):
        label = int(rng.integers(4))
        vector = (centres[rng.integers(4)] + spread * rng.normal(size=dims)).astype(np.float32)
        rows.append((i, [float(x) for x in vector], label))
    rows[40] = (40, rows[30][1], rows[30][2])  # equal vectors tie
    rows[41] = (41, rows[30][1], rows[30][2])
    rows[50], rows[51], rows[52] = (50, None, 1), (51, rows[51][1], None), (52, [float("nan")] * dims, 1)
    rows[53], rows[54] = (53, [None] * dims, 2), (54, [float("inf")] * dims, 0)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected(rows)


def test_bounds_hold_and_rule_out_pairs():
    rng = np.random.default_rng(3)
    parts = np.floor(256 * (rng.normal(size=(200, 1)) * 5 + rng.normal(size=(200, 32)) * 0.1))
    every = hn.Vectors(np.arange(200), np.zeros(200), parts, hn.summaries(parts))
    exact = parts @ parts.T
    low = np.quantile(exact, 0.95, axis=0)
    kept, scores = hn.scores_between(every, every, low, np.full(200, np.inf))
    wanted = exact[kept] >= low
    assert wanted.sum() == (exact >= low).sum()
    assert (scores[wanted] == exact[kept][wanted]).all()
    assert np.isinf(scores).sum() + 200 * (200 - len(kept)) > 30_000


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
