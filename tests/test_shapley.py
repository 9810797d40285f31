"""Tree Shapley values against the definition, on small made-up trees."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from parcelkit.operators.forest import grow_forest
from parcelkit.plans.models import consensus

# Feature 0 is cut twice on the left path, feature 3 never.
LEFT, RIGHT = np.array([1, 3, 5, -1, 7, -1, -1, -1, -1]), np.array([2, 4, 6, -1, 8, -1, -1, -1, -1])
FEATURE, CUT = np.array([0, 1, 2, 0, 0, 0, 0, 0, 0]), np.array([0.5, 0.4, 0.7, 0, 0.2, 0, 0, 0, 0])
COUNT, VALUE = np.array([10.0, 6, 4, 2, 4, 3, 1, 1, 3]), np.array([0, 0, 0, 1.0, 0, 5, -2, 8, 3])


def given(x, known, node=0):
    """Expected value of the tree if only the features in ``known`` are."""
    if LEFT[node] < 0:
        return VALUE[node]
    sides = LEFT[node], RIGHT[node]
    if FEATURE[node] in known:
        return given(x, known, sides[int(x[FEATURE[node]] > CUT[node])])
    return sum(COUNT[s] / COUNT[node] * given(x, known, s) for s in sides)


def test_consensus(spark):
    rows = [("m", "a", 3.0), ("m", "b", 1.0), ("m", "c", 9.0), ("n", "a", 1.0), ("n", "b", 1.0), ("n", "c", None)]
    got = consensus(spark.createDataFrame(rows, "method string, feature string, score double")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("a", 0.625, 1), ("b", 0.375, 2)]
