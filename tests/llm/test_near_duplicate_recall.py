"""No pair of documents at the similarity threshold is lost by the signature index."""

from __future__ import annotations

import numpy as np
import pandas as pd

from parcelkit.llm.near_duplicates import close_signatures, signatures

PAIRS = 40_000


def test_every_pair_at_the_threshold_is_found(spark):
    # Random shingle hashes made up for the test: each pair shares 16 of 20 shingles, so it is 80 % similar.
    drawn = np.random.default_rng(5).integers(0, 2**63, (PAIRS, 20)).astype(np.uint64)
    sets = np.concatenate([drawn[:, :18], np.concatenate([drawn[:, :16], drawn[:, 18:]], axis=1)])
    signed = signatures(np.arange(0, sets.size + 1, 18), sets.ravel())
    table = pd.DataFrame({"id": np.arange(2 * PAIRS), "n_shingles": 18, "signature": [s.tobytes() for s in signed]})
    links = close_signatures(spark.createDataFrame(table, "id long, n_shingles long, signature binary"), 80)
    assert links.filter(f"abs(a - b) = {PAIRS}").count() == PAIRS
