"""Repeated passages against a plain search over all windows. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from llm.helpers import SCHEMA, odd_documents, prose

from parcelkit.llm import repeated_passages as rp
from parcelkit.llm.fm_index import PassageIndex


def expected(rows, window=20):
    earliest, out = {}, set()
    words = {i: (text or "").encode().split() for i, text in rows}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            earliest.setdefault(tuple(words[i][s : s + window]), (i, s))
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - window + 1):
            if earliest[tuple(own[s : s + window])] != (i, s):
                gone |= set(range(s, s + window))
        out.add((i, " ".join(w.decode() for k, w in enumerate(own) if k not in gone), len(own), len(gone)))
    return out


def mixed_texts(seed):
    """Own words around shared passages, near copies, a text that repeats itself, and one word over and over."""
    rng = random.Random(seed)
    shared = [prose(seed + i, n) for i, n in enumerate((19, 20, 21, 60, 300))]
    texts = []
    for i in range(60):
        parts = [prose(1000 * seed + i, rng.randint(0, 40)), rng.choice(shared), prose(2000 * seed + i, rng.randint(0, 40))]
        texts.append(" ".join(parts))
    words = shared[4].split()
    words[150] = "changed"
    return [*texts, " ".join(words), shared[3] + "\n" + shared[3], "again " * 70, "a b c " * 30, "a b c " * 20]


@pytest.mark.parametrize("large, block, shard", [(20_000, 8 << 20, 16 << 20), (3, 3000, 2000)])
def test_same_as_plain_search(spark, monkeypatch, large, block, shard):
    for name, value in (("LARGE_GROUP", large), ("BLOCK_BYTES", block), ("SHARD_BYTES", shard)):
        monkeypatch.setattr(rp, name, value)
    docs = odd_documents(spark, mixed_texts(shard)).repartition(5)
    got = [tuple(r) for r in rp.remove_repeats(docs).collect()]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_rows_that_share_an_id(spark):
    text = prose(5, 50)
    rows = [(None, text), (1, text), (2, prose(6, 30)), (2, prose(6, 30)), (2, "x " + prose(6, 30))]
    docs = spark.createDataFrame([(i, t, "", "", 0, "", 0) for i, t in rows], SCHEMA)
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in rp.remove_repeats(docs).collect())
    assert got == [(0, 50, 0), (1, 50, 50), (2, 30, 0), (2, 30, 0), (2, 31, 30)]


def test_no_documents(spark):
    assert rp.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_finds_what_repeats():
    rng = np.random.default_rng(1)
    text = rng.integers(1, 4, 500)
    text[::37] = 0
    text[-1] = 0
    first = np.flatnonzero(np.r_[True, text[:-1] == 0])
    count = np.maximum(np.diff(np.r_[first, 500]) - 5, 0)
    starts = [s for f, n in zip(first, count) for s in range(f, f + n)]
    windows = {s: tuple(text[s : s + 5]) for s in starts}
    assert all(0 not in w for w in windows.values())
    found, same = PassageIndex(text, 5).repeated(first[count > 0], count[count > 0])
    every = list(windows.values())
    assert sorted(found) == [s for s in starts if every.count(windows[s]) > 1]
    assert len(set(same)) == len({(r, windows[s]) for s, r in zip(found, same)}) == len({windows[s] for s in found})
