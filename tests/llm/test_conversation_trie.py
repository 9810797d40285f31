"""The prefix trie against plain dictionaries. All conversations are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from parcelkit.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 long"


def expected(rows, every=()):
    convs = {c: [] for c in every}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}

    def totals(node):
        stack, leaves, saved = [node], 0, 0
        while stack:
            n = stack.pop()
            leaves += not children[n]
            saved += (len(members[n]) - 1) * len(n[-1][1].encode().split()) if n else 0
            stack += children[n]
        return leaves, saved

    out = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in own if len(convs[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children[node]), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations(seed):
    rng = random.Random(seed)
    rows = []
    for c in range(60):
        for turn in range(rng.randint(1, 6)):
            text = rng.choice(["a b", "a", "a  b c", None, "", "\n"]) if rng.random() < 0.9 else f"own {c}"
            rows.append((c, None if rng.random() < 0.1 else turn, rng.choice(["user", "user", None]), text))
    return rows + rows[:3] + [(None, 0, "user", "lost")]


@pytest.mark.parametrize("chunk", [20_000, 3])
def test_same_as_dictionaries(spark, monkeypatch, chunk):
    monkeypatch.setattr(ct, "CHUNK_ROWS", chunk)
    rows = conversations(chunk)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    silent = spark.range(100, 103).select(F.col("id").alias("conv_id"))
    got = [tuple(r) for r in ct.prefix_trie(ct.in_turn_order(turns), silent).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, every=range(100, 103))


def test_one_long_chain(spark):
    def node(depth):
        return F.struct(depth.alias("depth"), F.lit(7).alias("conv_id"))

    nodes = spark.range(300).select(node(F.col("id")).alias("id"), F.when(F.col("id") > 0, node(F.col("id") - 1)).alias("parent"), F.col("id").alias("v"))
    got = {r["id"]["depth"]: r["v"] for r in ct.subtree_totals(nodes, ["v"]).collect()}
    assert got == {i: sum(range(i, 300)) for i in range(300)}


def test_no_conversations(spark):
    assert ct.prefix_trie(ct.in_turn_order(spark.createDataFrame([], SCHEMA))).count() == 0
