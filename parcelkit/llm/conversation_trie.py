"""The prefix trie of conversations: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Its members are counted with an ordinary
aggregate; totals over subtrees come from parallel tree contraction. In each round the
leaves are raked into their parents, and nodes with a single child are cut out of their
chain, no two neighbours at once. The tree shrinks to its root in a number of rounds that
grows with the logarithm of its size, even if it is one long chain. The totals of the nodes
that were cut out then follow from the node they stood above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.session import cut_lineage

# Turns of one conversation that are numbered, or ids that are joined to one text, in one task.
CHUNK_ROWS = 20_000


def in_turn_order(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation, numbered from 0.

    Turns are ordered by ``turn``, nulls first, then role and text. Null roles and texts
    become empty; rows without a conv_id are left out. A long conversation is spread over
    several tasks, which number their own turns.
    """
    order = ["turn", "role", "text"]
    filled = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in order[1:]]
    )
    dealt = cut_lineage(filled.repartitionByRange("conv_id", *order)).withColumn("part", F.spark_partition_id())
    sizes = dealt.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("_conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_conv", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    numbered = dealt.withColumn("own", own).join(starts, (F.col("conv_id") == F.col("_conv")) & (F.col("part") == F.col("_part")))
    return numbered.select("conv_id", (F.col("start") + F.col("own") - 1).alias("place"), "role", "text")


def with_prefix_keys(turns: DataFrame) -> DataFrame:
    """Add ``k1`` and ``k2``, together a 128-bit key of all turns up to this one, and ``p1`` and ``p2``, of those before.

    A key is the exclusive or of hashes of (place, role, text), so that the parts of a long
    conversation can be put together from different tasks.
    """
    hashed = turns.withColumns(
        {
            "h1": F.xxhash64("place", "role", "text"),
            "h2": F.xxhash64(F.lit("second"), "text", "role", "place"),
            "part": F.floor(F.col("place") / CHUNK_ROWS),
        }
    )
    keys = ["h1", "h2"]
    parts = hashed.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).agg(*[F.bit_xor(h).alias(h) for h in keys])
    before = Window.partitionBy("_conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_conv", "_part", *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"s_{h}") for h in keys])
    upto = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select("*", *[F.bit_xor(h).over(upto).alias(f"r_{h}") for h in keys])
    joined = running.join(starts, (F.col("conv_id") == F.col("_conv")) & (F.col("part") == F.col("_part")))
    key = {h: F.col(f"s_{h}").bitwiseXOR(F.col(f"r_{h}")) for h in keys}
    return joined.select(
        *turns.columns,
        *[key[h].alias(f"k{i}") for i, h in enumerate(keys, 1)],
        *[key[h].bitwiseXOR(F.col(h)).alias(f"p{i}") for i, h in enumerate(keys, 1)],
    )


def digest_of_ids(members: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: ``ends_sha256`` of its conv_ids in ascending order, joined by commas.

    Ids are put together in ranges, so a task holds a limited number of them; one task then
    reads the joined ranges of a key one after another, as a digest has to.
    """
    dealt = cut_lineage(members.select(*key, "conv_id").repartitionByRange(*key, "conv_id"))
    within = Window.partitionBy(*key, "part").orderBy("conv_id")
    chunked = dealt.withColumn("part", F.spark_partition_id()).withColumn("chunk", F.floor((F.row_number().over(within) - 1) / CHUNK_ROWS))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = chunked.groupBy(*key, "part", "chunk").agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for row in range(batch.num_rows):
                own, text = tuple(batch.column(c)[row].as_py() for c in range(len(key))), batch.column(len(key))[row].as_py()
                if own == current:
                    digest.update(f",{text}".encode())
                    continue
                if digest is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = own, hashlib.sha256(text.encode())
            yield as_batch(done)
            done = []
        yield as_batch([(*current, digest.hexdigest())] if digest is not None else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * (len(key) + 1)
        types = [pa.int64()] * len(key) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*key, "ends_sha256"])

    ordered = texts.repartition(*key).sortWithinPartitions(*key, "part", "chunk").select(*key, "ids")
    return ordered.mapInArrow(run, ", ".join(f"{k} long" for k in key) + ", ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Add up ``values`` over the subtree of every node of ``nodes`` (id, parent, values), itself included.

    Ids are structs with a ``depth``, which grows from parent to child; ``parent`` is null for
    roots. Returns (id, values).

    In each round one binary digit of the depth decides which nodes with a single child are
    cut out: those that have it set and whose child has not. That halves a chain, and never
    takes two neighbours. After the last digit the two swap their parts.
    """
    kids = nodes.filter("parent is not null").groupBy(F.col("parent").alias("_p")).agg(F.count(F.lit(1)).alias("kids"))
    edges = [f"edge_{v}" for v in values]  # what was cut out between a node and its parent
    deepest = nodes.agg(F.max("id.depth")).first()[0] or 0
    active = nodes.join(kids, F.col("id") == F.col("_p"), "left").select(
        "id",
        "parent",
        F.coalesce("kids", F.lit(0)).alias("kids"),
        F.lit(1).cast("long").alias("digit"),
        *values,
        *[F.lit(0).cast("long").alias(e) for e in edges],
    )
    active = cut_lineage(active)
    finished, cut_out = [], []
    while not active.isEmpty():
        leaf = F.col("kids") == 0
        finished.append(active.filter(leaf).select("id", *values))
        raked = (
            active.filter("parent is not null")
            .groupBy(F.col("parent").alias("_p"))
            .agg(
                F.count_if(~leaf).alias("left"),
                F.max(F.when(~leaf, F.col("id"))).alias("child"),
                *[F.sum(F.when(leaf, F.col(v) + F.col(f"edge_{v}")).otherwise(0)).alias(f"_{v}") for v in values],
            )
        )
        sums = [(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]
        inner = active.filter(~leaf).join(raked, F.col("id") == F.col("_p")).select("id", "parent", "left", "child", "digit", *sums, *edges)

        own, below = (F.col(c).bitwiseAND(F.abs("digit")) != 0 for c in ("id.depth", "child.depth"))
        drawn = F.when(F.col("digit") > 0, own & ~below).otherwise(~own & below)
        goes = F.coalesce((F.col("left") == 1) & F.col("parent").isNotNull() & drawn, F.lit(False))
        # A node that goes leaves what it knows to its child.
        known = F.struct("id", "parent", F.col("left").alias("kids"), "digit", *values, *edges)
        met = inner.groupBy(F.when(goes, F.col("child")).otherwise(F.col("id")).alias("node")).agg(
            F.max(F.when(~goes, known)).alias("own"), F.max(F.when(goes, known)).alias("gone")
        )
        met = cut_lineage(met)
        moved = F.col("gone").isNotNull()
        cut_out.append(
            met.filter(moved).select(
                "gone.id", F.col("node").alias("below"), *[(F.col(f"gone.{v}") + F.col(f"own.edge_{v}")).alias(v) for v in values]
            )
        )
        next_digit = F.when(F.abs("own.digit") * 2 > deepest, -F.signum("own.digit")).otherwise(F.col("own.digit") * 2)
        active = met.select(
            F.col("node").alias("id"),
            F.when(moved, F.col("gone.parent")).otherwise(F.col("own.parent")).alias("parent"),
            "own.kids",
            next_digit.cast("long").alias("digit"),
            *[f"own.{v}" for v in values],
            *[(F.col(f"own.{e}") + F.when(moved, F.col(f"gone.{v}") + F.col(f"gone.{e}")).otherwise(0)).alias(e) for v, e in zip(values, edges)],
        )
    if not finished:
        return nodes.select("id", *values)
    return expanded(stacked(finished), stacked(cut_out), values)


def stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expanded(finished: DataFrame, cut_out: DataFrame, values: list[str]) -> DataFrame:
    """Totals of all nodes: one that was cut out has its own sum and the total of the node below it.

    The node below may have been cut out later itself, so sums jump over each other until
    each stands on a node whose total is known; jumps double in length.
    """
    open_sums = cut_lineage(cut_out)
    total = finished
    while not open_sums.isEmpty():
        lower = open_sums.select(F.col("id").alias("_id"), F.col("below").alias("_below"), *[F.col(v).alias(f"_{v}") for v in values])
        jumped = cut_lineage(open_sums.join(lower, F.col("below") == F.col("_id"), "left"))
        stands = jumped.filter("_id is null").select("id", "below", *values)
        known = total.select(F.col("id").alias("_id"), *[F.col(v).alias(f"_{v}") for v in values])
        solved = stands.join(known, F.col("below") == F.col("_id")).select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        total = total.unionByName(cut_lineage(solved))
        open_sums = jumped.filter("_id is not null").select(
            "id", F.col("_below").alias("below"), *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]
        )
    return total


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (conv_id, place, role, text), places from 0.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens and ends_sha256. ``saved_tokens`` counts, over the subtree, the
    words that need not be processed again if each opening is processed once.
    ``conversations`` (conv_id) adds members without any turn. An empty input gives an
    empty result.
    """
    keyed = cut_lineage(with_prefix_keys(turns).withColumn("depth", F.col("place") + 1))
    members = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    lengths = members.distinct().join(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("length")), "conv_id", "left")
    lengths = cut_lineage(lengths.withColumn("length", F.coalesce("length", F.lit(0))))

    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    inner = keyed.groupBy("depth", "k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.max(words).alias("words")
    )
    zero = F.lit(0).cast("long")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    root = root.select(zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), "conv_id", "n_convs", zero.alias("p1"), zero.alias("p2"), F.lit(0).alias("words"))
    nodes = cut_lineage(inner.unionByName(root))

    # A node is named by its depth and smallest member.
    named = nodes.select((F.col("depth") + 1).alias("_d"), F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("conv_id").alias("parent_conv_id"))
    same = (F.col("depth") == F.col("_d")) & (F.col("p1") == F.col("_k1")) & (F.col("p2") == F.col("_k2"))
    tree = cut_lineage(nodes.join(named, same, "left").select("depth", "conv_id", "parent_conv_id", "n_convs", "words"))
    children = tree.filter("depth > 0").groupBy((F.col("depth") - 1).alias("_d"), F.col("parent_conv_id").alias("_c")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = tree.join(children, (F.col("depth") == F.col("_d")) & (F.col("conv_id") == F.col("_c")), "left")
    tree = cut_lineage(tree.withColumn("n_children", F.coalesce("n_children", F.lit(0))).drop("_d", "_c"))

    totals = subtree_totals(
        tree.select(
            F.struct("depth", "conv_id").alias("id"),
            F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))).alias("parent"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    ).select(F.col("id.depth").alias("depth"), F.col("id.conv_id").alias("conv_id"), "n_leaves", "saved_tokens")

    last = lengths.join(keyed.select(F.col("conv_id").alias("_c"), "depth", "k1", "k2"), (F.col("conv_id") == F.col("_c")) & (F.col("length") == F.col("depth")), "left")
    last = last.select("conv_id", F.col("length").alias("depth"), F.coalesce("k1", zero).alias("k1"), F.coalesce("k2", zero).alias("k2"))
    digests = digest_of_ids(last, ["depth", "k1", "k2"])
    ends = digests.join(nodes.select("depth", "k1", "k2", "conv_id"), ["depth", "k1", "k2"]).select("depth", "conv_id", "ends_sha256")
    return (
        tree.join(totals, ["depth", "conv_id"])
        .join(ends, ["depth", "conv_id"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
