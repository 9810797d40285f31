"""Shards of near-equal bytes, tokens and rows, with equal texts kept together.

Vector bin packing on a summary of bounded size: groups of equal texts are summed
into cells by a hash, large groups stand alone, and each cell goes to the shard
where the dot product of its sizes with the shard's free capacity is highest. The
summary has at most ``CELLS`` cells and a few thousand large groups however many
documents there are, so the choice itself takes no cluster time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.numbering import number_within
from parcelkit.llm.token_counts import count_tokens
from parcelkit.session import cut_lineage
from parcelkit.sources.tables import read_table

CELLS = 4096
# A group above this share of the corpus, in any dimension, is placed on its own.
LARGE_SHARE = 1 / 2048
# A group that no shard can hold is split into pieces of about this share of a shard.
PIECE_SHARE = 1 / 8
# Pieces of a split group hold about this many rows at least, so that their sizes are near equal.
PIECE_ROWS = 64


def place_vectors(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item; ``items`` has one row per item and one column per dimension.

    Sizes are shares of the total. Items go largest first, each to the shard with the
    highest dot product of item and free capacity; ties go to the lowest shard number.
    Exchanges between the fullest and the emptiest shard then even out what is left.
    """
    totals = items.sum(axis=0)
    shares = items / np.where(totals > 0, totals, 1)
    free = np.full((shards, items.shape[1]), 1 / shards)
    chosen = np.zeros(len(items), np.int64)
    order = np.lexsort((np.arange(len(items)), -shares.max(axis=1)))
    for i in order:
        best = int(np.argmax(free @ shares[i]))
        chosen[i] = best
        free[best] -= shares[i]
    even_out(shares, chosen, free)
    return chosen


def even_out(shares: np.ndarray, chosen: np.ndarray, free: np.ndarray, tolerance: float = 1e-3) -> None:
    """Exchange one item, or none, for another between two shards while that evens their sizes."""
    nothing = np.zeros((1, shares.shape[1]))
    stuck: set[int] = set()
    for _ in range(50 * len(free)):
        spread = free.max(axis=0) - free.min(axis=0)
        spread[list(stuck)] = 0
        worst = int(np.argmax(spread))
        if spread[worst] * len(free) < tolerance:
            return
        full, empty = int(np.argmin(free[:, worst])), int(np.argmax(free[:, worst]))
        give, get = np.flatnonzero(chosen == full), np.flatnonzero(chosen == empty)
        moved = np.vstack([shares[give], nothing])[:, None] - np.vstack([shares[get], nothing])[None]
        gap = free[empty] - free[full]
        left = ((gap - 2 * moved) ** 2).sum(axis=2)
        i, j = np.unravel_index(np.argmin(left), left.shape)
        if left[i, j] >= (gap**2).sum() * 0.999:
            stuck.add(worst)
            continue
        stuck.clear()
        if i < len(give):
            chosen[give[i]] = empty
        if j < len(get):
            chosen[get[j]] = full
        free[full] += moved[i, j]
        free[empty] -= moved[i, j]


def assign_shards(docs: DataFrame, shards: int = 16, sizes: Sequence[str] = ("size", "words")) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard) to sized documents.

    Needs doc_id, text_group (equal for equal texts) and the columns ``sizes``, which are
    balanced together with the number of rows; all columns are kept. Equal texts share a shard unless their group is larger than a whole
    one; such a group is split by a hash of doc_id. ``docs`` is read several times, so
    pass a stored table. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    measures = [*sizes, "rows"]
    sums = [*[F.sum(c).alias(c) for c in sizes], F.count(F.lit(1)).alias("rows")]
    groups = docs.groupBy("text_group").agg(*sums)
    total = docs.agg(*sums).first()
    if not total["rows"]:
        return docs.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).limit(0)

    share = F.greatest(*[F.col(c) / F.lit(float(total[c] or 1)) for c in measures])
    wanted = F.ceil(share * F.lit(shards / PIECE_SHARE))
    pieces = F.when(share > 1 / shards, F.greatest(F.lit(1), F.least(wanted, F.floor(F.col("rows") / PIECE_ROWS))))
    pieces = F.coalesce(pieces, F.lit(1))
    own = share > F.lit(LARGE_SHARE)
    cell = F.pmod(F.xxhash64("text_group"), F.lit(CELLS))
    summary = (
        groups.select(
            F.when(own, F.col("text_group")).alias("large_group"),
            F.when(~own, cell).alias("cell"),
            F.when(own, pieces).otherwise(F.lit(1)).cast("int").alias("pieces"),
            *measures,
        )
        .groupBy("large_group", "cell", "pieces")
        .agg(*[F.sum(c).alias(c) for c in measures])
    )
    # At most CELLS cells and 1 / LARGE_SHARE large groups per dimension.
    rows = sorted(summary.collect(), key=lambda r: (r["cell"] is None, r["cell"], r["large_group"]))
    units = [(r["large_group"], r["cell"], p, r["pieces"]) for r in rows for p in range(r["pieces"])]
    vectors = np.array([[r[c] / r["pieces"] for c in measures] for r in rows for _ in range(r["pieces"])], float)
    placed = [(*u, int(s)) for u, s in zip(units, place_vectors(vectors, shards))]
    table = spark.createDataFrame(placed, "large_group string, cell long, piece int, pieces int, shard int")

    large = (
        table.filter("large_group is not null")
        .groupBy(F.col("large_group").alias("text_group"))
        .agg(F.array_sort(F.collect_list(F.struct("piece", "shard"))).alias("places"))
    )
    cells = table.filter("cell is not null").select(F.col("cell").alias("_cell"), F.col("shard").alias("_cell_shard"))
    with_large = docs.join(F.broadcast(large), "text_group", "left").withColumn("_cell", cell)
    piece = F.pmod(F.xxhash64(F.lit("piece"), "doc_id"), F.size("places"))
    sharded = with_large.join(F.broadcast(cells), "_cell", "left").select(
        *docs.columns,
        F.when(F.col("places").isNotNull(), F.try_element_at("places", (piece + 1).cast("int"))["shard"])
        .otherwise(F.col("_cell_shard"))
        .alias("shard"),
    )
    return number_within(sharded, "shard", "doc_id", "slot", total["rows"])


def text_sizes(text: Column) -> dict[str, Column]:
    """Group key, bytes plus one, words and checksum of a text; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    return {
        "text_group": F.sha2(text, 256),
        "size": (F.octet_length(text) + 1).cast("long"),
        "words": F.regexp_count(text, F.lit(r"\S+")).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
    }


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the whole ``documents`` table into 16 shards of near-equal bytes, and near-equal tokens as far as possible."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sizes = text_sizes(F.col("text"))
    kept = ["doc_id", "text_group", "size", "text_crc32"]
    counted = count_tokens(docs.withColumns({name: sizes[name] for name in kept[1:]}), model, kept)
    sized = cut_lineage(counted.select(*kept, F.col("n_tokens").alias("tokens")))
    return assign_shards(sized, sizes=("size", "tokens")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
