"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that ``links`` (a, b) tie to another; a component is named by its smallest id.

    In each round every node ties itself and its neighbours to the smallest id among
    them. Links shrink to stars around the smallest id of each component, in a number of
    rounds that grows with the logarithm of the longest path. No node's neighbours are
    ever gathered in one place, and each round is stored, so a lost executor costs one
    round at most.
    """
    stars, state = stored(few_links(links))
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        smallest = smallest.select("node", F.least("node", "near").alias("root"))
        tied = both.join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        own = smallest.select(F.col("node").alias("a"), F.col("root").alias("b"))
        stars, after = stored(tied.unionByName(own).filter("a > b").distinct())
        if after == state:
            break
        state = after
    roots = stars.select(F.col("b").alias("id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def few_links(links: DataFrame) -> DataFrame:
    """Links (a, b), a > b, that connect the same ids as ``links`` and are about as few as the ids.

    Every id is tied to its smallest neighbour, and so are its other smaller neighbours. In a dense
    group these are the same few for all members, so that most of the new links are equal.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = down.withColumn("near", F.min("b").over(Window.partitionBy("a")))
    ties = F.array(F.struct("a", F.col("near").alias("b")), F.struct(F.col("b").alias("a"), F.col("near").alias("b")))
    tied = down.select(F.inline(ties))
    return tied.filter("a > b").distinct()


def stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the checkpoint folder, with their number and a checksum of them."""
    kept = cut_lineage(links)
    row = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return kept, tuple(row)
