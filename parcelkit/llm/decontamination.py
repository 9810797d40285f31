"""Find and remove documents that contain passages of benchmark items.

Only built-in DataFrame functions are used. Benchmark texts are cut into windows of
ten normalised words. Every window holds exactly one of the five-word runs that start
at each sixth word of a document, so only those runs are looked up in a broadcast hash
table of the benchmark's runs. Around a run that is known, the windows themselves are
compared, word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.sources.tables import read_table

WINDOW_WORDS = 10
# Documents are cut into overlapping runs of so many words before windows are made of them.
RUN_WORDS = 1000
# Benchmark windows up to this total size are broadcast; larger sets are joined by shuffle.
BROADCAST_BYTES = 64 << 20


def normalised_words(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters after lower-casing A-Z; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_words(texts: DataFrame, key: Column) -> DataFrame:
    """``key`` and the words of each text as a stored array.

    The generator keeps the optimiser from copying the split into the functions that
    later run once per word.
    """
    return texts.select(key, F.explode(F.array(normalised_words(F.col("text")))).alias("words"))


def windows_of(words: Column, size: int) -> Column:
    """Every run of ``size`` consecutive words as (start, words joined by a space)."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(
        F.size(words) >= size,
        F.transform(starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(words, i + 1, size), " ").alias("window"))),
    )


def anchors_of(words: Column, size: int, anchor_words: int) -> Column:
    """Runs of ``anchor_words`` at regular distances, with the words of all windows that hold them.

    A window of ``size`` words has ``size - anchor_words + 1`` such runs, which is also the
    distance, so it holds exactly one of those taken here.
    """
    step = size - anchor_words + 1

    def anchor(i: Column) -> Column:
        low = F.greatest(i - (step - 1), F.lit(0))
        return F.struct(
            F.array_join(F.slice(words, i + 1, anchor_words), " ").alias("anchor"),
            low.alias("around_at"),
            F.slice(words, low + 1, i + size - low).alias("around"),
        )

    starts = F.sequence(F.lit(0), F.size(words) - anchor_words, F.lit(step))
    return F.when(F.size(words) >= size, F.transform(starts, anchor))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (window, n_words, item_ids) of items (item_id, text).

    An item shorter than a window is one window as a whole; an item without words has none.
    Repeated items count once. The windows of an item without an id count like all others,
    but it is not among their ``items``.
    """
    items = with_words(benchmark, F.col("item_id").cast("string").alias("item"))
    short = F.size("words") < size
    whole = items.filter(short & (F.size("words") > 0)).select(
        "item", F.array_join("words", " ").alias("window"), F.size("words").alias("n_words")
    )
    parts = items.filter(~short).select("item", F.explode(windows_of(F.col("words"), size)).alias("w"))
    every = whole.unionByName(parts.select("item", "w.window", F.lit(size).alias("n_words")))
    return every.groupBy("window", "n_words").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per doc_id: ``n_words``, ``n_hit`` (words inside any benchmark window) and ``item_ids``.

    ``item_ids`` is a sorted array of strings. A document without words has no hits.
    Rows that share a doc_id are separate texts of one document: words add up, and
    hits of rows at the same place count once.
    """
    known = benchmark_windows(benchmark, size).persist()
    extent = known.agg(F.sum(F.octet_length("window") + 64), F.collect_set("n_words")).first()
    small = (extent[0] or 0) <= BROADCAST_BYTES

    texts = with_words(docs, F.col("doc_id"))
    counts = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    # Runs overlap by one window less a word, so that no window is lost.
    run_starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(RUN_WORDS))
    runs = texts.filter(F.size("words") > 0).select(
        "doc_id",
        F.explode(
            F.transform(
                run_starts,
                lambda s: F.struct(s.alias("run_at"), F.slice("words", s + 1, F.lit(RUN_WORDS + size - 1)).alias("run")),
            )
        ).alias("r"),
    )
    found = None
    for n in sorted(extent[1]):
        own = known.filter(F.col("n_words") == n)
        anchor_words = (n + 1) // 2
        anchors = own.select(F.explode(windows_of(F.split("window", " "), anchor_words)["window"]).alias("known_anchor")).distinct()
        if small:
            own, anchors = F.broadcast(own), F.broadcast(anchors)
        seen = runs.select("doc_id", "r.run_at", F.explode(anchors_of(F.col("r.run"), n, anchor_words)).alias("a"))
        near = seen.join(anchors, F.col("a.anchor") == F.col("known_anchor")).select(
            "doc_id", (F.col("run_at") + F.col("a.around_at")).alias("around_at"), F.explode(windows_of(F.col("a.around"), n)).alias("w")
        )
        hits = near.join(own, F.col("w.window") == F.col("window")).select(
            "doc_id", (F.col("around_at") + F.col("w.at")).alias("from"), F.lit(n).alias("length"), "items"
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return counts.groupBy("doc_id").agg(
            F.sum("n_words").alias("n_words"), F.sum("n_hit").alias("n_hit"), F.array().cast("array<string>").alias("item_ids")
        )

    end = F.col("from") + F.col("length")
    earlier = Window.partitionBy("doc_id").orderBy("from", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max(end).over(earlier), F.lit(0))
    newly = F.greatest(F.lit(0), end - F.greatest(F.col("from"), covered_to)).cast("long")
    per_document = (
        found.withColumn("new", newly)
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    )
    totals = counts.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"))
    return (
        totals.join(per_document.withColumnRenamed("doc_id", "_hit_id"), F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose document holds no benchmark window."""
    dirty = find_contamination(docs, benchmark, size).filter("n_hit > 0").select(F.col("doc_id").alias("_dirty_id"))
    return docs.join(dirty, docs["doc_id"] == F.col("_dirty_id"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against every benchmark item."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
