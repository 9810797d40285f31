"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each distinct set of five-word shingles gets a MinHash signature of one-byte symbols.
Similar sets differ in few symbols. The first 126 symbols are split into 21 chunks of 6:
if two signatures differ there in at most 41 places, some chunk differs in at most one
(pigeonhole). Every chunk is therefore indexed six times, each time with another
symbol left out, and all pairs under that distance meet under a common key. Of pairs that
differ in more places nearly all meet too: at a similarity of 80 %, one pair in some
billions has no chunk that differs in at most one place.

Sets that meet and have close signatures form families. Inside a family the full
shingle sets decide which documents are linked. Both steps pass on only enough links
to keep connected what is connected, at most one per document and comparison, so a
large group of near copies costs no more rows than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.components import connected_components
from parcelkit.llm.words import SPACES, Block, blocks, mix
from parcelkit.session import cut_lineage
from parcelkit.sources.tables import read_table

SHINGLE_WORDS = 5
# Jaccard similarity of two shingle sets, in percent, from which their documents are near copies.
SIMILAR_PERCENT = 85

SYMBOLS = 128
CHUNKS = 21
CHUNK_SYMBOLS = 6
# Standard deviations above the expected number of differing symbols that similar sets may still have.
MAY_DEVIATE = 6.5
# Keys and families with more documents are compared in blocks of this size.
BLOCK_ROWS = 500
# Pairs found in one comparison before their documents are joined up.
PAIRS_HELD = 1_000_000
# Up to so many document ids are broadcast to pick their texts; more are joined by shuffle.
BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(85)
_FLIP = _RANDOM.integers(0, 2**32, SYMBOLS, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, sorted distinct shingle hashes) of the texts of a block.

    A text of one to four words is one shingle; a text without words has none.
    """
    hashes, owner, size = block.hashes(), block.text_of_word(), block.n_words
    at, grams = block.grams(SHINGLE_WORDS, hashes)
    owners, values = [owner[at]], [grams]
    for n in range(1, SHINGLE_WORDS):
        texts = np.flatnonzero(size == n)
        if len(texts):
            at, grams = block.grams(n, hashes)
            whole = np.searchsorted(at, block.first[texts])
            owners.append(texts)
            values.append(grams[whole])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return np.searchsorted(owner[new], np.arange(block.n_texts + 1)), value[new]


def signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One row of ``SYMBOLS`` bytes per non-empty set."""
    heads = offsets[:-1][np.diff(offsets) > 0]
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(heads), SYMBOLS), np.uint8)
    for k in range(SYMBOLS):
        least = np.minimum.reduceat((low ^ _FLIP[k]) * _FACTOR[k], heads)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def may_differ(similar_percent: int) -> int:
    """Symbols in which the signatures of sets with this similarity may differ: 45 at 85 %, 55 at 80 %."""
    apart = 1 - similar_percent / 100
    return round(SYMBOLS * apart + MAY_DEVIATE * (SYMBOLS * apart * (1 - apart)) ** 0.5)


def signed_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two fingerprints of the shingle set and its signature (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), SPACES, lower=True):
                offsets, shingles = shingle_sets(block)
                size = np.diff(offsets)
                full = size > 0
                prints = [np.zeros(len(size), np.int64) for _ in range(2)]
                signature = [None] * len(size)
                if full.any():
                    for p, salt in zip(prints, (0, 0x5BD1E995)):
                        p[full] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), offsets[:-1][full]).view(np.int64)
                    for i, s in zip(np.flatnonzero(full), signatures(offsets, shingles)):
                        signature[i] = s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, block.n_texts),
                        pa.array(size.astype(np.int64)),
                        *map(pa.array, prints),
                        pa.array(signature, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "signature"],
                )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def index_keys(sets: DataFrame) -> DataFrame:
    """(key, id): each chunk of each signature, with one symbol left out in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols = signature_matrix(batch.column(1)).astype(np.int64)
            keys = []
            for chunk in range(CHUNKS):
                for left_out in range(CHUNK_SYMBOLS):
                    key = np.full(len(symbols), chunk * CHUNK_SYMBOLS + left_out, np.int64)
                    for k in range(CHUNK_SYMBOLS):
                        if k != left_out:
                            key = (key << 8) | symbols[:, chunk * CHUNK_SYMBOLS + k]
                    keys.append(key)
            ids = pa.concat_arrays([batch.column(0)] * len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), ids], ["key", "id"])

    return sets.select("id", "signature").mapInArrow(run, "key long, id long")


def signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SYMBOLS)


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the rows (``key``, id) of each key that has two or more into ``cell``s.

    A key with more than ``BLOCK_ROWS`` rows is dealt into blocks and has a cell for each
    pair of blocks, so no task holds more than two blocks and every pair meets.
    """
    shared = members.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    dealt = (
        members.join(shared, F.col(key) == F.col("_key"))
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    pair = [F.least("block", "other"), F.greatest("block", "other")]
    return dealt.select(F.xxhash64(key, *pair).alias("cell"), F.col("id").alias("_id"))


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by their first column so that no cell is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column(0).to_numpy()
        cut = int(np.searchsorted(cell, cell[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != cell[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)]).combine_chunks()
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def join_up(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give all places connected by pairs the smallest label among them."""
    while True:
        before = labels.copy()
        least = np.minimum(labels[left], labels[right])
        for side in (left, right):
            np.minimum.at(labels, labels[side], least)
            np.minimum.at(labels, side, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def forest(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """A link from each document to the one whose place is its label."""
    tied = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[labels[tied]])], ["a", "b"])


def close_signatures(sets: DataFrame, similar_percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which share a key and have close signatures."""
    most = may_differ(similar_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells_of(batches):
            cell, ids, size = (table.column(k).to_numpy() for k in range(3))
            symbols = signature_matrix(table.column(3))
            labels, pairs, held = np.arange(len(ids)), [], 0
            at, step = np.arange(len(ids)), 0
            while len(at):
                step += 1
                at = at[at + step < len(ids)]
                at = at[cell[at] == cell[at + step]]
                left = at[labels[at] != labels[at + step]]
                small, large = np.minimum(size[left], size[left + step]), np.maximum(size[left], size[left + step])
                left = left[100 * small >= similar_percent * large]
                left = left[np.count_nonzero(symbols[left] != symbols[left + step], axis=1) <= most]
                if len(left):
                    pairs.append((left, left + step))
                    held += len(left)
                if held > PAIRS_HELD or (pairs and step % 16 == 0):
                    labels, pairs, held = join_up(labels, *map(np.concatenate, zip(*pairs))), [], 0
            if pairs:
                labels = join_up(labels, *map(np.concatenate, zip(*pairs)))
            yield forest(ids, labels)

    places = in_blocks(index_keys(sets), "key").join(sets, F.col("_id") == F.col("id"))
    ordered = places.select("cell", "id", "n_shingles", "signature").repartition("cell").sortWithinPartitions("cell", "id")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def similar_sets(offsets: np.ndarray, shingles: np.ndarray, similar_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that are similar enough, by their exact intersections."""
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(shingles, kind="stable")
    value, owner = shingles[order], owner[order]
    head = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    count = np.diff(np.r_[head, len(value)])
    column = np.repeat(np.cumsum(count > 1) - 1, count)
    shared = np.repeat(count > 1, count)
    column, owner = column[shared], owner[shared]
    common = np.zeros((len(size), len(size)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(size), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    union = size[:, None] + size[None] - common
    return np.nonzero(np.triu(100 * common >= similar_percent * union, 1))


def confirmed_links(families: DataFrame, docs: DataFrame, similar_percent: int) -> DataFrame:
    """Links (a, b) that connect the members (id, component) of each family with similar full sets."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), SPACES, lower=True):
                offsets, shingles = shingle_sets(block)
                values = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, block.n_texts), values], ["id", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells_of(batches):
            cell, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            labels = np.arange(len(ids))
            for low, high in zip(starts, np.r_[starts[1:], len(ids)]):
                sets = table.column(2).slice(low, high - low).combine_chunks()
                sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
                offsets = sets.offsets.to_numpy()
                values = sets.values.to_numpy()[offsets[0] : offsets[-1]]
                left, right = similar_sets(offsets - offsets[0], values, similar_percent)
                labels[low:high] = low + join_up(np.arange(high - low), left, right)
            yield forest(ids, labels)

    ids = families.select(F.col("id").alias("_id"))
    if families.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, docs["doc_id"] == F.col("_id"), "left_semi").select("doc_id", "text")
    sets = texts.mapInArrow(shingled, "id long, shingles array<long>")
    places = in_blocks(families, "component").join(sets, F.col("_id") == F.col("id"))
    ordered = places.select("cell", "id", "shingles").repartition("cell").sortWithinPartitions("cell", "id")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Documents are linked if their shingle sets have a similarity of ``similar_percent`` or more.
    Documents with equal shingle sets form one class, and only one member of each class
    is compared with others. A component is named by its smallest doc_id, and only that
    document is kept. Documents without words are linked with nothing. Rows that share a
    doc_id are judged one by one; a null doc_id is kept and linked with nothing.
    """
    signed = cut_lineage(signed_documents(docs))
    prints = ["print_a", "print_b", "n_shingles"]
    usable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = cut_lineage(usable.groupBy(*prints).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")))
    families = cut_lineage(connected_components(close_signatures(sets, similar_percent)))
    groups = connected_components(confirmed_links(families, docs, similar_percent)).withColumnRenamed("id", "_member")

    named = sets.join(groups, F.col("id") == F.col("_member"), "left").select(
        *[F.col(p).alias(f"_{p}") for p in prints], F.coalesce("component", "id").alias("_component")
    )
    same = [F.col(p) == F.col(f"_{p}") for p in prints]
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return signed.join(named, same, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies; all columns stay."""
    extra = near_duplicate_groups(docs, similar_percent).filter(~F.col("kept")).select(F.col("doc_id").alias("_extra_id"))
    return docs.join(extra, docs["doc_id"] == F.col("_extra_id"), "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies in the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
