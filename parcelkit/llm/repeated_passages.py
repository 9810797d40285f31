"""Remove passages that already stand in an earlier document, or earlier in the same one.

A passage is a window of twenty words. Each window is known by its leading phrase, the four
words of it whose hash is smallest; neighbouring windows mostly share that phrase and travel
together as one piece of text. Pieces go to the shard of their phrase, so equal windows meet
in one shard, whatever documents they come from. Each shard builds a compressed index of its
pieces and streams the pieces through it by backward search, which finds the windows that
occur more than once; of those, only the earliest stays.

What does not need the index is settled before: pieces whose phrase occurs once in the whole
corpus stay at home, and of equal pieces in one block only the earliest travels. A phrase
that very many pieces share would fill one shard, so its windows are spread by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.fm_index import PassageIndex
from parcelkit.llm.words import SPACES, Block, blocks, mix
from parcelkit.sources.tables import read_table

WINDOW_WORDS = 20
PHRASE_WORDS = 4
BLOCK_BYTES = 8 << 20
# Text per shard; the index of a shard this small stays in a processor's cache.
SHARD_BYTES = 4 << 20
# Slots for phrases in the table of repeated phrases. Beyond some 30 GB of text it fills up
# and lets more single phrases through, which costs transport but changes no result.
MOST_SLOTS = 1 << 28
# A phrase of more pieces than this, or than a millionth of all, has its windows spread.
LARGE_GROUP = 20_000
NO_ID = -(2**63)


@dataclass
class Pieces:
    """Runs of words: the document and its text's hash, first word, number of words, and the shared phrase's hash."""

    doc: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    size: np.ndarray
    phrase: np.ndarray

    def some(self, rows: np.ndarray) -> Pieces:
        return Pieces(self.doc[rows], self.tag[rows], self.start[rows], self.size[rows], self.phrase[rows])


def leading_phrases(block: Block, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, place of the leading phrase, hash of that phrase) of every window; equal windows have equal phrases."""
    length = min(PHRASE_WORDS, window)
    place, found = block.grams(length, hashes)
    phrase = np.zeros(len(hashes), np.uint64)
    phrase[place] = found
    # Compared by their upper half, then by place, so that equal phrases give the first one.
    key = np.full(len(hashes), np.iinfo(np.uint64).max)
    key[place] = (found >> np.uint64(32) << np.uint64(32)) | place.astype(np.uint64)
    reach, wanted = 1, window - length + 1
    while reach < wanted:  # the smallest of ``reach`` phrases from each word on
        step = min(reach, wanted - reach)
        key[:-step] = np.minimum(key[:-step], key[step:])
        reach += step
    left = np.repeat(block.first[1:], block.n_words) - np.arange(len(hashes))
    at = np.flatnonzero(left >= window)
    lead = (key[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, lead, phrase[lead]


def heads_of(*columns: np.ndarray) -> np.ndarray:
    """Index of the first row of each run of equal rows."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])


def count_phrases(texts: DataFrame, window: int, slots: int, groups: int) -> DataFrame:
    """(part, slots, large): which slots hold a phrase of several pieces, and each phrase's pieces if many.

    ``slots`` is a bit map of the part's slots; ``large`` holds (hash, pieces) pairs.
    """
    per_group = slots // groups

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch.column(0), SPACES, False, BLOCK_BYTES):
                _, lead, phrase = leading_phrases(block, block.hashes(), window)
                phrase, count = np.unique(phrase[heads_of(lead)], return_counts=True)
                group = (phrase % np.uint64(slots)).astype(np.int64) // per_group
                order = np.argsort(group, kind="stable")
                edges = np.r_[heads_of(group[order]), len(order)]
                rows = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(group[r[0]]) for r in rows], pa.int32()),
                        pa.array([phrase[r].tobytes() for r in rows], pa.binary()),
                        pa.array([count[r].astype(np.int32).tobytes() for r in rows], pa.binary()),
                    ],
                    ["part", "phrase", "count"],
                )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, columns in rows_by_first(batches):
            phrase, count = np.frombuffer(b"".join(columns[0]), np.uint64), np.frombuffer(b"".join(columns[1]), np.int32)
            phrase, place = np.unique(phrase, return_inverse=True)
            count = np.bincount(place, count).astype(np.int64)
            bits = np.zeros(per_group, bool)
            bits[(phrase[count > 1] % np.uint64(slots)).astype(np.int64) - part * per_group] = True
            many = count > LARGE_GROUP
            large = np.stack([phrase[many], count[many].astype(np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()]), pa.array([large.tobytes()])],
                ["part", "slots", "large"],
            )

    counted = texts.select("text").mapInArrow(local, "part int, phrase binary, count binary")
    dealt = counted.repartition(groups, "part").sortWithinPartitions("part")
    return dealt.mapInArrow(total, "part int, slots binary, large binary")


def rows_by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """(value, other columns as lists) for each value of the first column; rows come sorted by it."""
    current, held = None, None
    for batch in batches:
        values = np.asarray(batch.column(0))
        edges = np.r_[heads_of(values), len(values)]
        for low, high in zip(edges[:-1], edges[1:]):
            if held is None or values[low] != current:
                if held is not None:
                    yield int(current), held
                current, held = values[low], [[] for _ in batch.columns[1:]]
            for column, kept in zip(batch.columns[1:], held):
                kept += column.slice(low, high - low).to_pylist()
    if held is not None:
        yield int(current), held


FIELDS = {"doc": np.int64, "tag": np.int64, "start": np.int32, "size": np.int32, "phrase": np.uint32, "words": np.uint32}


def pieces_by_shard(texts: DataFrame, window: int, shards: int, known) -> DataFrame:
    """Pieces that may hold repeated windows, packed into one row per shard and block of texts.

    Windows that repeat an earlier one of the same block are settled here; they travel
    without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.frombuffer(known.value[0], np.uint8)
        large = np.frombuffer(known.value[1], np.uint64)
        n_slots = np.uint64(8 * len(slots))
        for batch in batches:
            docs, tags = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for row, block in blocks(batch.column(2), SPACES, False, BLOCK_BYTES):
                hashes = block.hashes()
                at, lead, phrase = leading_phrases(block, hashes, window)
                slot = phrase % n_slots
                several = (slots[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, lead, phrase = at[several], lead[several], phrase[several]
                place, whole = block.grams(window, hashes)
                content = np.zeros(len(hashes), np.uint64)
                content[place] = whole
                spread = np.isin(phrase, large)
                phrase = np.where(spread, content[at], phrase)
                head = heads_of(np.where(spread, -1 - at, lead))
                last = np.r_[head[1:], len(at)] - 1 if len(head) else head
                text = np.searchsorted(block.first, at[head], "right") - 1
                pieces = Pieces(
                    docs[row + text], tags[row + text], at[head] - block.first[text], at[last] - at[head] + window, phrase[head]
                )
                # First and last window and size tell the whole piece.
                repeated = later_copies(pieces, content[at[head]], content[at[last]])
                yield packed(pieces.some(~repeated), at[head][~repeated], hashes, spans(pieces.some(repeated)), shards)

    return texts.select("doc", "tag", "text").mapInArrow(run, "shard int, " + ", ".join(f"{f} binary" for f in FIELDS))


def later_copies(pieces: Pieces, *content: np.ndarray) -> np.ndarray:
    """Which pieces are equal, in ``content`` and size, to one with a smaller (document, start)."""
    order = np.lexsort((pieces.start, pieces.doc, pieces.size, *content))
    head = heads_of(pieces.size[order], *[c[order] for c in content])
    earliest = np.repeat(order[head], np.diff(np.r_[head, len(order)]))
    later = np.zeros(len(order), bool)
    later[order] = (pieces.doc[order] != pieces.doc[earliest]) | (pieces.start[order] != pieces.start[earliest])
    return later


def spans(pieces: Pieces) -> Pieces:
    """Overlapping and touching pieces of a text joined into longer ones."""
    order = np.lexsort((pieces.start, pieces.tag, pieces.doc))
    own = pieces.some(order)
    end = own.start + own.size
    text = np.cumsum(np.r_[0, (own.doc[1:] != own.doc[:-1]) | (own.tag[1:] != own.tag[:-1])]) if len(order) else order
    reach = np.maximum.accumulate(end + text * (1 << 40)) - text * (1 << 40)
    head = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (own.start[1:] > reach[:-1])]) if len(order) else order
    last = np.r_[head[1:], len(order)] - 1 if len(order) else order
    merged = own.some(head)
    merged.size = reach[last] - merged.start
    return merged


def packed(pieces: Pieces, first: np.ndarray, hashes: np.ndarray, settled: Pieces, shards: int) -> pa.RecordBatch:
    """One row per shard with its pieces and their words, then one with the settled spans."""
    shard = (pieces.phrase % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.r_[heads_of(shard[order]), len(order)]
    rows: list[tuple] = []
    for low, high in zip(edges[:-1], edges[1:]):
        own = order[low:high]
        words = hashes[ranges(first[own], pieces.size[own])]
        rows.append((int(shard[own[0]]), *as_bytes(pieces.some(own)), words.astype(np.uint32).tobytes()))
    if len(settled.doc):
        rows.append((int(settled.doc[0] % shards), *as_bytes(settled), b""))
    columns = list(zip(*rows)) or [()] * (1 + len(FIELDS))
    types = [pa.int32()] + [pa.binary()] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", *FIELDS])


def as_bytes(pieces: Pieces) -> list[bytes]:
    return [getattr(pieces, name).astype(kind).tobytes() for name, kind in FIELDS.items() if name != "words"]


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, … of each range, one range after another."""
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first - before, size)


def repeats_in_shards(packed_pieces: DataFrame, window: int, shards: int) -> DataFrame:
    """(doc, tag, start, size): the spans of words that repeat an earlier window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in rows_by_first(batches):
            with_words = [bool(w) for w in columns[-1]]
            for wanted in (False, True):
                parts = [[c for c, w in zip(column, with_words) if w == wanted] for column in columns]
                arrays = [np.frombuffer(b"".join(p), kind) for p, kind in zip(parts, FIELDS.values())]
                pieces = Pieces(arrays[0], arrays[1], *[a.astype(np.int64) for a in arrays[2:4]], arrays[4])
                for found in map(spans, repeated_in_shard(pieces, arrays[5], window)) if wanted else [pieces]:
                    columns_out = [found.doc, found.tag, found.start, found.size]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns_out], ["doc", "tag", "start", "size"])

    dealt = packed_pieces.repartition(shards, "shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(run, "doc long, tag long, start long, size long")


def repeated_in_shard(pieces: Pieces, words: np.ndarray, window: int) -> list[Pieces]:
    """The words of a shard's pieces that repeat earlier ones: whole pieces, and windows of the others."""
    # Pieces from different blocks may still be equal; one of each goes into the index.
    first = np.cumsum(pieces.size) - pieces.size
    step = (np.arange(len(words)) - np.repeat(first, pieces.size)).astype(np.uint64)
    content = np.add.reduceat(mix(words + (step << np.uint64(32))), first) if len(first) else first
    copies = later_copies(pieces, content)
    # A phrase with a single piece has no window in common with another.
    _, group, n = np.unique(pieces.phrase[~copies], return_inverse=True, return_counts=True)
    met = np.flatnonzero(~copies)[n[group] > 1]
    copied, words, pieces = pieces.some(copies), words[ranges(first[met], pieces.size[met])], pieces.some(met)
    if not len(words):
        return [copied]
    _, number = np.unique(words, return_inverse=True)
    # Each piece is followed by a 0, which no search passes.
    first = np.cumsum(pieces.size + 1) - pieces.size - 1
    text = np.zeros(len(words) + len(first), np.int64)
    text[ranges(first, pieces.size)] = number + 1
    place, same = PassageIndex(text, window).repeated(first, pieces.size - window + 1)
    owner = np.searchsorted(first, place, "right") - 1
    own = pieces.some(owner)
    own.start = own.start + place - first[owner]
    own.size = np.full(len(place), window)
    return [copied, own.some(later_copies(own, same))]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``doc``, its place in the order of documents, and ``tag``, a hash of its text."""
    text: Column = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id"), F.lit(NO_ID)).cast("long").alias("doc"), F.xxhash64(text).alias("tag"), text.alias("text"))


def power_of_two(least: float) -> int:
    return 1 << max(0, int(np.ceil(np.log2(max(least, 1)))))


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(doc, tag, start, size): spans of words to remove from keyed texts; spans of one text may overlap."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = min(power_of_two(n_bytes / (16 * SHARD_BYTES)), 1 << 16)
    slots = min(max(power_of_two(n_bytes / 4), 1 << 16), MOST_SLOTS)
    groups = min(groups, slots // 8)
    # Together the slots are 32 MB at most, and large phrases a million at most.
    rows = count_phrases(texts, window, slots, groups).collect()
    bits = bytearray(slots // 8)
    for r in rows:
        at = r["part"] * (slots // groups // 8)
        bits[at : at + len(r["slots"])] = r["slots"]
    large = np.concatenate([np.frombuffer(r["large"], np.uint64).reshape(2, -1) for r in rows] or [np.empty((2, 0), np.uint64)], axis=1)
    large = large[0][large[1] > n_bytes / 50 / 1_000_000]
    known = spark.sparkContext.broadcast((bytes(bits), np.sort(large).tobytes()))
    shards = max(1, n_bytes // SHARD_BYTES)
    return repeats_in_shards(pieces_by_shard(texts, window, shards, known), window, shards)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) without the words that repeat an earlier passage of ``window`` words.

    Returns doc_id, text, n_words and n_removed. Words are runs of anything but white space;
    ``text`` holds the words that stay, joined by one space. A window repeats an earlier one
    if the same words also start in a document with a smaller doc_id, or further up in the
    same text; what counts are the texts as they come, not what is left of them. Words are
    compared by 32-bit hashes, so two different windows pass for equal only if the hashes of
    all their differing words agree.

    A null text has no words. A null doc_id comes before all others. Rows that share a
    doc_id are not earlier than each other: a passage at the same place in both stays in both.
    Other columns are left out.
    """
    texts = keyed_texts(docs)
    found = repeated_spans(texts, window).groupBy(F.col("doc").alias("_doc"), F.col("tag").alias("_tag"))
    found = found.agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("spans"))
    joined = texts.join(found, (F.col("doc") == F.col("_doc")) & (F.col("tag") == F.col("_tag")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, n_words, n_removed = [], [], []
            spans_of = batch.column(2)
            for row, text in enumerate(batch.column(1)):
                words = text.as_py().encode().split()
                kept, reach = [], 0
                for span in spans_of[row].as_py() or []:
                    if span["start"] > reach:
                        kept += words[reach : span["start"]]
                    reach = max(reach, span["start"] + span["size"])
                kept += words[reach:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                kept_texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept_texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return joined.select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of twenty words from the whole ``documents`` table; texts are told by their digests."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
