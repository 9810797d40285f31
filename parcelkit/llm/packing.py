"""Best-fit packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing puts the longest piece first and always into the open sequence
with the least room that still holds it. Lengths are whole numbers up to the
sequence length, so the outcome depends only on how many pieces have each length.
The packer therefore works on that histogram, at most one row per length whatever
the size of the corpus, and moves whole ranges of equal sequences at a time. Spark
numbers the pieces of each length and looks their place up in the finished plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.numbering import number_within
from parcelkit.session import cut_lineage
from parcelkit.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
SPECIAL = "<|endoftext|>"
SPECIAL_ID = 50256
# White space without a break from this length on is more than the fast tokenizer's pattern search can take.
LONG_BLANK = 50_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree.

    Leaf r holds the ranges (first sequence, how many) with room for exactly r tokens;
    an inner node tells whether any leaf below it holds a range. The tightest fit for a
    length is found on one path up and one path down the tree.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.size)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        node = self.size + room
        self.filled[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._refresh(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        self._refresh(room)
        return taken

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that an open sequence has."""
        node = self.size + length
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing on a histogram {length: pieces}.

    Returns rows (length, first piece, pieces, pieces per sequence, first sequence,
    offset): the pieces of one length, by number, that fill a range of sequences in
    the same way. A length adds at most three ranges, so the plan has a few rows per
    distinct length.
    """
    plan, open_sequences, sequences = [], OpenSequences(capacity), 0
    for length in sorted(histogram, reverse=True):
        placed, left = 0, histogram[length]
        while left:
            room = open_sequences.tightest(length)
            if room is None:
                room, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            else:
                first, count = open_sequences.take(room)
            per_sequence = room // length
            full = min(count, left // per_sequence)
            if full:
                plan.append((length, placed, full * per_sequence, per_sequence, first, capacity - room))
                open_sequences.add(room - per_sequence * length, first, full)
                placed, left = placed + full * per_sequence, left - full * per_sequence
            if full < count and left:  # the last pieces fill one more sequence in part
                plan.append((length, placed, left, left, first + full, capacity - room))
                open_sequences.add(room - left * length, first + full, 1)
                placed, left, full = placed + left, 0, full + 1
            open_sequences.add(room, first + full, count - full)
    return plan


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter."""
    if total <= capacity:
        return [(0, total)]
    head = total % capacity
    return [(0, head)] * bool(head) + [(s, capacity) for s in range(head, total, capacity)]


def byte_pair_encoder(tokenizer_dir: str):
    """Encode text to ids as the ``byte_bpe_50k`` vocabulary does.

    The string of the special token inside a text becomes its id, the default of the
    vocabulary's JSON form.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID}
    )
    patient = cache(lambda: Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))

    def encode(text: str) -> list[int]:
        if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
            return patient().encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all") if SPECIAL in text else encoding.encode_ordinary(text)

    return encode


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_LENGTH, with_ids: bool = False
) -> DataFrame:
    """One row per piece of each document: where it starts, its length and the checksum of its ids.

    A document is its token ids and the end mark; a null text is empty and still has
    the mark. ``with_ids`` adds the ids themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                out: list[tuple] = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start : start + length]
                        out.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), own))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([o[5].astype(np.int32) for o in out], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0, and there are as many as best-fit decreasing
    over all pieces needs. Repeated rows are packed one by one; an empty input gives
    an empty result. ``pieces`` is read three times, so pass a stored table.
    """
    spark = pieces.sparkSession
    # At most ``capacity`` rows, whatever the size of the corpus.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packing(histogram, capacity),
        "_length long, _first long, _pieces long, _per long, _sequence long, _offset long",
    )
    numbered = number_within(pieces, "length", "doc_id", "_number", sum(histogram.values()))
    step = F.col("_number") - F.col("_first")
    return numbered.join(
        F.broadcast(plan),
        (F.col("length") == F.col("_length")) & step.between(F.lit(0), F.col("_pieces") - 1),
    ).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(step / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + (step % F.col("_per")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(cut_lineage(tokenized_pieces(docs, folder, capacity)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
