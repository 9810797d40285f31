"""Token counts of documents without making their token ids.

In a piece vocabulary whose pieces never continue past the space before a word, the
pieces of one word do not depend on the words around it. Each task therefore cuts every
distinct word of its documents into pieces once, and a document's count is the sum over
its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelkit.sources.tables import read_table

TOKEN_LIMIT = 4096
# Distinct words that a task keeps; beyond that it starts a new table.
WORDS_KEPT = 1_000_000
TEXTS_AT_ONCE = 500

SPACED_WORD = re.compile(" ( *[^ ]*)")


def pre_tokens(text: str) -> list[str]:
    """The words of a text, each with the spaces before it but for one.

    The vocabulary puts a space before the text and reads its own space mark (U+2581)
    as a space. An empty text has no words.
    """
    if not text:
        return []
    text = text.replace("\u2581", " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return SPACED_WORD.findall(" " + text)
    return text.split(" ")


def count_tokens(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``n_bytes`` and ``n_tokens`` of each row's text for a sentencepiece vocabulary.

    A null or empty text has no tokens. Rows are counted one by one, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces: dict[str, int] = {}
        for batch in batches:
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(len(keep)).to_pylist()]
                words = [pre_tokens(t) for t in texts]
                if len(pieces) > WORDS_KEPT:
                    pieces = {}
                new = list(set().union(*words) - pieces.keys())
                # A lone space is one piece; the processor would drop it.
                pieces.update(zip(new, (max(1, len(ids)) for ids in processor.encode(new, num_threads=1))))
                counts = [sum(map(pieces.__getitem__, w)) for w in words]
                sizes = np.array([len(t.encode()) for t in texts], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(sizes), pa.array(counts, pa.int64())], [*keep, "n_bytes", "n_tokens"]
                )

    schema = StructType(docs.select(*keep).schema.fields).add("n_bytes", "long").add("n_tokens", "long")
    return docs.select(*keep, "text").mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every text in ``documents`` and mark those over the limit."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
