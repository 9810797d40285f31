"""Find license notices in texts, word for word and with small changes.

A notice that was copied into a text lies on a diagonal: the distance between a
word's place in the text and in the notice is the same for all its words. Every run
of four words of every text is joined to the runs of the known notices, matches are
counted per diagonal, and neighbouring diagonals, which arise where words were added
or left out, are merged into one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.llm.words import NOT_ALPHANUMERIC, blocks, hash_phrase
from parcelkit.sources.tables import read_table

GRAM_WORDS = 4
# Diagonals this close belong to one copy of a notice.
DIAGONAL_GAP = 5
# Share of a notice's words that a span must hold in matching runs.
LEAST_COVERED = 0.6

# Short phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words or standard notices of common licenses, and the label of each.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]


def word_places(
    docs: DataFrame, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Every run of ``gram_words`` words of every text: doc_id, place of its first word, two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, block in blocks(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                hashes = block.hashes()
                at, gram = block.grams(gram_words, hashes)
                check = block.grams(gram_words, hashes, seed=1)[1]
                owner = block.text_of_word()[at]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner + row)), pa.array(at - block.first[owner]), pa.array(gram.view(np.int64)), pa.array(check.view(np.int64))],
                    ["doc_id", "at", "gram", "check"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, gram long, check long")


def notice_grams(notices: list[tuple[str, str]], gram_words: int = GRAM_WORDS) -> list[tuple]:
    """(gram, check, notice number, place, words of the notice, label) of every run of each notice."""
    rows = []
    for number, (label, text) in enumerate(notices):
        _, block = next(blocks(pa.array([text]), NOT_ALPHANUMERIC, lower=True))
        hashes = block.hashes()
        at, gram = block.grams(gram_words, hashes)
        check = block.grams(gram_words, hashes, seed=1)[1]
        for a, g, c in zip(at.tolist(), gram.view(np.int64).tolist(), check.view(np.int64).tolist()):
            rows.append((g, c, number, a, len(hashes), label))
    return rows


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Spans of known notices: doc_id, label, first_word, last_word, covered (0 to 1).

    ``covered`` is the share of the notice's words inside matching runs; spans below
    ``LEAST_COVERED`` are left out. Runs match when two independent hashes of their
    words agree. Texts that are null, empty or shorter than a run have no spans, and
    repeated rows give the spans of one. ``notices`` is a short list of templates.
    """
    known = docs.sparkSession.createDataFrame(
        notice_grams(NOTICES if notices is None else notices),
        "gram long, check long, notice int, place long, notice_words long, label string",
    )
    hits = (
        word_places(docs)
        .join(F.broadcast(known), ["gram", "check"])
        .select("doc_id", "notice", "label", "notice_words", "place", "at", (F.col("at") - F.col("place")).alias("diagonal"))
    )
    votes = hits.groupBy("doc_id", "notice", "label", "notice_words", "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("low"), F.max("at").alias("high")
    )
    by_diagonal = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DIAGONAL_GAP, F.lit(True))
    copies = votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(by_diagonal))
    spans = copies.groupBy("doc_id", "notice", "label", "notice_words", "copy").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min("low").alias("first_word"),
        (F.max("high") + GRAM_WORDS - 1).alias("last_word"),
    )
    words = F.array_distinct(
        F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.lit(GRAM_WORDS - 1))))
    )
    return spans.select(
        "doc_id", "label", "first_word", "last_word", (F.size(words) / F.col("notice_words")).alias("covered")
    ).filter(F.col("covered") >= LEAST_COVERED)


def find_phrases(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Places where license phrases stand: doc_id, n_words, n_base, first_word, last_word, base_labels.

    One row per row of ``docs``. Places are counted from word 0; they are null, and the
    sorted labels empty, where a text has no phrase.
    """
    known = [(hash_phrase(phrase), label) for phrase, label in (PHRASES if phrases is None else phrases).items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                hashes, owner = block.hashes(), block.text_of_word()
                found: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in known:
                    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        at = at[hashes[at + k] == phrase[k]]
                    at = at[owner[at] == owner[at + len(phrase) - 1]] if len(at) else at
                    for place in at.tolist():
                        text = int(owner[place])
                        found.setdefault(text, []).append((place - int(block.first[text]), label))
                hits = [found.get(i, []) for i in range(block.n_texts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, block.n_texts),
                        pa.array(block.n_words.astype(np.int64)),
                        pa.array([len(h) for h in hits], pa.int64()),
                        pa.array([min(h)[0] if h else None for h in hits], pa.int64()),
                        pa.array([max(h)[0] if h else None for h in hits], pa.int64()),
                        pa.array([sorted({label for _, label in h}) for h in hits], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"],
                )

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def label_licenses(docs: DataFrame) -> DataFrame:
    """The license labels of each document, from phrases and from whole notices, with a score.

    The score is 1 where a phrase names the license, else the best share of a notice
    that was found, else 0.
    """
    spans = find_notices(docs).groupBy(F.col("doc_id").alias("_span_id")).agg(
        F.collect_set("label").alias("found"), F.max("covered").alias("covered")
    )
    joined = find_phrases(docs).join(spans, F.col("doc_id") == F.col("_span_id"), "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that its text names or quotes."""
    return label_licenses(read_table(spark, data_dir, "documents"))
