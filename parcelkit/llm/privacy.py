"""Find personal data, and the words that would give it away after it is removed.

Fixed patterns find addresses and numbers. A word can still reveal such an entity: if
nearly every document with the word also has the entity, reading the word is as good as
reading the entity. How much a word discloses is the share of the entity's information
content that the word carries, estimated from co-occurrence in the documents of the whole
corpus. Words above a threshold are removed wherever they stand, in every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm.words import SPACES, Block, blocks, merge_counts, mix
from parcelkit.session import cut_lineage
from parcelkit.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
# Share of an entity's information content from which a word discloses it.
DISCLOSURE = 0.9
# Weight of the prior that a word says nothing about an entity, in documents.
PRIOR = 0.5
# Hashes by which copies of a text are told from other texts.
SKETCHES = 4
# Up to so many disclosing words are sent to every task; more are joined to the texts that have them.
BROADCAST_WORDS = 1_000_000

# Word counts that a task holds before it passes them on.
WORDS_HELD = 1_500_000

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A failed try from the start of a run of digits fails from inside it too, so only the start is tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each match, by kind and start; positions are code points.

    Takes time in proportion to the text, however long its words and numbers are.
    """
    found = []
    last = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def entity_key(text: str, kind: str, start: int, end: int) -> str:
    """One spelling per entity: lower case for addresses, digits alone for numbers."""
    value = text[start:end]
    return f"{kind}:{value.lower() if kind in ('email', 'ip') else NOT_DIGIT.sub('', value)}"


def word_places(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word within its text, in code points."""
    chars = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
    before = chars[block.offsets[:-1]][block.text_of_word()]
    return chars[block.start] - before, chars[block.end] - before


def outside_entities(block: Block, places: tuple[np.ndarray, np.ndarray], found: list[list]) -> np.ndarray:
    """Whether each word overlaps none of the entities ``found`` in its text."""
    outside = np.ones(len(block.start), bool)
    for i, entities in enumerate(found):
        low, high = block.first[i], block.first[i + 1]
        for _, start, end in entities:
            first = np.searchsorted(places[1][low:high], start, "right")
            outside[low + first : low + np.searchsorted(places[0][low:high], end)] = False
    return outside


def documents_with_entities(docs: DataFrame) -> DataFrame:
    """Distinct entities and words (hashes) of each text with an entity, and its sketches.

    Copies of a text, even edited ones, agree in nearly all sketches; other texts in none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(0), SPACES, lower=True):
                texts = [t or "" for t in batch.column(0).slice(row, block.n_texts).to_pylist()]
                found = [find_entities(text) for text in texts]
                hashes = block.hashes()
                outside = outside_entities(block, word_places(block), found)
                at, runs = block.grams(3, hashes)
                entities, words, sketches = [], [], []
                for i in (i for i, own in enumerate(found) if own):
                    low, high = block.first[i], block.first[i + 1]
                    a, b = np.searchsorted(at, [low, high])
                    parts = runs[a:b] if b > a else hashes[low:high]
                    entities.append(sorted({entity_key(texts[i], *entity) for entity in found[i]}))
                    words.append(np.unique(hashes[low:high][outside[low:high]]).view(np.int64))
                    sketches.append([int(mix(parts ^ np.uint64(k)).min().view(np.int64)) for k in range(SKETCHES)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(entities, pa.list_(pa.string())),
                        pa.array(words, pa.list_(pa.int64())),
                        *(pa.array([s[k] for s in sketches], pa.int64()) for k in range(SKETCHES)),
                    ],
                    ["entities", "words", *SKETCH_NAMES],
                )

    schema = "entities array<string>, words array<long>, " + ", ".join(f"{name} long" for name in SKETCH_NAMES)
    found = docs.select("text").mapInArrow(run, schema)
    hashed = F.transform("entities", lambda e: F.xxhash64(e))
    return found.select(F.monotonically_increasing_id().alias("row"), hashed.alias("entities"), "words", *SKETCH_NAMES)


SKETCH_NAMES = [f"sketch_{k}" for k in range(SKETCHES)]
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def word_documents(docs: DataFrame) -> DataFrame:
    """In how many texts each word stands (word hash, n_docs), over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for _, block in blocks(batch.column(0), SPACES, lower=True):
                hashes, owner = block.hashes(), block.text_of_word()
                order = np.lexsort((owner, hashes))
                h, o = hashes[order], owner[order]
                new = np.r_[True, (h[1:] != h[:-1]) | (o[1:] != o[:-1])] if len(h) else np.empty(0, bool)
                own = merge_counts([h[new]], [np.ones(int(new.sum()), np.int64)])
                keys.append(own[0])
                counts.append(own[1])
                held += len(own[0])
                if held > WORDS_HELD:
                    yield counts_batch(*merge_counts(keys, counts))
                    keys, counts, held = [], [], 0
        yield counts_batch(*merge_counts(keys, counts))

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n_docs"))


def counts_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])


def disclosing_words(docs: DataFrame) -> DataFrame:
    """The hashes of the words that give an entity away (word).

    Disclosure is pmi(word; entity) / information(entity): 1 if the word stands in no
    document without the entity, 0 if the two are independent. How likely the entity is
    in a document with the word is judged from the documents other than the one at hand,
    with a small prior for independence; copies of one text are no further evidence. So a
    word that meets an entity in one text only says nothing, and such pairs are not built.
    """
    found = cut_lineage(documents_with_entities(docs))
    owned = found.select("row", F.explode("entities").alias("entity"), *SKETCH_NAMES)
    different = owned
    for name in SKETCH_NAMES:  # of the texts that agree in a sketch, one stays
        rest = [c for c in ("row", *SKETCH_NAMES) if c != name]
        one = different.groupBy("entity", name).agg(F.min(F.struct(*rest)).alias("_one"))
        different = one.select("entity", name, "_one.*")
    different = cut_lineage(different.select("entity", "row"))
    repeated = different.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("entity")
    counts = owned.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).join(repeated, "entity")

    marked = owned.select("row", "entity").join(repeated, "entity").join(
        different.withColumn("different", F.lit(1)), ["entity", "row"], "left"
    )
    pairs = (
        marked.join(found.select("row", "words"), "row")
        .select("entity", "different", F.explode("words").alias("word"))
        .groupBy("entity", "word")
        .agg(F.count(F.lit(1)).alias("together"), F.sum("different").alias("texts"))
        .filter("texts > 1")
    )
    measured = pairs.join(counts, "entity").join(word_documents(docs), "word")
    usual = F.col("n_entity") / F.lit(float(max(docs.count(), 1)))
    others = F.col("texts") - 1
    share = F.col("together") / F.greatest("n_docs", "together")
    likely = (share * others + PRIOR * usual) / (others + PRIOR)
    return measured.filter((usual < 1) & (F.log(likely / usual) >= -DISCLOSURE * F.log(usual))).select("word").distinct()


def with_disclosing_words(docs: DataFrame) -> tuple[DataFrame, Callable[[pa.RecordBatch], np.ndarray]]:
    """``docs``, and what gives a task the sorted hashes of the words to remove from a batch of them.

    If the words are too many to be sent to every task, ``docs`` gets a last column with
    those that stand in each text.
    """
    words = cut_lineage(disclosing_words(docs))
    if words.count() <= BROADCAST_WORDS:
        every = np.sort(np.array([r["word"] for r in words.collect()], np.int64).view(np.uint64))
        sent = docs.sparkSession.sparkContext.broadcast(every)
        return docs, lambda batch: sent.value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), SPACES, lower=True):
                print_of_text = batch.column(0).slice(row, block.n_texts).to_numpy()
                own = pa.array(print_of_text[block.text_of_word()])
                yield pa.RecordBatch.from_arrays([own, pa.array(block.hashes().view(np.int64))], ["_print", "word"])

    printed = docs.select(F.xxhash64("text").alias("_print"), "text").mapInArrow(run, "_print long, word long")
    per_text = printed.join(words, "word").groupBy("_print").agg(F.collect_set("word").alias("_words"))
    joined = docs.join(per_text, F.xxhash64(docs["text"]) == F.col("_print"), "left").select(*[docs[c] for c in docs.columns], "_words")
    return joined, lambda batch: np.unique(batch.column(batch.num_columns - 1).flatten().to_numpy()).view(np.uint64)


def spans_of_texts(texts: pa.Array, words: np.ndarray) -> Iterator[list[dict]]:
    """The spans to remove from each text: its entities, then the places of the ``words`` (sorted hashes)."""
    words = np.sort(words)
    for row, block in blocks(texts, SPACES, lower=True):
        found = [find_entities(text or "") for text in texts.slice(row, block.n_texts).to_pylist()]
        if len(words):
            hashes, owner, places = block.hashes(), block.text_of_word(), word_places(block)
            hit = words[np.minimum(np.searchsorted(words, hashes), len(words) - 1)] == hashes
            for at in np.flatnonzero(hit & outside_entities(block, places, found)):
                found[owner[at]].append((TERM, int(places[0][at]), int(places[1][at])))
        for own in found:
            yield [{"kind": kind, "start": start, "end": end} for kind, start, end in own]


def find_private_spans(docs: DataFrame) -> DataFrame:
    """All spans to remove per row: doc_id, spans (kind, start, end), sorted by kind and start.

    Kinds come in the order of ``KINDS``, then ``term`` for disclosing words. A null or
    empty text has no spans.
    """
    texts, words_for = with_disclosing_words(docs.select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(spans_of_texts(batch.column(1), words_for(batch)), SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    return texts.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact(text: str | None, spans) -> str | None:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    if text is None or spans is None or not len(spans):
        return text
    out, last = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(out) + text[last:]


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced in ``text``; other columns stay."""
    texts, words_for = with_disclosing_words(docs)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[: len(names)]
            text = columns[names.index("text")]
            clean = [redact(t, s) for t, s in zip(text.to_pylist(), spans_of_texts(text, words_for(batch)))]
            columns[names.index("text")] = pa.array(clean, text.type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(run, docs.schema)


def spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing words in every text of ``documents``."""
    found = find_private_spans(read_table(spark, data_dir, "documents"))
    counts = [spans_of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans")
    )
