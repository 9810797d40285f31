"""Operators that judge texts one by one, against plain Python over the same rows."""

import os
import re

import pytest
from llm.helpers import SCHEMA, odd_documents, prose

from parcelkit.llm import decontamination, licenses, privacy, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_contamination_counts_words_inside_windows(spark):
    item = prose(7, 25)
    words = item.split()
    docs = odd_documents(
        spark,
        [
            "before " + item.upper() + " after",
            " ".join(words[3:13]) + "! " + " ".join(words[4:14]),
            " ".join(words[3:12]),  # one word short of a window
            "x Short, item x short ITEM",
            prose(8, 2500) + " " + " ".join(words[:12]) + " " + prose(9, 40),
        ],
    )
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (2, "short item"), (3, None), (4, "!?"), (None, prose(8, 12)), (12, item)],
        "item_id long, text string",
    )
    windows = {}
    for item_id, text in ((1, item), (2, "short item"), (12, item)):
        w = ALPHANUMERIC.findall(text)
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item_id))
    unnamed = prose(8, 12).split()  # this item has no id, but its windows count
    for i in range(3):
        windows.setdefault(tuple(unnamed[i : i + 10]), set())
    got = by_id(decontamination.find_contamination(docs, benchmark))
    for doc_id, text in texts_of(docs).items():
        w, hit, items = ALPHANUMERIC.findall(text.translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                found = windows.get(tuple(w[i : i + n]))
                if found is not None:
                    hit.update(range(i, i + n))
                    items |= found
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(w), len(hit), sorted(items)), doc_id
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if not r["n_hit"]}


def test_contamination_without_benchmark_or_documents(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r["n_hit"] == 0 for r in decontamination.find_contamination(docs, none).collect())
    assert decontamination.find_contamination(docs.limit(0), none).count() == 0


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES[0][1]
    changed = notice.replace("free of charge", "at no cost at all").replace("copy,", "")
    docs = odd_documents(
        spark,
        ["Under the MIT License. under the mit, license", "a " * 50 + notice, changed, "CC-BY-NC", notice[:60], "cc by", "nc"],
    )
    got = by_id(licenses.label_licenses(docs))
    for doc_id, text in texts_of(docs).items():
        words = ALPHANUMERIC.findall(text.translate(LOWER))
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert 0 <= row["score"] <= 1
    assert [got[i]["labels"] for i in range(9, 16)] == ["mit", "mit", "mit", "cc-by-nc", "", "", ""]
    assert got[10]["score"] == 1.0 and got[10]["base_labels"] == ""


def test_entities_match_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = re.compile(r"\D")
    right = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 13 <= len(digits.sub("", t)) <= 19 and privacy.passes_luhn(digits.sub("", t)),
        "phone": lambda t: 9 <= len(digits.sub("", t)) <= 15,
    }
    # Made-up addresses and numbers, some of them broken on purpose.
    texts = [
        "a@b.c@d.e @x.y z@w q.r@s-t.u.v..w",
        "1.2.3.4.5 256.1.1.1 001.002.003.004 1.2.3 9.9.9.9",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5",
        "+1 (656) 555-6669. +12 +1234567890123456 ++44 20 7946 0958-",
        "漢字 é@é.com user@mail.example.com 漢",
        "",
    ]
    for text in texts:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if right[k](m.group())]
        assert privacy.find_entities(text) == want, text
    assert privacy.find_entities("a" * 300_000 + "1" * 300_000) == []


def test_words_that_disclose_an_entity_are_found(spark):
    # Made up: one person's nickname stands only beside their address, in texts that differ.
    told = [f"{prose(i, 30)} write to zanzibo at jo@example.org {prose(100 + i, 20)}" for i in range(4)]
    plain = [prose(200 + i, 40) + " write to at" for i in range(12)]
    docs = odd_documents(spark, told + plain)
    got = by_id(privacy.find_private_spans(docs))
    texts = texts_of(docs)
    for doc_id in range(9, 13):
        terms = [texts[doc_id][s["start"] : s["end"]] for s in got[doc_id]["spans"] if s["kind"] == privacy.TERM]
        assert terms == ["zanzibo"]
    assert all(not got[i]["spans"] for i in texts if i not in range(9, 13))
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns
    after = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert "write to [term] at [email]" in after[9]
    assert after[0] is None and after[5] == texts[5]


@pytest.mark.parametrize("broadcast_words", [1_000_000, 0])
def test_disclosing_words_go_wherever_they_stand(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(privacy, "BROADCAST_WORDS", broadcast_words)
    # Made up: a nickname far from the address in two texts, after a letter of two bytes, and twice in one of them.
    told = [f"é {prose(i, 60)} zanzibo {prose(20 + i, 60)} jo@example.org" for i in range(2)]
    told[1] += " Zanzibo"
    copies = [f"{prose(40, 90)} quuxly {prose(41, 90)} al@example.org {i}" for i in range(3)]
    plain = [f"é {prose(200 + i, 80)}" for i in range(300)]
    texts = [*told, *copies, *plain]
    # Two rows share an id, one has none.
    ids = [7, 7, None, *range(10, 10 + len(texts) - 3)]
    docs = spark.createDataFrame([(i, t, "en", "", 0, "", k) for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)
    rows = privacy.sanitise(docs).collect()
    after = {r["key"]: r["text"] for r in rows}
    assert len(rows) == len(texts)
    assert after[0] == told[0].replace("zanzibo", "[term]").replace("jo@example.org", "[email]")
    assert after[1] == told[1].replace("zanzibo", "[term]").replace("jo@example.org", "[email]").replace("Zanzibo", "[term]")
    assert [after[k] for k in (2, 3, 4)] == [t.replace("al@example.org", "[email]") for t in copies]
    assert all(after[k] == texts[k] for k in range(5, len(texts)))


def test_token_counts_match_the_tokenizer(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["a  b", " a", "a ", "  ", " ", "▁a▁▁b", "x\n\n y\t z", "</s> <s>", "word" * 500]
    docs = odd_documents(spark, texts)
    with open(path, "rb") as f:
        got = by_id(token_counts.count_tokens(docs, f.read()))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for doc_id, text in texts_of(docs).items():
        assert (got[doc_id]["n_tokens"], got[doc_id]["n_bytes"]) == (len(processor.encode(text)), len(text.encode())), text
