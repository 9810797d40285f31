"""Small tables for the tests of the corpus operators. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, key long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_documents(spark, extra=()):
    """Nulls, an empty text, blanks, a repeated row, equal texts, a long text and clashing column names."""
    texts = [None, "", " \n\t ", "one", "one", prose(1, 60), prose(1, 60), prose(2, 4000), "é ü 漢字 \x00 ok", *extra]
    rows = [(i, t, None if i % 3 == 0 else "en", None, None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
