"""Format conversations for training so that the text can always be read back.

A turn is written between control strings. If a text holds such strings itself, the
written turn would be read back as something else; each turn is therefore parsed again
right after it is written and, if it differs from its source, written anew with the
conflicting parts escaped. Turns are formatted one by one, so a very long conversation
is never held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of formatted text; null if it is not made of whole turns."""
    turns, place = [], 0
    while place < len(formatted):
        line = formatted.find("\n", place)
        end = formatted.find(END + "\n", line + 1)
        if not formatted.startswith(START, place) or line < 0 or end < 0:
            return None
        turns.append((unquote(formatted[place + len(START) : line]), unescape(formatted[line + 1 : end])))
        place = end + len(END) + 1
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """(formatted turn, start and end of its text), the plainest form that reads back unchanged."""
    for name, body in ((role, text), (role, escape(text)), (quote(role), escape(text))):
        formatted = f"{START}{name}\n{body}{END}\n"
        if START not in body and END not in body and parse(formatted) == [(role, text)]:
            start = len(START) + len(name) + 1
            return formatted, start, start + len(body)
    raise ValueError(f"turn of role {role!r} does not survive formatting")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted row per row of ``turns`` (conv_id, turn, role, text).

    The formatted conversation is its rows put together in the order of ``turn``.
    ``loss_start`` and ``loss_end`` mark the part of the row to learn from: the text of an
    assistant turn, or nothing. A null text or role is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                formatted, start, end = format_turn(role or "", text or "")
                out.append((formatted, start, end if role == LEARNED_ROLE else start))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32()))]],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    schema = "conv_id long, turn long, formatted string, loss_start int, loss_end int"
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold: turns and learned text, as counts and digests.

    Rows with an equal ``turn`` follow each other in the order of their text. Each
    conversation is read as a stream, row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state, done = None, None, []
        for batch in batches:
            for conv_id, _, text, low, high in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(finished(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[low:high])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if state is not None:
            last = finished(current, state)
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return ordered.select("conv_id", "turn", "formatted", "loss_start", "loss_end").mapInArrow(run, schema)


def finished(conv_id: int | None, state: list) -> tuple:
    return conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
