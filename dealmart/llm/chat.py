r"""Chat transcripts as training text, checked by reading them back.

A turn is written as ``### role: `` text ``\n</turn>\n``; a conversation is its turns in
order. The parser below reads that grammar: three or more ``#`` and ``</turn>`` are structure unless a
backslash stands before them, and one backslash before them is dropped. Every turn is
rendered as it is and parsed again; if the parser does not give back exactly the source,
as when a text quotes these marks, a backslash is put before each mark in it, which always
reads back.

Null roles and texts count as empty. Turns with equal numbers are ordered by role, then
text; repeated rows are repeated turns. The loss mask covers what the assistant says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = r"(#{3,}|</turn>)"
TURN = re.compile(r"### ([^\s:]*): (.*?)\n</turn>\n", re.S)
BARE_MARK = re.compile(r"(?<![\\#])" + MARK)
END = "\n</turn>\n"


def escape(text: str) -> str:
    return re.sub(MARK, r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\" + MARK, r"\1", text)


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The turns of a rendered text, or None where it does not follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        if not (m := TURN.match(rendered, at)) or BARE_MARK.search(m[2]):
            return None
        turns.append((unquote(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text begins and how long it is there."""
    head = f"### {quote(role)}: "
    for body in (text, escape(text)):
        if parse(whole := head + body + END) == [(role, text)]:
            return whole, len(head), len(body)
    raise ValueError(f"turn does not read back: {role!r}, {text[:80]!r}")


def format_turns(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render every turn: adds ``rendered``, ``loss_start`` and ``loss_length``.

    The span, in code points of the rendered turn, is what a model learns from; it is empty
    for roles other than ``learn_from``. Needs conv_id, turn, role and text. No shuffle.
    """
    schema = turns.select("conv_id", "turn").schema.add("rendered", "string").add("loss_start", "integer").add("loss_length", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                whole, start, length = render(role or "", text or "")
                rows.append((whole, start, length if role in learn_from else 0))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=schema.names)

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests per conversation of the turns and learned texts, parsed from rendered turns.

    Turns are sorted by conversation and streamed, so that a conversation of any length
    needs only the memory of one batch.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close() -> None:
            if state:
                n, turns, chars, loss, size = state
                done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))

        for batch in batches:
            for conv, rendered, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, sha256(), 0, sha256(), 0]
                for role, text in parse(rendered):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(rendered[start : start + length])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(rendered)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=arrow)
            done = []
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=arrow)

    arrow = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return ordered.select(F.col("conv_id").cast("long"), "rendered", "loss_start", "loss_length").mapInArrow(run, schema)
