"""Packing tokenized documents into training windows by minimum bin slack.

Documents longer than a window are cut into full windows and a rest. The rests and the
shorter documents are then combined so that each window is filled as closely as possible:
take the longest piece left, and fill the space beside it with the multiset of lengths
whose sum comes nearest to it, found by a subset-sum dynamic program over bitsets and read
back from its steps (the minimum-bin-slack heuristic of Gupta and Ho, 1999, with the
longest piece fixed).

Only lengths matter for this, so the search runs on a histogram with at most ``window``
entries, and a found combination is repeated as often as its lengths allow. Pieces then
get their place from their rank among the pieces of equal length.

Null and empty texts have one token, the end mark. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.llm.bpe import WordTable, default_tokenizer, read_tokenizer
from dealmart.llm.ranks import with_ranks
from dealmart.llm.words import release_memory, runs
from dealmart.session import cut_lineage

WINDOW = 4096
END_ID = 2


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize every document, add the end mark, and cut it into pieces of a window at most.

    Returns doc_id, start, length, ids_crc32 (of the little-endian 32-bit ids), doc_tokens
    and, unless ``with_ids`` is false, the ids themselves.
    """
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", token_ids array<int>" if with_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(tokenizer_json)
        for batch in batches:
            row = 0
            for run in runs(batch.column(1)):
                ids, ends = table.encode(run)
                size = np.diff(ends) + 1
                whole = np.insert(ids, ends[1:], end_id).astype("<i4")
                first = np.cumsum(size) - size
                pieces = -(-size // window)
                doc = np.repeat(np.arange(run.n_docs), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(size[doc] - start, window)
                low = first[doc] + start
                data = memoryview(whole.tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(low.tolist(), (low + length).tolist())]
                columns = [
                    batch.column(0).take(pa.array(doc + row)),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc, size[doc])),
                ]
                if with_ids:
                    bounds = pa.array(np.concatenate(([0], np.cumsum(length))).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(whole)))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "token_ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])
                row += run.n_docs
        del table
        release_memory()

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def fill(space: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths whose sum is nearest to ``space`` from below."""
    reach, steps = 1, []
    mask = (1 << (space + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], space // length)
        size = 1
        while left:
            n = min(size, left)
            steps.append((reach, length, n))
            reach = (reach | reach << (length * n)) & mask
            left -= n
            size *= 2
        if reach >> space:
            break
    total, used = reach.bit_length() - 1, {}
    for before, length, n in reversed(steps):
        if not before >> total & 1:
            total -= length * n
            used[length] = used.get(length, 0) + n
    return used


def plan_windows(histogram: dict[int, int], window: int) -> np.ndarray:
    """Places for every piece: rows of length, first rank, pieces per window, first window, offset.

    Rows are ordered by length and first rank.
    """
    counts = {k: n for k, n in histogram.items() if n}
    next_rank = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = fill(window - longest, {k: n for k, n in counts.items() if n and k <= window - longest})
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, next_rank[length], n, sequence, offset))
            next_rank[length] += n * times
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, window: int = WINDOW, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``window``.

    ``order`` names columns that tell the pieces apart. ``pieces`` is read several times;
    pass a stored or checkpointed one. The plan has a bounded number of rows, whatever the
    number of pieces, because it depends only on the histogram of lengths.
    """
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_windows(histogram, window)
    keys = plan[:, 0] << 48 | plan[:, 1]
    ranked = with_ranks(pieces, "length", list(order), "__rank")
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "__rank"))
            _, first, per_window, sequence, offset = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            at = rank - first
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(batch.schema.get_field_index(c)) for c in names),
                    pa.array(sequence + at // per_window),
                    pa.array(offset + at % per_window * length),
                ],
                names=[*names, "sequence_id", "offset"],
            )

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The packing plan of a document table: one row per piece, without the ids."""
    model = read_tokenizer(tokenizer or default_tokenizer())
    return pack(cut_lineage(token_pieces(docs, model, with_ids=False)))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
