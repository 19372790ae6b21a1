"""Word-level numpy kernels over Arrow text columns, and the Spark scaffold that runs them.

Texts reach Python as Arrow batches. A batch is cut into runs of whole documents of
about ``RUN_BYTES`` bytes, so the working arrays stay small however many rows a batch
holds; only a single longer document makes a run larger. Words are maximal runs of bytes
other than ASCII white space (0x20, 0x09-0x0D), and every word, line or window is
represented by a 64-bit hash computed with array operations, without a Python object
per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

RUN_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, RUN_BYTES + RUN_BYTES // 4)
        for i, base in enumerate((BASE, INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def counts_between(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each [start, end)."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[end] - total[start]


class Run:
    """Consecutive documents of a batch: their bytes, word spans and hashes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool = False):
        self.data, self.bounds, self.fold_case = data, bounds, fold_case
        self.n_docs = len(bounds) - 1
        self.cuts: np.ndarray | None = None

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; a document's edge also ends a word.

        So does every byte marked in ``cuts``, where a caller splits more finely.
        """
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        if self.cuts is not None:
            edge[:-1] = self.cuts
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def word_docs(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.word_bounds))

    @cached_property
    def _prefix(self) -> np.ndarray:
        codes = (FOLDED_CODES if self.fold_case else BYTE_CODES)[self.data]
        prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_tables(len(codes) + 1)[0][: len(codes)], out=prefix[1:])
        return prefix

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._prefix[end] - self._prefix[start]) * _power_tables(len(self.data) + 1)[1][start]
        return mix(value + (end - start).astype(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(*self.spans)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every ``size``-word window inside one document."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = self.hashes[:n].copy()
        for i in range(1, size):
            value = value * WINDOW_BASE + self.hashes[i : i + n]
        at = np.flatnonzero(self.word_docs[:n] == self.word_docs[size - 1 :])
        return at, mix(value[at])


def runs(texts: pa.Array, fold_case: bool = False) -> Iterator[Run]:
    """Cut a text column into runs of whole documents; null counts as empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts), first + RUN_BYTES // 16)
        low = offsets[first]
        yield Run(data[low : offsets[last]], offsets[first : last + 1] - low, fold_case)
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    flags = np.zeros(len(keys), dtype=bool)
    if len(keys) > 1:
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        flags[order[1:][same]] = True
        flags[order[:-1][same]] = True
    return flags


def release_memory() -> None:
    """Give freed memory back to the system; idle Python workers would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def columns(parts: list[list[np.ndarray]], fields: list[T.StructField]) -> list[pa.Array]:
    """Arrow columns for ``fields`` from the arrays that each run of a batch gave."""
    return [
        pa.array(
            np.concatenate([p[i] for p in parts]) if parts else [], type=to_arrow_type(f.dataType)
        )
        for i, f in enumerate(fields)
    ]


def annotate(
    df: DataFrame,
    text: str,
    keep: list[str] | None,
    fields: list[T.StructField],
    kernel: Callable[[pa.Array], list[pa.Array]],
    prefix: str = "",
) -> DataFrame:
    """Add columns that ``kernel`` computes from the text column, one batch at a time.

    ``keep`` names the columns passed through (default: all). A kept column that has the
    name of a new one is replaced by it; a ``prefix`` for the new names avoids that. There
    is no shuffle.
    """
    fields = [T.StructField(prefix + f.name, f.dataType) for f in fields]
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])
    narrow = df.select(*[f"`{c}`" for c in kept], df[text].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = kernel(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *columns], names=schema.names
            )
        release_memory()

    return narrow.mapInArrow(run, schema)
