"""Line-first text cleaning: judge every line, drop the bad ones, then judge what is left.

A line that holds a word fails when it

- has a symbol of ``#*$%&|<>`` for every five words or fewer (markup debris, menus with
  separators),
- is shouted: three words or more, mostly capital letters,
- repeats an earlier line of its document, or holds a phrase of page furniture,
- is boilerplate: a line of few words that many documents share (``shared_lines``),
- runs on for many words without any sentence punctuation (word lists, menus),
- is one of three or more short lines in a row without punctuation at their ends (menus with
  an entry a line); a heading, also one with a subtitle, stands.

A document is rejected when the failed lines hold more than ``max_removed`` of its word
characters, or by the base rules: fewer than ``min_words`` words, or more than half of
its words inside 3-word windows that occur twice or more. All counts and both rules read
the whole text; ``clean_text`` is the text without its failed lines.

Null and empty texts have no words and are rejected. Every repeated row is judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealmart.llm.words import Run, annotate, columns, counts_between, mix, release_memory, repeated, runs

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIELDS = [
    *(T.StructField(c, T.LongType()) for c in COUNTS),
    T.StructField("removed_chars", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
]
CLEAN_TEXT = T.StructField("clean_text", T.StringType())

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
# The last byte of U+3002, the ideographic full stop, stands for that mark.
SENTENCE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\x82", np.uint8))
LINE_END = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"')", np.uint8))
SHORT_LINE = 5  # words of a menu entry at most
MENU_LINES = 3
SHARED_WORDS = 20  # words of a boilerplate line at most
NO_LINES = np.zeros(0, np.uint64)
# Phrases of page furniture; a line that holds one fails.
FURNITURE = (b"ll rights reserved", b"rivacy policy", b"e use cookies", b"ccept cookies", b"kip to content")


def _furniture(data: bytes) -> list[int]:
    found = []
    for phrase in FURNITURE:
        at = data.find(phrase)
        while at >= 0:
            found.append(at)
            at = data.find(phrase, at + 1)
    return found


def without(run: Run, first: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The texts of a run without the lines [first, stop), which include their line feeds."""
    change = np.zeros(len(run.data) + 1, np.int8)
    change[first] += 1
    change[stop] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    # Where the last line of a text goes, so does the line feed that led to it.
    ends = stop[np.isin(stop, run.bounds)]
    ends = ends[run.data[ends - 1] != 0x0A]
    left = np.flatnonzero(keep)
    at = np.searchsorted(left, ends)
    begins = run.bounds[np.searchsorted(run.bounds, ends) - 1]
    keep[left[at[at > np.searchsorted(left, begins)] - 1]] = False
    offsets = np.concatenate(([0], np.cumsum(keep)))[run.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(run.n_docs, pa.py_buffer(offsets), pa.py_buffer(run.data[keep]))


def lines(run: Run) -> tuple[np.ndarray, ...]:
    """Lines that hold a word: first byte, end with and without line feed, first word, words, document."""
    data, bounds, start = run.data, run.bounds, run.spans[0]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[bounds] = True
    edges[1:][data == 0x0A] = True
    edges[len(data)] = True
    edges = np.flatnonzero(edges)
    first, stop, last = edges[:-1], edges[1:], edges[1:].copy()
    last -= data[last - 1] == 0x0A if len(last) else 0
    word = np.searchsorted(start, first)
    words = np.searchsorted(start, last) - word
    full = words > 0
    first, stop, last, word, words = (x[full] for x in (first, stop, last, word, words))
    return first, stop, last, word, words, np.searchsorted(bounds, first, "right") - 1


def line_hashes(run: Run, word: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of lines without the white space around them."""
    start, end = run.spans
    return run.hash_spans(start[word], end[word + words - 1])


def menus(run: Run, word: np.ndarray, words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which lines belong to a run of short lines without punctuation at their ends."""
    if not len(word):
        return np.zeros(0, dtype=bool)
    end = run.spans[1][word + words - 1]
    # Other marks than ASCII: dashes, quotes, dots and full-width forms take three bytes.
    lead, second = run.data[np.maximum(end - 3, 0)], run.data[np.maximum(end - 2, 0)]
    mark = ((lead == 0xE2) | (lead == 0xE3)) & (second == 0x80) | (lead == 0xEF) & (second == 0xBC)
    short = (words <= SHORT_LINE) & ~LINE_END[run.data[end - 1]] & ~mark
    begins = np.flatnonzero(np.concatenate(([True], (short[1:] != short[:-1]) | (doc[1:] != doc[:-1]))))
    sizes = np.diff(np.concatenate((begins, [len(short)])))
    return short & np.repeat(sizes >= MENU_LINES, sizes)


def shared_lines(docs: DataFrame, text: str = "text", least: int = 10, share: float = 1e-5) -> np.ndarray:
    """Hashes of lines that at least ``least`` documents and this share of all have in common.

    Copies of a text are no boilerplate, so what counts is how many different texts a line
    stands beside: equal documents count once, and edited copies are told by a min-hash of
    the longest line. With n documents for each min-hash a line has (sum n)^2 / sum n^2 texts,
    close to one where most are copies. The longest line itself never counts. ``share``
    bounds the result, which goes to every task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0)):
                first, _, last, word, words, doc = lines(run)
                if not len(doc):
                    continue
                order = np.lexsort((last - first, doc))
                longest = np.zeros(len(doc), dtype=bool)
                longest[order[np.concatenate((doc[order][1:] != doc[order][:-1], [True]))]] = True
                at, windows = run.windows(3)
                line = np.repeat(np.arange(len(doc)), words)
                inner = longest[line[at]] & (line[at] == line[at + 2])
                main = np.zeros(run.n_docs, np.uint64)
                np.maximum.at(main, run.word_docs[at[inner]], windows[inner])
                whole = run.hash_spans(run.bounds[:-1], run.bounds[1:])
                few = (words <= SHARED_WORDS) & ~longest
                found = line_hashes(run, word[few], words[few]), main[doc[few]], whole[doc[few]]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["line", "main", "doc"])
        release_memory()

    seen = docs.select(text).mapInArrow(find, "line long, main long, doc long").distinct()
    n = F.col("n").cast("double")
    texts = seen.groupBy("line", "main").agg(F.count(F.lit(1)).alias("n")).groupBy("line").agg(
        (F.sum(n) * F.sum(n) / F.sum(n * n)).alias("texts")
    )
    total = docs.agg((F.count(F.lit(1)) * share).alias("enough"))
    often = texts.where(F.col("texts") >= least).join(F.broadcast(total), F.col("texts") >= F.col("enough"))
    found = often.select("line").toArrow()
    return np.sort(found["line"].to_numpy().astype(np.int64).view(np.uint64))


def judge(
    run: Run, min_words: int, max_removed: float, unpunctuated: int, boilerplate: np.ndarray = NO_LINES
) -> tuple[list[np.ndarray], pa.Array]:
    """The columns of ``FIELDS`` and the clean texts."""
    data, bounds = run.data, run.bounds
    start, end = run.spans
    per_doc = lambda flags: counts_between(flags, bounds[:-1], bounds[1:])
    n_words = np.diff(run.word_bounds)

    # Code points inside words: no white space, no UTF-8 continuation bytes.
    solid = ((data & 0xC0) != 0x80) & (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    symbols = SYMBOLS[data]

    first, stop, last, word, words, doc = lines(run)

    # Equal lines of one document: every one after the first counts.
    key = mix(run.hash_spans(first, last) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), dtype=bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]

    upper = counts_between(UPPER[data], first, last)
    lower = counts_between(LOWER[data], first, last)
    failed = 5 * counts_between(symbols, first, last) >= words
    failed |= (words >= 3) & (upper > lower)
    failed |= again
    failed |= (words >= unpunctuated) & (counts_between(SENTENCE[data], first, last) == 0)
    failed |= menus(run, word, words, doc)
    if len(boilerplate):
        failed |= np.isin(line_hashes(run, word, words), boilerplate)
    if at := _furniture(data.tobytes()):
        failed[np.searchsorted(first, at, "right") - 1] = True
    chars = counts_between(solid, first, last)
    removed = np.bincount(doc, weights=chars * failed, minlength=run.n_docs).astype(np.int64)

    at, windows = run.windows(3)
    twice = at[repeated(mix(windows + run.word_docs[at].astype(np.uint64)))]
    covered = np.zeros(len(start) + 1, dtype=bool)
    for i in range(3):
        covered[twice + i] = True
    n_repeat = counts_between(covered[:-1], run.word_bounds[:-1], run.word_bounds[1:])

    word_chars = per_doc(solid)
    base_failed = (n_words < min_words) | (100 * n_repeat > 50 * n_words)
    kept = ~base_failed & (removed <= max_removed * word_chars)
    dup_lines = np.bincount(doc[again], minlength=run.n_docs)
    counts = [n_words, word_chars, per_doc(symbols), dup_lines, n_repeat, removed, base_failed, kept]
    return counts, without(run, first[failed], stop[failed])


def with_quality(
    df: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    min_words: int = 50,
    max_removed: float = 0.4,
    unpunctuated: int = 30,
    prefix: str = "",
    boilerplate: np.ndarray = NO_LINES,
) -> DataFrame:
    """Add line-first quality counts, the verdict ``kept`` and ``clean_text`` to every row.

    ``boilerplate`` holds the ``shared_lines`` of the whole collection.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        parts = [judge(run, min_words, max_removed, unpunctuated, boilerplate) for run in runs(texts)]
        clean = pa.concat_arrays([pa.array([], pa.string()), *(p[1] for p in parts)])
        clean = pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), clean)
        return [*columns([p[0] for p in parts], FIELDS), clean]

    return annotate(df, text, keep, [*FIELDS, CLEAN_TEXT], kernel, prefix)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts, verdict and clean text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return with_quality(docs, keep=["doc_id"], boilerplate=shared_lines(docs))
