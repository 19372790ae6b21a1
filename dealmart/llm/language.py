"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile is the list of the most frequent character n-grams of a text, one to three
letters long, ordered by frequency. Every language has one profile, learned from all
labelled texts; a document gets the language whose profile is nearest to its own by the
out-of-place distance: for each n-gram of the document, how far its rank lies from its
rank in the language's profile, or the profile length where the language lacks it.

Letters are compared in lower case; runs of other characters act as one word boundary.
Null texts and texts without a letter are ``und`` with score 0. Equal distances go to the
language that sorts first. Rows without a language label teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealmart.llm.words import annotate, release_memory

UNDETERMINED = "und"
PROFILE_SIZE = 300
# Texts of one language are counted together in chunks of about this many characters.
CHUNK_CHARS = 1 << 19
FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

_letters: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or 0 for anything but a letter."""
    if not _letters:
        codes = np.zeros(0x110000, np.uint32)
        for i in range(0x323B0):  # no letters are assigned beyond
            c = chr(i)
            if c.isalpha():
                codes[i] = ord(low) if len(low := c.lower()) == 1 else i
        _letters.append(codes)
    return _letters[0]


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text as integers; 21 bits a letter, 0 is a word boundary."""
    raw = text.encode("utf-32-le", "replace")
    codes = letter_codes()[np.frombuffer(raw, np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return np.zeros(0, np.uint64)
    two = (codes[:-1] << np.uint64(21)) | codes[1:]
    three = (two[:-1] << np.uint64(21)) | codes[2:]
    return np.concatenate((codes[codes != 0], two, three))


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    at = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[at], np.diff(np.concatenate((at, [len(grams)])))


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, over every labelled text.

    Each task adds up its own texts first, so the shuffle carries one row per task,
    language and n-gram. Only the profiles themselves reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[str]] = {}
        chars: dict[str, int] = {}

        def add(name: str) -> None:
            grams, n = counted(ngrams("\n".join(waiting.pop(name))))
            if name in totals:
                old, old_n = totals[name]
                grams, at = np.unique(np.concatenate((old, grams)), return_inverse=True)
                n = np.bincount(at, weights=np.concatenate((old_n, n))).astype(np.int64)
            totals[name] = grams, n

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py()
                waiting.setdefault(name, []).append(value)
                chars[name] = chars.get(name, 0) + len(value)
                if chars[name] >= CHUNK_CHARS:
                    chars[name] = 0
                    add(name)
        for name in list(waiting):
            add(name)
        for name, (grams, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n, pa.int64())],
                names=["lang", "gram", "n"],
            )
        release_memory()

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    counts = rows.mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= size)
    )
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.collect():  # at most `size` rows per language
        profiles.setdefault(row.lang, []).append((row.rank, row.gram))
    return {k: np.array([g for _, g in sorted(v)], np.uint64) for k, v in sorted(profiles.items())}


def with_language(
    df: DataFrame,
    profiles: dict[str, np.ndarray],
    text: str = "text",
    keep: list[str] | None = None,
    size: int = PROFILE_SIZE,
    prefix: str = "",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: the profiles agree in every rank) to every row."""
    names = list(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def classify(value: str | None) -> tuple[str, float]:
        grams = ngrams(value) if value else np.zeros(0, np.uint64)
        if not len(grams) or not names:
            return UNDETERMINED, 0.0
        grams, n = counted(grams)
        top = grams[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        found = ranks[:, at]
        apart = np.where(found < 0, size, np.minimum(np.abs(found - np.arange(len(top))), size))
        distance = apart.sum(axis=1) / (size * len(top))
        best = int(np.argmin(distance))
        return names[best], float(1 - distance[best])

    def kernel(texts: pa.Array) -> list[pa.Array]:
        found = [classify(x.as_py()) for x in texts]
        return [
            pa.array([x[0] for x in found], pa.string()),
            pa.array([x[1] for x in found], pa.float64()),
        ]

    return annotate(df, text, keep, FIELDS, kernel, prefix)


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, told by their id alone, teaches nothing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; held-out ones took no part in learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    found = with_language(docs, profiles, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
