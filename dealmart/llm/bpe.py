"""Byte-pair encoding and decoding by way of distinct words.

BPE never merges across white space, so a text's ids are the ids of its words in order.
Each task keeps a table of the distinct words it has met: new words are split off with
array operations, encoded once with the ``tokenizers`` library, and every occurrence gets
its ids by a join on the word's position. Decoding is the reverse join, from ids to the
vocabulary's pieces. Neither needs a shuffle.

The table is bounded: when it holds ``TABLE_WORDS`` words it starts anew. Words are told
apart by 64-bit hashes. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealmart.llm.words import Run, annotate, runs

TABLE_WORDS = 1 << 20
SLOTS = 1 << 21

# Byte classes for splitting words from the marks beside them. Apostrophes stay with
# their word, because "'s" and the like are tokens of their own.
ASCII_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
ASCII_MARK = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~', np.uint8))
# First bytes of U+00C0 to U+027F, all letters but for U+00D7 and U+00F7.
LATIN_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) <= 0xC9)
NOT_LATIN = np.isin(np.arange(256), [0x97, 0xB7])


def mark_cuts(data: np.ndarray) -> np.ndarray:
    """Bytes at which a word begins after a mark, or a mark after a word."""
    lead, letter, mark = LATIN_LEAD[data], ASCII_LETTER[data], ASCII_MARK[data]
    odd = NOT_LATIN[data]
    begins, ends = letter.copy(), letter.copy()
    begins[:-1] |= lead[:-1] & ~odd[1:]
    ends[1:] |= lead[:-1] & ~odd[1:]
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = (ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])
    return cuts


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text; it travels to the tasks, which need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTable:
    """Ids of the distinct words met so far, found by the words' hashes."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [x.content.encode() for x in added]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = None
        if suffix:
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
            self.ends_word = np.array([x.endswith(suffix) for x in pieces])
        # Finer units and folded case need a tokenizer that splits and folds alike.
        probe = ["Word,Word", "word"]
        alike = [x.ids for x in self.tokenizer.encode_batch(probe + [","], add_special_tokens=False)]
        self.finer = alike[0] == alike[1] + alike[2] + alike[1]
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entries = np.zeros(SLOTS, np.int32)
        self.starts = np.zeros(TABLE_WORDS, np.int64)
        self.lengths = np.zeros(TABLE_WORDS, np.int32)
        self.ids = np.zeros(4 * TABLE_WORDS, np.int32)
        self.n_words = self.n_ids = 0

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one word after the other, and how many each has.

        Alphabetic words, which come in lists of their own, are encoded as one text, which is much faster; the piece
        that ends a word tells them apart. Should one word come out as several, the count
        shows it and all are encoded singly.
        """
        if self.ends_word is not None and words[0].isalpha():
            joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            ids = np.array(joined[0].ids, np.int32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum())), lengths

    def _add(self, words: list[str]) -> None:
        ids, lengths = self._encode_new(words)
        need = self.n_ids + len(ids)
        if need > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(need, np.int32)))
        if (last := self.n_words + len(words)) > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros(last, np.int64)))
            self.lengths = np.concatenate((self.lengths, np.zeros(last, np.int32)))
        self.ids[self.n_ids : need] = ids
        self.starts[self.n_words : last] = self.n_ids + np.cumsum(lengths) - lengths
        self.lengths[self.n_words : last] = lengths
        self.n_words, self.n_ids = last, need

    def encode(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of documents, and where each document's ids begin and end.

        Where the text holds no added token such as ``<|endoftext|>``, whose spelling
        counts, words are also split from their marks and folded to lower case, which
        leaves far fewer distinct ones.
        """
        if self.n_words >= TABLE_WORDS:
            self._clear()
        data = run.data.tobytes()
        run.fold_case = self.finer and not any(x in data for x in self.added)
        run.cuts = mark_cuts(run.data) if run.fold_case else None
        hashes = run.hashes
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        entries = self.entries[slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            _, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            start, end = run.spans
            at = new[first]
            words = [
                data[a:b].decode("utf-8", "replace")
                for a, b in zip(start[at].tolist(), end[at].tolist())
            ]
            plain = np.fromiter(map(str.isalpha, words), bool, len(words))
            entry = np.zeros(len(at), np.int64)
            for group in (plain, ~plain):
                some = np.flatnonzero(group)
                if len(some):
                    entry[some] = self.n_words + np.arange(len(some))
                    self._add([words[i] for i in some.tolist()])
            entries[new] = entry[back]
            self.keys[slots[at]] = hashes[at]
            self.entries[slots[at]] = entry
        lengths = self.lengths[entries].astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(lengths)))
        where = np.repeat(self.starts[entries] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[where], ends[run.word_bounds]


def with_token_ids(
    df: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids``, the ids of every whole text without special tokens."""
    tables: list[WordTable] = []  # filled in the task, which has its own copy

    def kernel(texts: pa.Array) -> list[pa.Array]:
        if not tables:
            tables.append(WordTable(tokenizer_json))
        table, ids, bounds, total = tables[0], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for run in runs(texts):
            part, ends = table.encode(run)
            ids.append(part)
            bounds.append(ends[1:] + total)
            total += len(part)
        offsets = pa.array(np.concatenate(bounds).astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))]

    return annotate(df, text, keep, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], kernel)


def with_decoded(
    df: DataFrame, tokenizer_json: str, ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``: the pieces of the ids, joined as the library joins them.

    Ids outside the vocabulary are skipped. A null list gives empty text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder, whose pieces are joined by spaces")
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    pieces = [tokenizer.id_to_token(i) for i in range(size)]
    whole = all(x is not None for x in pieces)

    def join(values: list[int]) -> str:
        if whole and (not values or (min(values) >= 0 and max(values) < size)):
            return " ".join(map(pieces.__getitem__, values))
        return " ".join(x for i in values if 0 <= i < size and (x := pieces[i]) is not None)

    def kernel(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([join(x.as_py() or []) for x in lists], pa.string())]

    return annotate(df, ids, keep, [T.StructField("decoded", T.StringType())], kernel)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = read_tokenizer(tokenizer or default_tokenizer())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = with_token_ids(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = with_decoded(encoded, model, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
