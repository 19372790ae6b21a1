"""Text operators against plain Python versions, on rows made up here."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from dealmart.llm.bpe import default_tokenizer, read_tokenizer, with_decoded, with_token_ids
from dealmart.llm.language import learn_profiles, with_language
from dealmart.llm.packing import fill, pack_documents
from dealmart.llm.quality import shared_lines, with_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a\x1fb　c d", "x" * 50_000, "é ́ ß,Σ <|endoftext|>it's 3.5", "\U0001F600!!"]


def frame(spark, texts):
    # The extra columns carry names that the operators use themselves.
    rows = [(i, t, "mine", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, token_ids string")


def base_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark, prose):
    clean, junk = prose(1, 200), " ".join(f"{w}###" for w in prose(2, 200).split())
    texts = [*ODD, clean, junk, f"{clean}\n{clean}\n{clean}", "a b c a b c\n\na b c\r\nx # |", clean + "\n" + junk[:200]]
    rows = {r.doc_id: r for r in with_quality(frame(spark, texts), keep=["doc_id"]).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base_counts(text), text
    kept = [rows[i].kept for i in range(len(ODD), len(texts))]
    assert kept == [True, False, False, False, True]


def test_failed_lines_leave_the_text(spark, prose):
    good, more = prose(1, 80), prose(2, 40)
    # Made-up page furniture around the prose.
    texts = [
        f"HOME PAGE NEWS\n{good}\n\n# | # |\n{more}\nAll rights reserved", f"{good}\n{good[:90]}é\nWe use cookies\n",
        f"{good}\n{more}", "# #", "# #\n", None, "",
    ]
    docs = frame(spark, texts)
    found = {r.doc_id: r.clean_text for r in with_quality(docs, keep=["doc_id"]).collect()}
    assert [found[i] for i in range(len(texts))] == [
        f"{good}\n\n{more}", f"{good}\n{good[:90]}é\n", texts[2], "", "", None, ""
    ]
    stage = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert stage.columns == docs.columns
    assert {r.doc_id: r.text for r in stage.collect()} == {i: found[i] for i in range(3)}


def test_menus_and_shared_lines(spark, prose):
    # Made-up menus, a line that many pages share, and copies of one text.
    menu = "\n".join(f"{w.strip('.')} page" for w in prose(7, 60).split())
    shared = "Nos offres par courriel, chaque semaine."
    copy = "\n".join(prose(90 + i, 18) + "." for i in range(5)) + "\n" + prose(99, 60)
    texts = [menu, f"A Title\nIts subtitle\n{prose(8, 80)}.\nHome\nAbout us\n\nContact\n{prose(9, 80)}."]
    texts += [f"{prose(20 + i, 70)}\n{shared}" for i in range(12)] + [copy] * 15
    texts += [copy.replace(prose(99, 60), " ".join([*prose(99, 60).split()[:i], "edit", *prose(99, 60).split()[i:]])) for i in range(3, 43)]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in with_quality(docs, keep=["doc_id"], boilerplate=shared_lines(docs)).collect()}
    assert [found[i].kept for i in range(len(texts))] == [False] + [True] * (len(texts) - 1)
    assert found[1].clean_text == f"A Title\nIts subtitle\n{prose(8, 80)}.\n\n{prose(9, 80)}."
    assert all(found[2 + i].clean_text == prose(20 + i, 70) for i in range(12))
    assert all(found[i].clean_text == texts[i] for i in range(14, len(texts)))


def brute_groups(texts):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_bpe_matches_the_library(spark, prose):
    from tokenizers import Tokenizer

    path = default_tokenizer()
    library, model = Tokenizer.from_file(path), read_tokenizer(path)
    texts = [*ODD, prose(4, 500), "Can't, WON'T; (naïve) ÉTÉ,été .5x", "a<|ENDOFTEXT|>b"]
    rows = with_decoded(with_token_ids(frame(spark, texts), model, keep=["doc_id"]), model).collect()
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.token_ids) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark, prose):
    texts = [*ODD, *(prose(i, 37 * i % 900) for i in range(120)), prose(5, 9000)]
    rows = pack_documents(frame(spark, texts)).collect()
    windows, documents = {}, {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for pieces in windows.values():
        assert sum(n for _, n in pieces) <= 4096
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:])) and min(pieces)[0] == 0
    assert set(documents) == set(range(len(texts)))
    assert all(sum(p[1] for p in d) == d[0][2] for d in documents.values())
    assert len(windows) <= sum(r.length for r in rows) // 4096 + 2


@pytest.mark.parametrize("space, counts, best", [(10, {7: 1, 4: 2, 3: 1}, 10), (9, {4: 3}, 8), (5, {6: 2}, 0), (6, {}, 0)])
def test_fill_comes_nearest(space, counts, best):
    used = fill(space, counts)
    assert sum(k * n for k, n in used.items()) == best and all(n <= counts[k] for k, n in used.items())


def test_language_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    profiles = learn_profiles(docs.where("doc_id % 2 = 0"))
    found = with_language(docs.where("doc_id % 2 = 1 and length(text) > 40"), profiles).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = with_language(frame(spark, ODD), profiles, keep=["doc_id"]).collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [t is None or not re.search(r"[^\W\d_]", t) for t in ODD]
    assert {r.lang_pred for r in with_language(frame(spark, ODD), {}).collect()} == {"und"}


def test_documents_without_language_labels_stay(spark):
    texts = [*ODD, "Ein Satz.", "12 34 !"]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "cast(null as string) lang", "cast(null as string) source")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(texts) if re.search(r"[^\W\d_]", t or "")}


def test_texts_in_other_languages_go(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    labelled = spark.read.parquet(path).where("lang IN ('en', 'de') AND length(text) > 100")
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    other = labelled.limit(1).selectExpr("-1L AS doc_id", f"'{russian}' AS text", "null AS lang", "source", "n_chars")
    docs = labelled.unionByName(other)
    stage = corpus_pipeline.keep_known_languages
    assert stage(spark, docs, "").where("doc_id = -1").count() == 0
    assert stage(spark, docs, "").count() == labelled.count()
    german = stage(spark, docs, "", languages=["de"]).groupBy("lang").count().collect()
    assert max(german, key=lambda r: r["count"]).lang == "de"
    assert sum(r["count"] for r in german if r.lang != "de") < 0.05 * labelled.where("lang = 'de'").count()
