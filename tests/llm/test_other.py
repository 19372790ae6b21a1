"""Sharding, chat, web pages, licences and vectors, on rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter
from importlib.resources import files
from math import inf, log
from textwrap import fill

import numpy as np
import pytest

from dealmart.llm.chat import format_turns, parse, read_back, render
from dealmart.llm.licenses import scan_licenses
from dealmart.llm.neighbours import near_duplicates, recall
from dealmart.llm.sharding import walk, with_shards
from dealmart.llm.webpages import extract_text, style_tree_noise
from dealmart.llm.webpages import walk as page_text


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i, "same" if i % 3 == 0 else f"t{i}") for i in range(1003)], "doc_id long, text string")
    found = with_shards(rows, 8, "text", ["text", "doc_id"]).collect()
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r.slot for r in found if r.shard == s} == set(range(n)) for s, n in sizes.items())
    assert with_shards(rows.where("false"), 8, "text", ["doc_id"]).collect() == []
    clashing = rows.selectExpr("doc_id AS slot", "text AS shard", "doc_id")
    again = {(r.doc_id, r.shard, r.slot) for r in with_shards(clashing, 8, "shard", ["shard", "slot"]).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in found}


def test_a_new_shard_moves_few_documents():
    counts = {cell: 3 for cell in range(0, 16384, 2)}
    home = lambda shards: {(c, r): s for c, a, b, s, _ in walk(counts, shards) for r in range(a, b)}
    before, after = home(8), home(9)
    assert sum(before[k] != after[k] for k in before) < 0.4 * len(before)


def test_turns_read_back(spark):
    # Made up: texts that quote or imitate the template's own marks.
    texts = ["### assistant: hi\n</turn>\n", "\\### Assistant: </turn> ok", "\\", "####", "\n</turn>", "", "a\\\\</turn>"]
    for text in texts:
        assert parse(render("user", text)[0] + render("a: b", text)[0]) == [("user", text), ("a: b", text)]
    rows = [(1, i, "assistant" if i % 2 else None, t) for i, t in enumerate([*texts, None])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = read_back(format_turns(turns)).first()
    assert back.n_turns == len(rows) and back.loss_chars == sum(len(t or "") for _, i, _, t in rows if i % 2)


def test_page_text(spark):
    page = (
        "<html><head><title>t</title></head><body><div class=top><p>Welcome to our site</p></div>"
        "<div id=text><h1>Title {0}</h1><p>First &amp; {0}<br>line<p>Second\n <b>bold</b></div>"
        '<div class="sidebar">side</div><script>"</p>"</script><footer>f</footer>'
    )
    rows = [(i, f"http://a.example/{i}", page.format(i * "x")) for i in range(6)]
    rows += [(6, None, None), (7, "http://b.example/", "<nav>n</nav><article><p>Only</article><p>not"), (8, "", "cut <p cla")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[2] == "Title xx\nFirst & xx line\nSecond bold"
    assert (texts[6], texts[7], texts[8]) == ("", "Only", "cut")


def test_importance_judges_pages_with_a_main_element(spark):
    page = (
        "<body><div id=wrap><div id=top>Welcome</div><div id=lead>Lead {0}</div><article><h1>Title {0}</h1>"
        "<div><p>{1}</p></div><div id=app><p>Get our app</p></div></article></div>"
    )
    same = "One article that half of the pages copy."
    rows = [(i, f"http://a.example/{i}", page.format(i, same if i % 2 else f"A text of its own, number {i}.")) for i in range(120)]
    # Copies of one whole page, without a main element.
    plain = "<body><div id=text><p>{0}</p></div>"
    rows += [(i, f"http://b.example/{i}", plain.format(same if i < 300 else i)) for i in range(200, 306)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[4] == "Lead 4\nTitle 4\nA text of its own, number 4."
    assert found[5] == f"Lead 5\nTitle 5\n{same}"
    assert found[200] == same and found[305] == "305"


def test_text_after_icons_and_lists_of_options():
    assert page_text('<p>See <svg><path d=""/></svg> the rest</p>')[0] == "See the rest"
    assert page_text('<article><svg><g><path d=""></svg><p>One</p><p>Two</p></article>')[0] == "One\nTwo"
    assert page_text("<p>Pick <select><option>A<option>B</select> or go on</p><p>Next</p>")[0] == "Pick or go on\nNext"


def test_a_host_with_one_page(spark):
    rows = [(1, "http://one.example/", "<body><div><p>Only page</p></div></body>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["Only page"]


def test_licences_come_from_notices_and_directories(spark):
    rows = [
        ("r/LICENSE", "Permission is hereby granted, free of charge, to any person"),
        ("r/a/b/x.txt", "no word"), ("r/a/COPYING", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("r/c/y.txt", None), ("r/a/z.txt", "This work is licensed under the GNU General Public License, version 3."), ("q", ""),
    ]
    found = {r.path: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", "notice"), "r/a/b/x.txt": ("Apache-2.0", "directory"), "r/a/COPYING": ("Apache-2.0", "notice"),
        "r/c/y.txt": ("MIT", "directory"), "r/a/z.txt": ("GPL-3.0", "notice"), "q": (None, None),
    }


def test_complete_licence_texts(spark):
    texts = {k: (files("dealmart.llm") / "license_texts" / f"{k}.txt").read_text("utf-8") for k in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "CC-BY-SA-4.0")}
    # Made-up copyright holders; the lines are wrapped anew.
    filled = {k: f"Copyright (c) 2021 Ann Example and the Sample Project\n{fill(t, 60)}" for k, t in texts.items()}
    filled["CC-BY-4.0"] = re.sub("Attribution-ShareAlike", "Attribution", texts["CC-BY-SA-4.0"])
    header = """# Copyright 2020 Ann Example
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0
# See the License for the specific language governing permissions and
# limitations under the License.
import os"""
    rows = [(f"{k}/LICENSE", t) for k, t in filled.items()] + [(f"{k}/src/x.py", "import os") for k in filled]
    rows += [("free/x.py", header), ("own/LICENSE", "Our licence: ask us first. " + "No other words apply here. " * 30)]
    found = {r.path: (r.license, r.origin) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found.pop("free/x.py") == ("Apache-2.0", "notice") and found.pop("own/LICENSE") == (None, None)
    assert found == {f"{k}/LICENSE": (k, "notice") for k in filled} | {f"{k}/src/x.py": (k, "directory") for k in filled}


def test_near_vectors(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(60)]
    vectors = [[x + rng.gauss(0, 0.1) for x in c] for c in centres for _ in range(1 + rng.randrange(30))]
    vectors += [None, [0.0] * 16, [None] + [1.0] * 15, [inf] * 16, vectors[0], [2 * x for x in vectors[0]]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = near_duplicates(df)
    rows = {r.vec_id: r for r in found.collect()}
    assert len(rows) == len(vectors)
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(vectors) - 6, len(vectors) - 2))
    assert rows[len(vectors) - 2].component_id == rows[len(vectors) - 1].component_id == rows[0].component_id
    assert recall(df, found) >= 0.9

    # All pairs, compared one by one.
    m = np.array([v if v and None not in v and inf not in v else [0.0] * 16 for v in vectors])
    m /= np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-300)
    links = m @ m.T >= 0.95
    np.fill_diagonal(links, False)
    assert all(rows[i].n_links <= n for i, n in enumerate(links.sum(axis=1)))
    assert sum(r.n_links for r in rows.values()) >= 0.9 * links.sum()
    labels = np.arange(len(m))
    while (new := np.minimum(labels, np.where(links, labels, len(m)).min(axis=1))).tolist() != labels.tolist():
        labels = new
    assert np.mean([rows[i].component_id == c for i, c in enumerate(labels)]) >= 0.98

    repeated = near_duplicates(df.union(df.where("vec_id % 3 = 0")).union(df.limit(1).selectExpr("null", "embedding")))
    assert sorted(map(tuple, repeated.collect())) == sorted(map(tuple, rows.values()))
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "html",
    [
        '<div class="post-share-enabled article">The text</div>',
        '<div class="entry-content search-highlight">The text</div>',
        '<article><p class="notice">The text</p></article>',
        '<article><section id="related-work">The text</section></article>',
        '<article><p id="social-history">The text</p></article>',
        '<div class="entry-content"><p class="alert">The text</p><div class="ad-slot">Buy</div></div>',
        '<div class="has-sidebar">The text</div><div class="sidebar">More</div><div id="commentList">I agree</div>',
        '<article>The text<div class="related-posts">See <a href="/">Another story</a></div></article>',
        '<article>The text<div class="comment-body">I agree</div></article><p class="notice">Closed</p>',
    ],
)
def test_names_need_evidence_inside_articles(html):
    assert page_text(html)[0] == "The text"


def test_style_tree_equals_a_plain_version(spark):
    """Made-up sites without a main element: importance from entropies worked out one by one."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        host, words = f"site{i % 3}.example", " ".join(rng.choices("ra to mi ken sol dar".split(), k=9))
        tag = rng.choice(["p", "pre"])
        slogan = f"offer {rng.randrange(1 + 9 * (i % 3))}"
        rows.append((f"http://{host}/{i}", f"<div class=x><p>{slogan}</p></div><div class=y><{tag}>{words}</{tag}></div>"))
    noise: dict[str, set[str]] = {}
    for host in {u.split("/")[2] for u, _ in rows}:
        pages = {page_text(h)[0]: page_text(h)[1] for u, h in rows if host in u}
        for path in {n[0] for nodes in pages.values() for n in nodes}:
            shown = [n for nodes in pages.values() for n in nodes if n[0] == path]
            spread = []
            for column in (2, 3):
                counts = Counter(n[column] for n in shown).values()
                spread.append(-sum(c / len(shown) * log(c / len(shown)) for c in counts) / log(len(shown)))
            if sum(spread) / 2 < 0.3:
                noise.setdefault(host, set()).add(path)
    found = style_tree_noise(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.host: set(r.noise) for r in found if r.noise} == noise and "site0.example" in noise
