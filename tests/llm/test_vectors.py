"""Nearest neighbours and hard negatives against brute force over made-up vectors."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealmart.llm import blocks, nearest, negatives, neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, score double"


def _table(spark, n: int, width: int = 16, seed: int = 3):
    """Vectors in loose clusters with copies, ties and unusable rows; clashing column names."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((5, width))
    rows = []
    for i in range(n):
        v = (centres[i % 5] * 0.4 + rng.standard_normal(width)).round(2).tolist()
        rows.append((i, rows[i - 7][1] if i % 9 == 8 else v, i % 5, 1, 0.5))
    odd = [(None, rows[0][1], 1), (n, None, 1), (n + 1, [nan] * width, 1), (n + 2, [1.0, inf] * (width // 2), 1),
           (n + 3, [None, 1.0] * (width // 2), 1), (n + 4, [1.0], 1), (n + 5, [], 1)]
    rows += [(i, v, label, None, None) for i, v, label in odd] + rows[:3] + [(n + 6, rows[5][1], None, 1, 1.0)]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: (r[1], r[2]) for r in rows[:n]} | {n + 6: (rows[5][1], None)}


@pytest.mark.parametrize("shard_rows", [100, 5000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(blocks.meet, "__defaults__", (shard_rows, 7))
    df, rows = _table(spark, 400)
    v = {i: [floor(64 * x) for x in e] for i, (e, label) in rows.items() if label is not None}
    score = lambda a, b: sum(x * y for x, y in zip(v[a], v[b]))
    expected = set()
    for a in (i for i in v if i % 20 == 0):
        ranked = sorted((-score(a, b), b) for b in v if b != a)
        for s, p in [x for x in ranked if rows[x[1]][1] == rows[a][1]][:3]:
            hard = [x for x in ranked if rows[x[1]][1] != rows[a][1] and 70 * -s <= 100 * -x[0] <= 100 * -s][:4]
            expected |= {(a, p, r, b, -s, -t) for r, (t, b) in enumerate(hard, 1)}
    found = negatives.hard_negatives(
        df, F.col("vec_id") % 20 == 0, positives=3, negatives=4, least_share=70, scale=64
    ).collect()
    assert len(found) == len(expected) > 100
    assert set(map(tuple, found)) == expected


def test_neighbours_reach_recall_with_exact_scores(spark):
    df, rows = _table(spark, 3000, width=32)
    found = nearest.nearest(df, F.col("vec_id") % 50 == 0, k=10)
    lists: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(lists) == {i for i in rows if i % 50 == 0}
    ids, m = np.array(list(rows)), np.array([e for e, _ in rows.values()])
    hits = 0
    for q, near in lists.items():
        scores = m @ np.array(rows[q][0])
        true = [i for _, i in sorted(zip(-scores, ids)) if i != q][:10]
        hits += len({i for _, i, _ in near} & set(true))
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert near == sorted(near, key=lambda x: (-x[2], x[1]))
        assert np.allclose([s for _, _, s in near], [np.dot(rows[i][0], rows[q][0]) for _, i, _ in near], rtol=1e-12)
    assert hits >= 0.9 * 10 * len(lists)
    assert nearest.recall(df, found, k=10) == pytest.approx(hits / 10 / len(lists), abs=0.01)


def test_recall_with_vectors_of_different_lengths():
    rng = np.random.default_rng(8)
    v = rng.standard_normal((4000, 48)) * rng.lognormal(0, 0.4, (4000, 1))
    scores = v[:60] @ v.T
    least = np.partition(scores, -20, axis=1)[:, -20]
    found = nearest.search_lengths(v, v[:60])
    assert sum((s[f] >= t).sum() for s, f, t in zip(scores, found, least)) >= 0.9 * 60 * 20


def test_small_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (20, [2.0, 0.0], 1), (3, [0.0, 0.0], 2), (4, [-1.0, 9.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    every = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, nearest.nearest(df, every).collect())) == [
        (0, 1, 20, 2.0), (0, 2, 4, -1.0), (20, 1, 0, 2.0), (20, 2, 4, -2.0)
    ]
    assert nearest.nearest(df.limit(0), every).count() == 0
    assert negatives.hard_negatives(df.limit(0), every).count() == 0
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_near_duplicates_with_several_levels_of_clusters(spark, monkeypatch):
    # Four first clusters, so that each is divided two or three times, as in a very large table.
    for name, value in {"SHARD": 40, "LARGE": 320, "MOST_CENTROIDS": 4, "MOST_CHILDREN": 4}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(4)
    loose = np.repeat(rng.standard_normal((1200, 32)), 3, axis=0)
    loose += 0.15 * rng.standard_normal(loose.shape)
    dense = rng.standard_normal(32) + 0.1 * rng.standard_normal((800, 32))
    v = np.vstack([loose, dense])
    df = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    found = np.array(sorted(map(tuple, neighbours.near_duplicates(df).select("vec_id", "n_links", "component_id").collect())))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert found[:, 0].tolist() == list(range(len(v)))
    assert (found[:, 1] <= links).all()
    for part in (slice(0, len(loose)), slice(len(loose), None)):
        assert found[part, 1].sum() >= 0.9 * links[part].sum()
    # The dense group is one component although it fills many clusters.
    assert (found[len(loose) :, 2] == len(loose)).mean() >= 0.99
