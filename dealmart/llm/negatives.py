"""Hard negatives by a vertical scan of vector columns with shrinking candidate sets.

An anchor's positives are the nearest rows of its own label. Its hard negatives are rows of
other labels that score nearly as high as a positive, but not higher. Both are found by
reading one dimension after another, those first in which the anchor is largest (BOND, de
Vries et al., 2002). What the remaining dimensions can still add to a score lies between
bounds known from their least and greatest values. Rows whose bounds rule them out leave the
candidates at once; for the few that stay, the full score decides. The result is exact.

Components are scaled to whole numbers, so scores are integers without rounding, whatever
the order of the dimensions. Rows with components too large for that take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.llm.blocks import first_by_score, matrix, meet, usable_vectors
from dealmart.session import cut_lineage

DIMS_PER_STEP = 8
LARGEST = 1 << 20


class Columns:
    """Vectors of one shard by dimension, with the range of every dimension."""

    def __init__(self, v: np.ndarray):
        self.v = np.ascontiguousarray(v.T)
        self.low, self.high = self.v.min(axis=1), self.v.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``rows`` that ``keep`` never ruled out, with their inner products.

        ``keep`` gets the least and greatest score each row can reach and returns which stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(anchor[order] * np.stack([self.low[order], self.high[order]]), axis=0)
        left = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        score = np.zeros(len(rows))
        for first in range(0, len(order), DIMS_PER_STEP):
            dims = order[first : first + DIMS_PER_STEP]
            part = self.v[dims] if len(rows) == self.v.shape[1] else self.v[np.ix_(dims, rows)]
            score += anchor[dims] @ part
            after = first + len(dims)
            least, most = left[:, after] if after < len(order) else (0.0, 0.0)
            stay = keep(score + least, score + most)
            if not stay.all():
                rows, score = rows[stay], score[stay]
            if not len(rows):
                break
        return rows, score


def _positives(k: int):
    """Cell function: the first ``k`` rows of the anchor's label in this shard."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            columns = Columns(matrix(rows["v"]))
            of_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            none = np.zeros(0, np.int64)
            for a, label, v in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["v"])):
                same = of_label.get(label, none)
                found, score = columns.scan(v, same[ids[same] != a], keep)
                for i in first_by_score(score, ids[found], k):
                    out.append((a, int(ids[found[i]]), int(score[i])))
        return _table(out, "anchor_id", "positive_id", "positive_score")

    return run


def _negatives(k: int, least_share: int):
    """Cell function: the first ``k`` rows of other labels in the window of each positive."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            columns = Columns(matrix(rows["v"]))
            others = {label: np.flatnonzero(labels != label) for label in set(anchors["label"].to_pylist())}
            for a, label, v, positives in zip(
                *(anchors[c].to_pylist() for c in ("vec_id", "label")), matrix(anchors["v"]), anchors["positives"].to_pylist()
            ):
                # A window below zero is empty: its lower end lies above its upper end.
                positives = [p for p in positives if p["score"] >= 0]
                if not positives:
                    continue
                tops = [p["score"] for p in positives]
                bottom, top = min(tops), max(tops)

                def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    stay = (100 * most >= least_share * bottom) & (least <= top)
                    # Rows surely in the lowest window lie below the top of all others too.
                    inside = least[stay & (most <= bottom)]
                    return stay & (most >= np.partition(inside, -k)[-k]) if len(inside) > k else stay

                found, score = columns.scan(v, others[label], keep)
                for p in positives:
                    mine = np.flatnonzero((score <= p["score"]) & (100 * score >= least_share * p["score"]))
                    for i in mine[first_by_score(score[mine], ids[found[mine]], k)]:
                        out.append((a, p["id"], int(ids[found[i]]), p["score"], int(score[i])))
        return _table(out, "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")

    return run


def _table(rows: list[tuple], *names: str) -> pa.Table:
    columns = zip(*rows) if rows else ([] for _ in names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def _first(df: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_share: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchors``, a condition on ``vec_id``, holds.

    One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Scores are inner products of the components times
    ``scale``, rounded down. Each of the ``positives`` nearest rows of the anchor's label
    gets up to ``negatives`` rows of other labels that score at least ``least_share`` percent
    of the positive and no more than it, highest first, ties by smaller id.

    Rows without id, label or finite vector take no part; of rows with the same id one does.
    An empty table or a table without anchors gives no rows.
    """
    known = df.select(vec_id, F.col(label).cast("long").alias("label"), embedding).where("label IS NOT NULL")
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    small = F.forall("v", lambda x: F.abs(x) < float(LARGEST))
    rows = usable_vectors(known, vec_id, embedding, "label").where(small).select("vec_id", "label", whole.alias("v"))
    asked = rows.where(anchors)
    near = meet(asked, rows).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long"
    )
    pairs = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    found = meet(cut_lineage(asked.join(windows, "vec_id")), rows).applyInArrow(
        _negatives(negatives, least_share),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
