"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on random directions at right angles. For each direction a shard
keeps its rows sorted by their projection. A query opens a window around its own projection
in each of these arrays and counts in how many windows a row lies. As long as too few rows
are in enough windows, the windows grow and only the newly covered rows are counted (virtual
rehashing: C2LSH, Gan et al., 2012; query-centred windows: QALSH, Huang et al., 2015). All
rows that reach the collision threshold are verified by their inner product.

Inner products become distances by one more component that gives all rows of an index the
same length. That component drowns the others where lengths differ much, so a shard has one
index for every range of lengths (norm-ranging: Yan et al., 2018). Larger windows and more verified rows (``VERIFIED``) raise the recall, which
``recall`` measures against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmart.llm.blocks import first_by_score, matrix, meet, usable_vectors

PROJECTIONS = 64
THRESHOLD = 0.7  # share of the projections in whose window a row must lie
VERIFIED = 0.15  # windows grow until this share of a shard reaches the threshold
FIRST_WINDOW, GROWTH = 1.4, 1.1  # half width, in standard deviations of the projections
LENGTHS = 1.25  # rows of one index differ in length by this factor at most
SEED = 7


def directions(width: int, count: int = PROJECTIONS, seed: int = SEED) -> np.ndarray:
    """At least ``count`` directions, as columns of random rotations."""
    rng = np.random.default_rng(seed)
    rotations = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-count // width))]
    return np.concatenate(rotations, axis=1)


class Index:
    """Rows of one shard, sorted by their projection on every direction."""

    def __init__(self, v: np.ndarray):
        size = np.sqrt(np.einsum("ij,ij->i", v, v))
        self.v, self.longest = v, size.max(initial=0)
        rest = np.sqrt(np.maximum(self.longest**2 - size**2, 0))
        self.axes = directions(v.shape[1] + 1)
        projected = np.column_stack([v, rest]) @ self.axes
        self.unit = projected.std() or 1.0
        self.order = np.ascontiguousarray(projected.argsort(axis=0, kind="stable").T)
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the rows in enough windows."""
        size = np.linalg.norm(queries, axis=1, keepdims=True)
        at = queries / np.where(size > 0, size, 1) * self.longest @ self.axes[:-1]
        wanted = min(len(self.v), max(int(VERIFIED * len(self.v)), 256))
        threshold = int(np.ceil(THRESHOLD * len(self.order)))
        bounds: list[tuple[np.ndarray, np.ndarray]] = []
        for q in range(len(queries)):
            counts = np.zeros(len(self.v), np.int64)
            low = high = None
            for step in range(64):
                if step == len(bounds):
                    half = FIRST_WINDOW * GROWTH**step * self.unit
                    edges = [(np.searchsorted(s, a - half), np.searchsorted(s, a + half, "right")) for s, a in zip(self.sorted, at.T)]
                    bounds.append(tuple(np.stack(side, axis=1) for side in zip(*edges)))
                new_low, new_high = (side[q].tolist() for side in bounds[step])
                if low is None:
                    fresh = [o[a:b] for o, a, b in zip(self.order, new_low, new_high)]
                else:
                    fresh = [o[a:b] for o, a, b in zip(self.order, new_low, low)]
                    fresh += [o[a:b] for o, a, b in zip(self.order, high, new_high)]
                counts += np.bincount(np.concatenate(fresh), minlength=len(counts))
                low, high = new_low, new_high
                found = np.flatnonzero(counts >= threshold)
                if len(found) >= wanted:
                    break
            else:
                found = np.arange(len(self.v))
            yield found


def search_lengths(v: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, the rows found in the indexes of all ranges of lengths."""
    size = np.linalg.norm(v, axis=1)
    ranges = np.floor(np.log(size.max() / size) / np.log(LENGTHS))
    parts = [np.flatnonzero(ranges == r) for r in np.unique(ranges)]
    for found in zip(*(Index(v[part]).search(queries) for part in parts)):
        yield np.concatenate([part[f] for part, f in zip(parts, found)])


def _search_shard(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(rows):
            ids, v, asked = rows["vec_id"].to_numpy(), matrix(rows["v"]), matrix(queries["v"])
            for query, q, found in zip(queries["vec_id"].to_pylist(), asked, search_lengths(v, asked)):
                found = found[ids[found] != query]
                score = v[found] @ q
                best = first_by_score(score, ids[found], k)
                out.append((np.full(len(best), query), ids[found[best]], score[best]))
        query_id, vec_id, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return run


def nearest(
    df: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of largest inner product found for each row for which ``queries`` holds.

    ``queries`` is a condition on ``vec_id``. One row per query and neighbour: query_id, rank
    from 1, vec_id, score in double precision; ties by smaller vec_id; a query is not its own
    neighbour. Null, zero and non-finite vectors and rows without an id take no part; of rows
    with the same id one does. An empty table gives no rows.
    """
    rows = usable_vectors(df, vec_id, embedding).where(F.exists("v", lambda x: x != 0))
    found = meet(rows.where(queries), rows).applyInArrow(
        _search_shard(k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def recall(df: DataFrame, found: DataFrame, k: int = 20, queries: int = 256) -> float:
    """Share of the true ``k`` nearest of a bounded number of queries that ``found`` holds."""
    rows = usable_vectors(df, "vec_id", "embedding").where(F.exists("v", lambda x: x != 0))
    chosen = found.select("query_id").distinct().orderBy(F.xxhash64("query_id")).limit(queries)
    asked = rows.join(chosen, F.col("vec_id") == F.col("query_id")).select("vec_id", "v").collect()
    if not asked:
        return 1.0
    ids, v = np.array([r.vec_id for r in asked]), np.array([r.v for r in asked])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                mine, scores = batch.column(0).to_numpy(), v @ matrix(pa.chunked_array([batch.column(1)])).T
                for query, score in zip(ids.tolist(), scores):
                    near = first_by_score(np.where(mine == query, -np.inf, score), mine, k)
                    near = near[mine[near] != query]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), query)), pa.array(mine[near]), pa.array(score[near])],
                        names=["query_id", "vec_id", "score"],
                    )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (
        rows.select("vec_id", "v").mapInArrow(best, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "vec_id")
    )
    total = true.count()
    return true.join(found, ["query_id", "vec_id"], "left_semi").count() / total if total else 1.0


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all embeddings."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
