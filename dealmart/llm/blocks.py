"""A set of query vectors against a whole table of vectors, in blocks of bounded size.

Rows are dealt into shards and queries into blocks, both by a hash, so no label, cluster or
group of copies can make one of them large. Every shard meets every block in one task, which
returns no more than a few rows for each query. The number of shards follows the number of
rows, so a task's memory doesn't.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from dealmart.session import cut_lineage

SHARD_ROWS = 8192
BLOCK_QUERIES = 16384


def usable_vectors(df: DataFrame, vec_id: str, embedding: str, *others: str) -> DataFrame:
    """(vec_id, v, others...) of the rows with an id and a finite vector, one for each id.

    Of several rows with one id the least by (others, vector) stays. Vectors with another
    number of components than most are left out too. The result is stored.
    """
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (
        df.select(F.col(vec_id).cast("long").alias("vec_id"), *others, v.alias("v"))
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
        .where(finite & (F.size("v") > 0))
        .groupBy("vec_id")
        .agg(F.min(F.struct(*others, "v")).alias("row"))
        .select("vec_id", "row.*")
    )
    rows = cut_lineage(rows)
    widths = rows.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = widths.orderBy(F.desc("n"), "width").first()
    return rows.where(F.size("v") == (usual.width if usual else 0))


def meet(
    queries: DataFrame, rows: DataFrame, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES
) -> PandasCogroupedOps:
    """Both tables cogrouped so that every query meets every row once; both hold ``vec_id``."""
    shards = max(1, ceil(rows.count() / shard_rows))
    blocks = max(1, ceil(queries.count() / block_queries))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New column identities: Spark mixes up the columns of two sides that share a source.
    new = lambda df: [F.col(c).alias(c) for c in df.columns]
    left = queries.select(*new(queries), own(blocks).alias("block"), every(shards).alias("shard"))
    right = rows.select(*new(rows), own(shards).alias("shard"), every(blocks).alias("block"))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; all have the same number of components."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def first_by_score(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(score) > k:
        near = np.flatnonzero(score >= np.partition(score, -k)[-k])
    else:
        near = np.arange(len(score))
    return near[np.lexsort((ids[near], -score[near]))][:k]
