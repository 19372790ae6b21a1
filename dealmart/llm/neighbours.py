"""Near-duplicate vectors by range search over a robust-pruned neighbour graph.

1. *Shards.* Centroids are fitted on a bounded sample, and again inside each cluster that is
   still large, so their number grows with the table. Every vector goes to the shards of its
   two nearest centroids, so shards overlap.
2. *Graph.* In each shard a vector is joined to near ones, leaving out those that are
   better reached through a nearer neighbour (the robust pruning of Subramanya et al.,
   DiskANN, 2019). The adjacency lists of a vector from all its shards are united.
3. *Search.* Every vector is a query in the shards of a fixed number of nearest centroids, and
   of all that lie within range themselves, as those of a dense group do: a greedy walk
   from the shard's medoid and the vectors nearest its entry points leads to the query's
   neighbourhood, which is then expanded as long as vectors within range turn up.
4. *Verification.* A link counts only if the cosine in double precision reaches the
   threshold. ``recall`` audits what the search finds against brute force.

Equal vectors are searched once and weighted by their number. Vectors that are null or
zero, or hold a null or non-finite component or another number of components than most,
link with nothing. Of several rows with one ``vec_id`` one vector counts, and the id gets one
row; rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.operators.graph import connected_components
from dealmart.session import cut_lineage

SAMPLE = 16384
SHARD = 250
MOST_CENTROIDS = 4096
VISITS = 8
# Clusters above this many vectors are divided again, by centroids fitted on about FIT of them.
LARGE = 8 * SHARD
FIT = 2048
MOST_CHILDREN = 64
CHILD_VISITS = 12
LEVELS = 5
CANDIDATES = 48
DEGREE = 16
ALPHA = 1.2
SLACK = 0.1


def unit_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, v): usable vectors at unit length, as bytes of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for i, v in zip(ids, batch.column(1)):
                v = v.values.to_numpy(zero_copy_only=False).astype(float) if v.is_valid else np.zeros(0)
                size = np.abs(v).max(initial=0)
                if np.isfinite(size) and size > 0:
                    v = v / size
                    out.append((i, (v / np.sqrt(v @ v)).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in out], pa.int64()), pa.array([v for _, v in out], pa.binary())], names=["vec_id", "v"]
            )

    return df.select(F.col(vec_id).cast("long"), embedding).mapInArrow(run, "vec_id long, v binary")


def matrix(column) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values)).reshape(len(values), -1)


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from evenly spaced rows of the sample."""
    centroids = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.where(size > 0, size, 1), centroids)
    return centroids


def nearest_cells(v: np.ndarray, centroids: np.ndarray, visits: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector the ``visits`` nearest centroids and all within range, with their cosines."""
    for first in range(0, len(v), 1024):
        for row in v[first : first + 1024] @ centroids.T:
            order = np.argsort(-row, kind="stable")[: max(visits, int((row >= least).sum()))]
            yield order, row[order]


def divide_large_cells(assigned: DataFrame, visits: int, least: float, large: int, shard: int) -> DataFrame:
    """``assigned`` with every cell of more than ``large`` vectors replaced by smaller ones.

    ``cells`` lists (cosine, cell) of the cells a vector visits, nearest first; it lives in the
    first. A cell that no centroids can divide stays as it is after a few attempts.
    """

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        k = max(2, min(MOST_CHILDREN, table["n"][0].as_py() // shard, table.num_rows // 4))
        centroids = fit_centroids(matrix(table["v"]), min(k, table.num_rows))
        return pa.table({"cell": table["cell"][:1], "centroids": pa.array([centroids.tobytes()], pa.binary())})

    def descend(asking: pa.Table, cells: pa.Table) -> pa.Table:
        ids, found, cosines = [], [], []
        if asking.num_rows and cells.num_rows:
            v, cell = matrix(asking["v"]), cells["cell"][0].as_py()
            centroids = np.frombuffer(cells["centroids"][0].as_py()).reshape(-1, v.shape[1])
            for i, (order, cosine) in zip(asking["vec_id"].to_pylist(), nearest_cells(v, centroids, visits, least)):
                ids += [i] * len(order)
                found += [f"{cell}/{c}" for c in order]
                cosines += cosine.tolist()
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cosine": pa.array(cosines, pa.float64()), "cell": pa.array(found, pa.string())})

    for level in range(LEVELS):
        sizes = assigned.groupBy(F.col("cells")[0]["cell"].alias("cell")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large)
        sizes = cut_lineage(sizes)
        if sizes.isEmpty():
            break
        chosen = F.pmod(F.xxhash64("vec_id", F.lit(level)), F.col("n")) < FIT
        fitted = cut_lineage(
            assigned.select("vec_id", "v", F.col("cells")[0]["cell"].alias("cell")).join(sizes, "cell").where(chosen)
            .groupBy("cell").applyInArrow(fit, "cell string, centroids binary")
        )
        # The vectors that visit a cell meet its centroids in chunks of bounded size.
        chunks = sizes.join(fitted, "cell").withColumn("chunks", F.ceil(F.col("n") / F.lit(large)).cast("int"))
        visiting = assigned.select("vec_id", F.explode("cells").alias("at")).select("vec_id", "at.cosine", "at.cell")
        asking = (
            assigned.select("vec_id", "v", F.explode("cells.cell").alias("cell"))
            .join(chunks.select("cell", "chunks"), "cell")
            .select("cell", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int").alias("chunk"), "vec_id", "v")
        )
        answering = chunks.select("cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "centroids")
        smaller = asking.groupBy("cell", "chunk").cogroup(answering.groupBy("cell", "chunk")).applyInArrow(
            descend, "vec_id long, cosine double, cell string"
        )
        ranked = F.sort_array(F.collect_list(F.struct("cosine", "cell")), asc=False)
        cells = (
            visiting.join(sizes, "cell", "left_anti").select("vec_id", "cosine", "cell").unionByName(smaller)
            .groupBy("vec_id").agg(ranked.alias("cells"))
            .select("vec_id", F.filter("cells", lambda x, i: (i < visits) | (x["cosine"] >= least)).alias("cells"))
        )
        assigned = cut_lineage(assigned.drop("cells").join(cells, "vec_id"))
    return assigned


def prune(near: np.ndarray, to_query: np.ndarray, between: np.ndarray) -> list[int]:
    """Of the candidates by falling cosine, those not better reached through a kept one."""
    kept, open_ = [], np.ones(len(near), bool)
    distance = 2 - 2 * to_query
    for i in range(len(near)):
        if open_[i]:
            kept.append(int(near[i]))
            if len(kept) == DEGREE:
                break
            open_ &= ALPHA * ALPHA * (2 - 2 * between[i]) > distance
    return kept


def build_graph(table: pa.Table) -> pa.Table:
    """Pruned adjacency lists among the vectors of one shard."""
    ids, v = np.array(table["vec_id"].to_pylist(), np.int64), matrix(table["v"])
    lists = []
    for first in range(0, len(v), 512):
        cosines = v[first : first + 512] @ v.T
        for i, row in enumerate(cosines, first):
            row[i] = -2
            near = np.argpartition(-row, CANDIDATES)[:CANDIDATES] if len(row) > CANDIDATES else np.arange(len(row))
            near = near[np.argsort(-row[near], kind="stable")]
            near = near[near != i]
            lists.append(prune(near, row[near], v[near] @ v[near].T))
    # Links back from the nearest ones, without which parts of dense groups can't be reached.
    back: list[list[int]] = [[] for _ in lists]
    for i, near in enumerate(lists):
        for j in near[:4]:
            if len(back[j]) < DEGREE:
                back[j].append(i)
    lists = [ids[near + more].tolist() for near, more in zip(lists, back)]
    return pa.table({"vec_id": ids, "near": pa.array(lists, pa.list_(pa.int64()))})


def search(v: np.ndarray, near: np.ndarray, entries: np.ndarray, query: np.ndarray, least: float) -> np.ndarray:
    """Members whose cosine to the query reaches ``least``, found along the graph.

    ``near`` has a row of neighbours per member, filled up with the member itself.
    """
    seen = np.zeros(len(v), bool)
    seen[entries] = True
    cosine = v[entries] @ query
    found = [entries[cosine >= least]]
    best = cosine.max()
    front = entries[np.argsort(-cosine)[:4]]
    while len(front):
        new = np.unique(near[front])
        new = new[~seen[new]]
        if not len(new):
            break
        seen[new] = True
        cosine = v[new] @ query
        found.append(new[cosine >= least])
        # Walk on while it gets nearer, and through everything close to the range.
        closer = cosine > best
        best = max(best, cosine.max())
        front = new[(cosine >= least - SLACK) | closer]
    return np.concatenate(found)


def _search_shard(least: float):
    def run(table: pa.Table) -> pa.Table:
        member = np.array(table["member"].to_pylist(), bool)
        ids, v = np.array(table["vec_id"].to_pylist(), np.int64), matrix(table["v"])
        weights = np.array(table["copies"].to_pylist(), np.int64)
        inside = np.flatnonzero(member)
        labels, counts = ids.copy(), np.zeros(len(ids), np.int64)
        if len(inside):
            mine, order = v[inside], np.argsort(ids[inside])
            sorted_ids = ids[inside][order]
            near = np.repeat(np.arange(len(inside))[:, None], 4 * DEGREE, axis=1)
            for i, row in enumerate(table["near"].filter(pa.array(member)).to_pylist()):
                row = np.array(row or [], np.int64)[: 4 * DEGREE]
                at = np.minimum(np.searchsorted(sorted_ids, row), len(order) - 1)
                row = order[at[sorted_ids[at] == row]]
                near[i, : len(row)] = row
            medoid = int((mine @ mine.mean(axis=0)).argmax())
            entries = np.unique(np.append(np.linspace(0, len(inside) - 1, 64).astype(int), medoid))
            parent = np.arange(len(ids))

            def root(x: int) -> int:
                while parent[x] != x:
                    parent[x] = parent[parent[x]]
                    x = parent[x]
                return x

            for q in range(len(ids)):
                start = np.append(entries, np.searchsorted(inside, q)) if member[q] else entries
                found = inside[search(mine, near, np.unique(start), v[q], least)]
                found = found[found != q]
                counts[q] = weights[found].sum()
                # One step up is enough for most: only roots that differ are joined.
                for other in np.unique(parent[found]):
                    a, b = root(q), root(int(other))
                    if a != b:
                        low, high = (a, b) if ids[a] < ids[b] else (b, a)
                        parent[high] = low
            labels = ids[[root(i) for i in range(len(ids))]]
        return pa.table({"vec_id": ids, "n": counts, "label": labels})

    return run


def near_duplicates(
    df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.95, seed: int = 0
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it stands for its component)."""
    df = df.where(F.col(vec_id).isNotNull())
    usable = cut_lineage(unit_vectors(df, vec_id, embedding).groupBy("vec_id").agg(F.min("v").alias("v")))
    width = usable.groupBy(F.length("v").alias("w")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "w").first()
    usable = usable.where(F.length("v") == (width.w if width else 0))
    # Equal vectors are represented by the first of them.
    classes = usable.groupBy("v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    points = cut_lineage(classes.select(F.col("first").alias("vec_id"), "v", "copies"))
    total = points.count()
    everything = df.select(F.col(vec_id).cast("long").alias("vec_id")).distinct()
    if not total:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = points.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(SAMPLE).collect()
    sample = np.frombuffer(b"".join(r.v for r in sample)).reshape(len(sample), -1)
    centroids = fit_centroids(sample, max(1, min(MOST_CENTROIDS, len(sample) // 4, total // SHARD)))
    visits = min(VISITS, len(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = nearest_cells(matrix(batch.column(1)), centroids, visits, least)
                cells = [[{"cosine": float(x), "cell": str(c)} for c, x in zip(*found)] for found in near]
                kind = pa.list_(pa.struct([("cosine", pa.float64()), ("cell", pa.string())]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, kind)], names=["vec_id", "v", "copies", "cells"])

    schema = "vec_id long, v binary, copies long, cells array<struct<cosine: double, cell: string>>"
    assigned = divide_large_cells(cut_lineage(points.mapInArrow(assign, schema)), CHILD_VISITS, least, LARGE, SHARD)
    assigned = assigned.withColumn("cells", F.col("cells.cell"))
    # What is left of differences in size: a cell is searched in parts, each by all its visitors.
    parts = assigned.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")

    overlapping = assigned.select("vec_id", "v", F.explode(F.slice("cells", 1, 2)).alias("cell"))
    graph = (
        overlapping.join(parts, "cell").select("cell", part, "vec_id", "v")
        .groupBy("cell", "part").applyInArrow(build_graph, "vec_id long, near array<long>")
        .groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    )
    members = (
        assigned.join(graph, "vec_id", "left")
        .withColumn("cell", F.col("cells")[0])
        .join(parts, "cell")
        .select("cell", part, "vec_id", "v", "copies", "near", F.lit(True).alias("member"))
    )
    # A vector asks every part of the cells it visits but the one it lives in.
    home = (F.col("rank") == 0) & (F.col("part") == F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    visitors = (
        assigned.select("vec_id", "v", "copies", F.posexplode("cells").alias("rank", "cell"))
        .join(parts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where(~home)
        .select("cell", "part", "vec_id", "v", "copies", F.lit(None).cast("array<long>").alias("near"), F.lit(False).alias("member"))
    )
    found = cut_lineage(
        members.unionByName(visitors).groupBy("cell", "part")
        .applyInArrow(_search_shard(least), "vec_id long, n long, label long")
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    per_class = (
        points.select("vec_id", "v", "copies")
        .join(links, "vec_id")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id")
        .select("v", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    )
    linked = usable.join(per_class, "v").select("vec_id", "n_links", "component_id")
    return everything.join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def recall(df: DataFrame, found: DataFrame, queries: int = 256, least: float = 0.95) -> float:
    """Share of the true links of a bounded number of vectors that ``found`` counts."""
    usable = unit_vectors(df, "vec_id", "embedding")
    asked = usable.orderBy(F.xxhash64("vec_id")).limit(queries).collect()
    ids, v = [r.vec_id for r in asked], np.frombuffer(b"".join(r.v for r in asked)).reshape(len(asked), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (v @ matrix(batch.column(1)).T >= least).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near)], names=["vec_id", "n"])

    true = usable.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    row = true.join(found, "vec_id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return row[0] / row[1] if row[1] else 1.0


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of near-duplicate vectors over all embeddings."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
