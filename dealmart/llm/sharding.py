"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns ``REPLICAS`` places on a ring of ``CELLS`` cells. A document's cell comes
from a hash of its text, and it belongs to the shard whose place follows clockwise. A shard
takes no more than its share of the rows; what overflows continues clockwise to the next
shard with room. So row counts differ by one at most, copies of a text stay together unless
a shard fills up among them, and when rows or shards are added most documents stay put.

The walk around the ring needs only the number of documents per cell, a table of fixed
size. Documents then find their shard by joining their rank in the cell. Null texts count
as empty ones. Repeated rows each get a place. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.llm.ranks import with_ranks
from dealmart.session import cut_lineage

CELLS = 1 << 14
REPLICAS = 64


def ring(shards: int, replicas: int = REPLICAS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order; a cell holds one at most."""
    taken: dict[int, int] = {}
    for replica in range(replicas):
        for shard in range(shards):
            cell = crc32(f"shard {shard} place {replica}".encode()) % CELLS
            while cell in taken:
                cell = (cell + 1) % CELLS
            taken[cell] = shard
    return sorted(taken.items())


def walk(counts: dict[int, int], shards: int, replicas: int = REPLICAS) -> list[tuple[int, int, int, int, int]]:
    """Deal the documents of every cell: (cell, first rank, end rank, shard, first slot)."""
    nodes = ring(shards, replicas)
    places = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, pieces, waiting = [0] * shards, [], []

    def take(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard])
        if n:
            pieces.append((cell, first, first + n, shard, filled[shard]))
            room[shard] -= n
            filled[shard] += n
        return n

    for cell, n in sorted(counts.items()):
        at = bisect_left(places, cell) % len(nodes)
        taken = take(cell, 0, n, nodes[at][1])
        if taken < n:
            waiting.append((cell, taken, n - taken, at))
    for cell, first, n, at in waiting:
        while n:
            at = (at + 1) % len(nodes)
            taken = take(cell, first, n, nodes[at][1])
            first, n = first + taken, n - taken
    return pieces


def with_shards(df: DataFrame, shards: int, key: str, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... inside the shard) to every row.

    ``key`` places a row on the ring; ``order`` names columns that tell rows apart. Columns of
    ``df`` named like the new ones are replaced. ``df`` is read several times; pass a stored or
    checkpointed one.
    """
    placed = df.withColumn("__cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    counts = {r["__cell"]: r["n"] for r in placed.groupBy("__cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = df.sparkSession.createDataFrame(
        walk(counts, shards), "__cell int, __first long, __end long, __shard int, __slot long"
    )
    ranked = with_ranks(placed, "__cell", order, "__rank")
    inside = (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__end"))
    return (
        ranked.join(plan, "__cell")
        .where(inside)
        .withColumns({"shard": F.col("__shard"), "slot": F.col("__slot") + F.col("__rank") - F.col("__first")})
        .drop("__cell", "__first", "__end", "__shard", "__slot", "__rank")
    )


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    body = F.coalesce("text", F.lit(""))
    docs = cut_lineage(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select(
            "doc_id",
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("text_hash"),
        )
    )
    return with_shards(docs, shards, "text_hash", ["text_hash", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
