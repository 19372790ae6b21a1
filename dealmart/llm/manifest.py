"""Merkle manifest of a dataset: a root digest, and for every row a witness that leads to it.

Rows are leaves, ordered inside their group. Every three neighbouring nodes are hashed to
one, until a group has one node, its subroot; the subroots, in order of their groups, are
joined in the same way to the root. Whoever knows the root can check a single row with its
witness, without the other rows.

A tree is built by appending leaves one after another (``OpenTree``). Each leaf keeps a partial
witness; whenever the three nodes of an open subtree are complete, the witnesses below them
grow by one step. Blocks of ``3 ** HEIGHT`` neighbouring leaves are built by separate tasks.
Their roots are appended to further trees in the same way, round after round, and each leaf's
witness is continued by that of its block. So a group with a third of all rows is built by
many tasks, and no task holds more than one block.

Null groups come first. Rows with equal order columns are ordered by their digest. An empty
table gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.session import cut_lineage

ARITY = 3
HEIGHT = 7
STEPS = "array<struct<left:binary,right:binary>>"


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; '-' if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and its witness lead to."""
    text = lambda x: F.lower(F.hex(x))
    step = lambda node, s: F.sha2(F.concat(text(s["left"]), node, text(s["right"])), 256)
    return F.aggregate(witness, leaf, step)


def witness_digest(witness: Column) -> Column:
    """Digest of a witness: its digests from the leaf up, in each step from left to right."""
    text = F.transform(witness, lambda s: F.concat(F.lower(F.hex(s["left"])), F.lower(F.hex(s["right"]))))
    return F.sha2(F.array_join(text, ""), 256)


class OpenTree:
    """A tree that leaves are appended to; ``witness`` holds the steps known for each leaf."""

    def __init__(self):
        self.levels: list[list[tuple[bytes, int]]] = [[]]  # open nodes: digest, first leaf below
        self.witness: list[list[dict[str, bytes]]] = []

    def append(self, leaf: bytes) -> None:
        self.witness.append([])
        self._add(0, leaf, len(self.witness) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((digest, first))
        if len(self.levels[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        """Hash the open nodes of a level to one and extend the witnesses below them."""
        nodes, self.levels[level] = self.levels[level], []
        digests = [d for d, _ in nodes]
        ends = [first for _, first in nodes[1:]]
        # The last node ends where the next one of its level would begin.
        ends.append(min(nodes[-1][1] + ARITY**level, len(self.witness)))
        for i, ((_, first), end) in enumerate(zip(nodes, ends)):
            step = {"left": b"".join(digests[:i]), "right": b"".join(digests[i + 1 :])}
            for leaf in range(first, end):
                self.witness[leaf].append(step)
        self._add(level + 1, sha256("".join(d.hex() for d in digests).encode()).digest(), nodes[0][1])

    def close(self, height: int | None = None) -> bytes:
        """Join what is still open and return the root, at ``height`` if one is given."""
        level = 0
        while True:
            nodes = self.levels[level]
            last = not any(self.levels[level + 1 :]) and len(nodes) == 1
            if last and (height is None or level == height):
                return nodes[0][0]
            if nodes:
                self._join(level)
            level += 1


def _block(height: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        tree = OpenTree()
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(height if table["several"][0].as_py() else None)
        steps = pa.array(tree.witness, pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))
        keep = table.select(["grp", "position", "block"])
        return keep.append_column("steps", steps).append_column("top", pa.array([root] * len(table)))

    return run


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, 0, 1, 2, ... inside each ``group`` in the given order, and ``rows``.

    Rows are range-partitioned by group and order, so a large group spans many tasks; a
    row's position is its place in its partition, moved up by the rows of its group before.
    """
    number = F.monotonically_increasing_id()
    placed = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = cut_lineage(placed.withColumns({"part": F.shiftright(number, 33), "place": number}))
    counts = stored.groupBy(group, "part").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col(group).alias("of_group"),
        F.col("part").alias("of_part"),
        "start",
        F.sum("n").over(whole).alias("rows"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
    )
    same = stored[group].eqNullSafe(counts["of_group"]) & (stored["part"] == counts["of_part"])
    return (
        stored.join(counts, same)
        .withColumn("position", F.col("place") - F.col("start") + F.col("before"))
        .drop("part", "place", "of_group", "of_part", "start", "before")
    )


def trees(leaves: DataFrame, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """Witnesses and roots of one tree per ``grp`` over (grp, position, rows, digest).

    Returns (grp, position, witness) for every leaf and (grp, root) for every tree.
    """
    size = ARITY**height
    rounds, level = [], leaves
    largest = leaves.agg(F.max("rows")).first()[0] or 0
    while True:
        blocks = level.select(
            "grp",
            "position",
            "digest",
            F.floor(F.col("position") / size).alias("block"),
            (F.col("rows") > size).alias("several"),
        )
        built = cut_lineage(
            blocks.groupBy("grp", "block").applyInArrow(
                _block(height), f"grp long, position long, block long, steps {STEPS}, top binary"
            )
        )
        rounds.append(built.select("grp", "position", "block", "steps"))
        tops = built.groupBy("grp", "block").agg(F.first("top").alias("digest"))
        if largest <= size:
            break
        largest = -(-largest // size)
        count = F.count(F.lit(1)).over(Window.partitionBy("grp"))
        level = tops.select("grp", F.col("block").alias("position"), count.alias("rows"), "digest")
    # From the last round down: a block's own witness continues that of everything in it.
    above = None
    for built in reversed(rounds):
        if above is not None:
            upper = above.select("grp", F.col("position").alias("block"), F.col("witness").alias("upper"))
            built = built.join(upper, ["grp", "block"]).withColumn("steps", F.concat("steps", "upper"))
        above = built.select("grp", "position", F.col("steps").alias("witness"))
    return above, tops.select("grp", F.col("digest").alias("root"))


def with_witnesses(
    df: DataFrame, leaf: str = "leaf", group: str = "source", order: list[str] | None = None, height: int = HEIGHT
) -> DataFrame:
    """``df`` with ``subroot``, ``root`` and ``witness``; columns of these names are replaced.

    ``leaf`` holds the digest of each row, such as ``row_digest`` gives, ``group`` decides its
    subtree and ``order`` its place there. The witness leads from the leaf to the root.
    """
    order = [*(order or []), leaf]
    kept = [c for c in df.columns if c.lower() not in ("subroot", "root", "witness")]
    rows = cut_lineage(
        df.select(F.struct(*kept).alias("row"), F.col(group).alias("of"), *(F.col(c).alias(f"by{i}") for i, c in enumerate(order)))
    )
    rows = numbered(rows, "of", [f"by{i}" for i in range(len(order))]).select(
        "row", "of", "position", "rows", F.unhex(f"by{len(order) - 1}").alias("digest")
    )
    # Groups are numbered in order; their numbers are the positions of their subroots.
    groups = rows.where("position = 0").select("of", F.lit(0).cast("long").alias("grp"))
    groups = cut_lineage(numbered(groups, "grp", ["of"]))
    ids = groups.select(F.col("of").alias("of_id"), F.col("position").alias("grp"))
    leaves = cut_lineage(rows.join(ids, rows["of"].eqNullSafe(ids["of_id"])).drop("of", "of_id"))
    low, subroots = trees(leaves.select("grp", "position", "rows", "digest"), height)
    subroots = cut_lineage(subroots)
    top_leaves = subroots.join(
        groups.select(F.col("position").alias("grp"), F.col("rows")), "grp"
    ).select(F.lit(0).cast("long").alias("grp"), F.col("grp").alias("position"), "rows", F.col("root").alias("digest"))
    high, root = trees(top_leaves, height)
    tops = (
        subroots.select("grp", F.lower(F.hex("root")).alias("subroot"))
        .join(high.select(F.col("position").alias("grp"), F.col("witness").alias("upper")), "grp")
        .crossJoin(root.select(F.lower(F.hex("root")).alias("root")))
    )
    return (
        leaves.select("row", "grp", "position")
        .join(low, ["grp", "position"])
        .join(tops, "grp")
        .select("row.*", "subroot", "root", F.concat("witness", "upper").alias("witness"))
    )
