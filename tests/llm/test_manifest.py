"""The manifest against a plain recursive Merkle tree over made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dealmart.llm.manifest import OpenTree, fold, row_digest, with_witnesses, witness_digest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and for every leaf its siblings from the leaf up, as text."""
    below, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        up, over = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j in range(len(run)):
                for leaf in below[i + j]:
                    proofs[leaf] += "".join(run[:j] + run[j + 1 :])
            up.append(_hash("".join(run)))
            over.append(sum(below[i : i + 3], []))
        nodes, below = up, over
    return nodes[0], proofs


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7, 9, 10, 28, 82])
def test_appended_tree(n):
    leaves = [_hash(str(i)) for i in range(n)]
    tree = OpenTree()
    for leaf in leaves:
        tree.append(bytes.fromhex(leaf))
    root, proofs = _tree(leaves)
    assert tree.close().hex() == root
    assert ["".join((s["left"] + s["right"]).hex() for s in w) for w in tree.witness] == proofs


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_plain_tree(spark, height):
    sizes = {None: 4, "": 1, "b": 95, "z": 10, "é": 28}  # in order of their bytes
    # The columns root and position clash with names that the job uses itself.
    rows = [(i, s, f"text {i}" if i % 5 else None, i) for s, n in sizes.items() for i in range(n)] + [(3, "z", "text 3", 3)]
    df = spark.createDataFrame(rows, "id long, source string, root string, position long")
    leaf = row_digest("id", "source", "root")
    found = with_witnesses(df.withColumn("leaf", leaf).repartition(5), order=["id"], height=height)
    found = found.select(
        "source", "id", "position", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof"),
        fold(F.col("leaf"), F.col("witness")).alias("folded"), fold(F.sha2("leaf", 256), F.col("witness")).alias("other"),
    ).collect()
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = [(s, sorted((r[0], _hash("".join(map(value, r[:3])))) for r in rows if r[1] == s)) for s in sizes]
    subtrees = [_tree([d for _, d in leaves]) for _, leaves in groups]
    root, tops = _tree([subroot for subroot, _ in subtrees])
    expected = sorted(
        (str(s), i, d, subroot, root, _hash(proof + top))
        for (s, leaves), (subroot, proofs), top in zip(groups, subtrees, tops)
        for (i, d), proof in zip(leaves, proofs)
    )
    assert sorted((str(r.source), r.id, r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root != r.other and r.position == r.id for r in found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, source string, leaf string")
    assert with_witnesses(empty, order=["id"]).count() == 0
