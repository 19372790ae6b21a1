"""Flattening of repeated (array) fields.

A repeated field is expanded with ``explode_outer`` one array level at a time, so a
NULL or empty list yields a single row with a NULL element and the parent row is
never lost. Sibling arrays expanded one after another give every combination of
their elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_levels(df: DataFrame, array_col: str | Column, steps: list[str], alias: str) -> DataFrame:
    """Expand nested arrays down to one leaf column named ``alias``.

    ``array_col`` is the outer array; ``steps`` are the struct field names to follow
    after each expansion, each naming either another array (expanded in turn) or,
    last, the leaf. Example: offers -> units -> otype is
    ``explode_levels(df, "offers", ["units", "otype"], "otype")``.
    """
    current = f"__{alias}_lvl0"
    out = df.withColumn(current, F.explode_outer(array_col))
    for depth, step in enumerate(steps):
        nxt = f"__{alias}_lvl{depth + 1}"
        is_last = depth == len(steps) - 1
        field = F.col(current).getField(step)
        if is_last:
            out = out.withColumn(alias, field).drop(current)
        else:
            out = out.withColumn(nxt, F.explode_outer(field)).drop(current)
            current = nxt
    return out
