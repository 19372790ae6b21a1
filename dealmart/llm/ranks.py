"""Gapless row numbers inside groups of any size, without a task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(df: DataFrame, group: str, order: list[str], into: str = "rank") -> DataFrame:
    """Add ``into``: 0, 1, 2, ... inside every value of ``group``.

    A group is dealt into as many shares as there are shuffle partitions, by a hash of the
    ``order`` columns, which must tell its rows apart. Rows are numbered inside their share
    and moved up by the size of the shares before it, so a group that holds a third of all
    rows is numbered by many tasks. ``df`` is read twice; pass a stored or checkpointed one.
    """
    shares = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__share", F.pmod(F.xxhash64(*order), F.lit(shares)).cast("int"))
    before = Window.partitionBy(group).orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "__share")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(group, "__share", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    )
    inside = Window.partitionBy(group, "__share").orderBy(*order)
    return (
        dealt.withColumn("__row", F.row_number().over(inside))
        .join(offsets, [group, "__share"])
        .withColumn(into, F.col("__before") + F.col("__row") - 1)
        .drop("__share", "__before", "__row")
    )
