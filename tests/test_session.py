"""Lineage cuts: computed once, and no more files than the rows need."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealmart.session import cut_lineage


def test_cut_lineage_computes_once_and_merges_small_partitions(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        few = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
        cut = cut_lineage(few.mapInArrow(count, few.schema))
        assert seen.value == 7
        assert cut.rdd.getNumPartitions() < 10
        assert {(r["k"], r["count"]) for r in cut.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
