"""Properties every run must keep: no duplicate rows, disjoint rating sources, and
results independent of the number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealmart.plans import run
from tests.conftest import data_dir

DISTINCT_JOBS = [
    "order_line_revenue", "order_line_cashback", "credit_payments", "cash_payments",
    "transaction_mart", "merchant_deal_catalog", "external_ratings", "order_ratings",
    "daily_deal_ratings", "outlet_daily_status",
]


@pytest.mark.parametrize("name", DISTINCT_JOBS)
def test_no_duplicate_rows(spark, name):
    df = getattr(run, name)(spark, data_dir("odd"))
    assert df.count() == df.distinct().count()


def test_daily_means_and_external_ratings_share_no_merchant(spark):
    root = data_dir("sf0.01")
    daily = run.daily_deal_ratings(spark, root).select("merchant_id")
    external = run.external_ratings(spark, root).select("merchant_id")
    assert daily.join(external, "merchant_id").count() == 0


def test_merchant_mart_rows_are_catalog_times_status(spark):
    root = data_dir("sf0.01")
    fan = run.merchant_mart_fanout(spark, root)
    assert fan.where(F.col("mart_rows") != F.col("catalog_rows") * F.col("status_rows")).count() == 0


@pytest.mark.parametrize("name", ["transaction_mart", "merchant_daily_mart", "late_arrival_profile"])
def test_independent_of_partition_count(spark, name):
    root = data_dir("sf0.001")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(getattr(run, name)(spark, root).cache())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results[-1].count()
    a, b = results
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cluster_conf_scales_with_input():
    from dealmart.session import cluster_conf

    small, large = cluster_conf(10 * 1024**3), cluster_conf(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000 or int(
        large["spark.sql.shuffle.partitions"]
    ) == 4 * 100 * 1024**4 // (256 * 1024**2)
