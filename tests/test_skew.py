"""Jobs stay exact when one merchant, deal and customer hold a third of the rows and
adaptive execution splits skewed partitions."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dealmart.operators import merchants as mc
from dealmart.operators import sales as sa
from dealmart.operators import transactions as tx
from dealmart.plans import run
from dealmart.sources.schemas import SOURCE_SCHEMAS
from dealmart.sources.tables import Sources
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

HOT = {"merchant": 999001, "deal": 99900001, "customer": 77}

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_root(spark):
    """A copy of the smallest tables where a third of the rows move to one hot key."""
    s = Sources(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="dealmart-skew-")
    third = F.pmod(F.xxhash64("orderid"), F.lit(3)) == 0
    tables = {name: s.table(name) for name in SOURCE_SCHEMAS}
    tables["order_line"] = (
        tables["order_line"]
        .withColumn("merchantid", F.when(third, F.lit(HOT["merchant"])).otherwise(F.col("merchantid")))
        .withColumn("dealid", F.when(third, F.lit(HOT["deal"])).otherwise(F.col("dealid")))
    )
    tables["order_header"] = tables["order_header"].withColumn(
        "customerid", F.when(third, F.lit(HOT["customer"])).otherwise(F.col("customerid"))
    )
    hot_day = F.pmod(F.xxhash64("Deal_ID", "reporting_date"), F.lit(3)) == 0
    tables["outlets_open_with_deals"] = tables["outlets_open_with_deals"].withColumn(
        "Merchant_ID", F.when(hot_day, F.lit(HOT["merchant"])).otherwise(F.col("Merchant_ID"))
    )
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


CASES = [
    ("transaction_mart", tx.TRANSACTION_MART_SQL),
    ("merchant_daily_mart", mc.MERCHANT_DAILY_MART_SQL),
    ("daily_merchant_billing", sa.DAILY_MERCHANT_BILLING_SQL),
    ("customer_order_summary", sa.CUSTOMER_ORDER_SUMMARY_SQL),
    ("deal_rolling_sales", sa.DEAL_ROLLING_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_exact_under_skew_splitting(spark, skewed_root, name, sql):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        got = getattr(run, name)(spark, skewed_root)
        assert_same_rows(got, duck_for(skewed_root).execute(sql).df())
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
