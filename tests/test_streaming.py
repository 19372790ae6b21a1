"""Streaming jobs: several micro-batches and a restart give exactly the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import payments as pm
from dealmart.operators import ratings as rt
from dealmart.operators import sales as sa
from dealmart.operators import transactions as tx
from dealmart.sources.schemas import SOURCE_SCHEMAS
from dealmart.sources.stage import read_keyed, read_table
from dealmart.sources.tables import Sources
from dealmart.streaming import jobs as sj
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PARTS = 3


def _split(df, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``df`` as ``parts`` separate files (one folder each), rows split by a hash."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream(spark, landing: str, name: str):
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(landing)
    )


def test_voucher_revenue_stream_with_restart(spark):
    s = Sources(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    parts = _split(s.order_line, f"{work}/parts")
    landing = f"{work}/landing"
    spark.read.parquet(parts[0]).write.parquet(landing)
    first = sj.start_voucher_revenue(_stream(spark, landing, "order_line"), lambda: s.order_header,
                                     f"{work}/sink", f"{work}/store", f"{work}/ckpt")
    first.awaitTermination()
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_voucher_revenue(_stream(spark, landing, "order_line"), lambda: s.order_header,
                             f"{work}/sink", f"{work}/store", f"{work}/ckpt").awaitTermination()
    got = read_keyed(spark, f"{work}/sink")
    expected = tx.order_line_revenue(s.order_header, s.order_line).toPandas()
    assert_same_rows(got, expected)


def test_payment_state_stream(spark):
    s = Sources(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    landing = f"{work}/landing"
    for p in _split(s.payment_transaction, f"{work}/parts"):
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_order_payment_state(_stream(spark, landing, "payment_transaction"),
                                 f"{work}/sink", f"{work}/ckpt").awaitTermination()
    expected = pm.order_payment_summary(s.payment_transaction).toPandas()
    assert_same_rows(read_keyed(spark, f"{work}/sink"), expected)


def test_daily_billing_stream(spark):
    s = Sources(spark, data_dir("odd"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    landing = f"{work}/landing"
    for p in _split(s.order_line, f"{work}/parts"):
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_daily_billing(_stream(spark, landing, "order_line"), lambda: s.order_header, f"{work}/sink",
                           f"{work}/store", f"{work}/ckpt").awaitTermination()
    expected = sa.daily_merchant_billing(tx.order_line_revenue(s.order_header, s.order_line)).toPandas()
    assert_same_rows(read_keyed(spark, f"{work}/sink"), expected)


def test_outlet_snapshot_stream(spark):
    s = Sources(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    landing = f"{work}/landing"
    for p in _split(s.outlets_open_with_deals, f"{work}/parts"):
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_outlet_snapshot_merge(_stream(spark, landing, "outlets_open_with_deals"),
                                   f"{work}/sink", f"{work}/ckpt").awaitTermination()
    o = s.outlets_open_with_deals
    expected = o.groupBy(
        F.col("reporting_date").alias("report_date"), F.col("Deal_ID").alias("deal_id"),
        F.col("Merchant_ID").alias("merchant_id"),
    ).agg(
        F.max(F.when(F.col("Outlet_live_status") == "Live Outlet", 1).otherwise(0)).alias("is_live"),
        F.countDistinct("Outlet_live_status").alias("status_values"),
    ).toPandas()
    assert_same_rows(read_keyed(spark, f"{work}/sink"), expected)


def test_daily_deal_ratings_stream(spark):
    s = Sources(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    landing = f"{work}/landing"
    for p in _split(s.ratings_and_reviews, f"{work}/parts"):
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_daily_deal_ratings(_stream(spark, landing, "ratings_and_reviews"), lambda: s.order_header,
                                f"{work}/sink", f"{work}/store", f"{work}/ckpt").awaitTermination()
    reviews = s.ratings_and_reviews
    expected = rt.daily_deal_ratings(
        s.order_header, rt.order_ratings(reviews), rt.external_ratings(reviews)
    ).toPandas()
    assert_same_rows(read_table(spark, f"{work}/sink", "daily_deal_ratings"), expected)


def test_transaction_mart_stream_attempts_arrive_late(spark):
    s = Sources(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    line_parts = _split(s.order_line, f"{work}/lines")
    attempt_parts = _split(s.payment_transaction, f"{work}/attempts")
    lines_in, attempts_in = f"{work}/lines_in", f"{work}/attempts_in"
    for p in line_parts:
        spark.read.parquet(p).write.mode("append").parquet(lines_in)
    spark.read.parquet(attempt_parts[0]).write.parquet(attempts_in)

    def run():
        sj.start_transaction_mart(
            _stream(spark, lines_in, "order_line"), _stream(spark, attempts_in, "payment_transaction"),
            lambda: s.order_header, lambda: s.order_bom, f"{work}/sink", f"{work}/store", f"{work}/ckpt",
        ).awaitTermination()

    run()
    for p in attempt_parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(attempts_in)
    run()
    revenue = tx.order_line_revenue(s.order_header, s.order_line)
    expected = tx.transaction_mart(
        tx.order_line_cashback(revenue, s.order_bom),
        tx.cash_payments(s.payment_transaction),
        tx.credit_payments(s.payment_transaction),
    ).toPandas()
    assert_same_rows(read_keyed(spark, f"{work}/sink").select(*tx.MART_COLUMNS), expected)


def test_every_order_of_arrival_gives_the_same_tables(spark):
    """Headers arrive while the streams run, some after their lines; the first batches hold
    only attempts, only lines of unknown orders and only external reviews."""
    s = Sources(spark, data_dir("odd"))
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    local = C.local_date("createdat")
    first_day = s.order_header.select(F.min(local)).first()[0]
    # Orders of four days; the lines of all others wait for good.
    known = s.order_header.where(local < F.date_add(F.lit(first_day), 4))
    late = F.pmod("orderid", F.lit(2)) == 0
    external = F.coalesce(F.col("source").isin("ZOMATO", "TRIPADVISOR"), F.lit(False))
    steps = [
        {"payment_transaction": s.payment_transaction, "order_header": known.limit(0),
         "order_line": s.order_line.limit(0), "ratings_and_reviews": s.ratings_and_reviews.where(external)},
        {"order_line": s.order_line.where(late)},
        {"order_header": known.where(~late), "ratings_and_reviews": s.ratings_and_reviews.where(~external)},
        {"order_header": known.where(late), "order_line": s.order_line.where(~late)},
        # A review without vouchers changes no result, but makes a micro-batch.
        {"ratings_and_reviews": s.ratings_and_reviews.where(~external).limit(1)},
    ]

    def headers():
        return spark.read.schema(SOURCE_SCHEMAS["order_header"]).parquet(f"{work}/order_header")

    def stream(name):
        return spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(f"{work}/{name}")

    def places(job):
        return [f"{work}/{job}/{x}" for x in ("sink", "store", "ckpt")]

    for step in steps:
        for name, rows in step.items():
            rows.write.mode("append").parquet(f"{work}/{name}")
        for query in [
            sj.start_voucher_revenue(stream("order_line"), headers, *places("revenue")),
            sj.start_daily_billing(stream("order_line"), headers, *places("billing")),
            sj.start_daily_deal_ratings(stream("ratings_and_reviews"), headers, *places("ratings")),
            sj.start_transaction_mart(stream("order_line"), stream("payment_transaction"), headers,
                                      lambda: s.order_bom, *places("mart")),
        ]:
            query.awaitTermination()
    revenue = tx.order_line_revenue(known, s.order_line)
    reviews = s.ratings_and_reviews
    assert_same_rows(read_keyed(spark, f"{work}/revenue/sink"), revenue.toPandas())
    assert_same_rows(read_keyed(spark, f"{work}/billing/sink"), sa.daily_merchant_billing(revenue).toPandas())
    assert_same_rows(
        read_table(spark, f"{work}/ratings/sink", "daily_deal_ratings"),
        rt.daily_deal_ratings(known, rt.order_ratings(reviews), rt.external_ratings(reviews)).toPandas(),
    )
    assert_same_rows(
        read_keyed(spark, f"{work}/mart/sink").select(*tx.MART_COLUMNS),
        tx.transaction_mart_from_sources(
            known, s.order_line, s.order_bom, s.payment_transaction
        ).toPandas(),
    )


def test_gateway_health_stream_with_restart_and_late_rows(spark):
    log = Sources(spark, data_dir("sf0.01")).payment_attempt_log
    work = tempfile.mkdtemp(prefix="dealmart-stream-")
    parts = _split(log, f"{work}/parts")
    landing = f"{work}/landing"
    stream = lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    spark.read.parquet(parts[0]).write.parquet(landing)
    sj.start_gateway_health(stream(), f"{work}/sink", f"{work}/ckpt").awaitTermination()
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(landing)
    sj.start_gateway_health(stream(), f"{work}/sink", f"{work}/ckpt").awaitTermination()
    assert_same_rows(read_keyed(spark, f"{work}/sink"), pm.gateway_health(log).toPandas())


def test_rows_of_orders_with_a_header_are_told_apart_without_a_shuffle(spark):
    s = Sources(spark, data_dir("sf0.001"))
    store = tempfile.mkdtemp(prefix="dealmart-stream-")
    ready, waiting = sj._dated(s.order_line, s.order_header, "orderid", store)
    assert "hashpartitioning" not in ready._jdf.queryExecution().executedPlan().toString()
    known = s.order_line.join(s.order_header.select("orderid"), "orderid", "left_semi")
    assert (ready.count(), waiting.count()) == (known.count(), s.order_line.distinct().exceptAll(known.distinct()).count())
