"""Predictive jobs, checked on held-out data against simple baselines."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from dealmart.operators import models as md
from dealmart.operators import transactions as tx
from dealmart.sources.tables import Sources
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def revenue(src):
    return tx.order_line_revenue(src.order_header, src.order_line)


def _log_loss(rows, p_of):
    eps = 1e-9
    total = 0.0
    for r in rows:
        p = min(max(p_of(r), eps), 1 - eps)
        total -= math.log(p) if r[0] else math.log(1 - p)
    return total / len(rows)


def test_payment_failure_beats_constant_rate(src):
    scored = md.payment_failure_model(src.payment_transaction, src.order_header)
    everything = scored.collect()
    gateway = src.payment_transaction.where("transactiontype = 2").distinct().count()
    assert len(everything) == gateway
    assert all(0.0 <= r.failure_probability <= 1.0 for r in everything)
    rows = [(r.failed, r.failure_probability) for r in everything if r.held_out and r.failed is not None]
    rate = sum(1 for f, _ in rows if f) / len(rows)
    assert _log_loss(rows, lambda r: r[1]) <= _log_loss(rows, lambda r: rate) + 0.01


def test_refund_risk_beats_constant_rate(src, revenue):
    scored = md.voucher_refund_model(revenue, src.order_header, src.deal)
    assert scored.count() == revenue.select("voucher_id").distinct().count()
    held = [(r.refunded, r.refund_risk) for r in scored.where("held_out").collect()]
    rate = sum(1 for f, _ in held if f) / len(held)
    assert _log_loss(held, lambda r: r[1]) <= _log_loss(held, lambda r: rate) + 0.01


def test_demand_forecast_backtest(revenue):
    daily = md.daily_deal_sales(revenue)
    last = daily.agg(F.max("order_date")).first()[0]
    origin = last - dt.timedelta(days=14)
    fc = md.deal_demand_forecast(revenue.where(F.col("order_date") <= F.lit(origin)), origin=origin)
    assert fc.where(F.col("forecast_vouchers") < 0).count() == 0
    # Also deals that have not sold for long get a forecast.
    past = revenue.where((F.col("order_date") <= F.lit(origin)) & F.col("deal_id").isNotNull())
    assert fc.select("deal_id").distinct().count() == past.select("deal_id").distinct().count()
    actual = daily.where((F.col("order_date") > F.lit(origin)) & (F.col("order_date") <= F.lit(last)))
    joined = fc.join(
        actual.withColumnRenamed("order_date", "forecast_date"), ["deal_id", "forecast_date"], "left"
    ).fillna(0, subset=["vouchers"])
    # The forecast is an expected count, so it is judged by squared error (absolute
    # error would favour forecasting the median, zero, on sparse daily sales).
    err = joined.agg(
        F.avg((F.col("forecast_vouchers") - F.col("vouchers")) ** 2).alias("model"),
        F.avg(F.col("vouchers") ** 2).alias("zero"),
        F.sum("forecast_vouchers").alias("forecast_total"),
        F.sum("vouchers").alias("actual_total"),
    ).first()
    assert err.model < err.zero
    assert 0.5 * err.actual_total <= err.forecast_total <= 2.0 * err.actual_total


def test_segments_cover_every_merchant(src, revenue):
    seg = md.merchant_segments(revenue, src.ratings_and_reviews, src.outlets_open_with_deals, k=4)
    assert seg.count() == seg.select("merchant_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    # Score the clustering in the space the model uses: standardized log billing,
    # refund rate, rating (missing filled with the mean) and live days.
    mean_rating = seg.agg(F.avg("mean_rating")).first()[0]
    prepared = seg.withColumn("log_billing", F.log1p("billing")).withColumn(
        "rating_filled", F.coalesce(F.col("mean_rating"), F.lit(mean_rating))
    )
    raw = VectorAssembler(
        inputCols=["log_billing", "refund_rate", "rating_filled", "live_days"], outputCol="raw"
    ).transform(prepared)
    feats = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    score = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(feats)
    assert score > 0


def test_rating_forecast_backtest(src, revenue):
    until = dt.date(2017, 3, 1)
    fc = md.merchant_rating_forecast(revenue, src.ratings_and_reviews, src.order_header, until=until)
    assert fc.where((F.col("predicted_mean_rating") < 1) | (F.col("predicted_mean_rating") > 5)).count() == 0
    history = md.merchant_month_history(revenue, src.ratings_and_reviews, src.order_header)
    actual = history.where(F.col("month") == F.lit(until)).select("merchant_id", "mean_rating")
    pairs = fc.where(F.col("forecast_month") == F.lit(until)).join(actual, "merchant_id").collect()
    assert pairs
    mean = sum(p.mean_rating for p in pairs) / len(pairs)
    model = sum((p.predicted_mean_rating - p.mean_rating) ** 2 for p in pairs)
    constant = sum((mean - p.mean_rating) ** 2 for p in pairs)
    assert model <= constant * 1.5


# Made-up rows with a planted link, which a constant guess can't follow.


def _held_out_losses(rows) -> tuple[float, float]:
    """Log loss of the model and of the constant rate on (outcome, probability) pairs."""
    rate = sum(1 for y, _ in rows if y) / len(rows)
    return _log_loss(rows, lambda r: r[1]), _log_loss(rows, lambda r: rate)


def test_payment_failure_follows_the_gateway(spark):
    rng = random.Random(2)
    modes = [(i, rng.choice([1, 2])) for i in range(2000)]
    paid = [(i, 2, m, 22 if rng.random() < (0.8 if m == 1 else 0.1) else 23) for i, m in modes]
    attempts = spark.createDataFrame(paid, "orderid long, transactiontype int, paymentmode int, status int")
    header = spark.createDataFrame(
        [(i, "app", 1000, 1000, i * 60_000) for i, _ in modes],
        "orderid long, source string, payable long, totalprice long, createdat long",
    )
    found = md.payment_failure_model(attempts, header).where("held_out").select("failed", "failure_probability")
    model, constant = _held_out_losses(found.collect())
    assert model < 0.8 * constant


def test_refund_risk_follows_the_merchant(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        merchant = rng.randrange(10)
        refunded = rng.random() < (0.7 if merchant < 3 else 0.05)
        rows.append((i, i, merchant, 100 + i % 7, 50.0, "Refunded" if refunded else "Redeemed"))
    revenue = spark.createDataFrame(
        rows, "voucher_id long, order_id long, merchant_id long, deal_id long, unit_price double, order_status string"
    )
    header = revenue.selectExpr("order_id AS orderid", "'web' AS source", "CAST(NULL AS string) AS promocode")
    deal = spark.createDataFrame([(100 + k, "food") for k in range(7)], "_id long, categoryId string")
    found = md.voucher_refund_model(revenue, header, deal).where("held_out").select("refunded", "refund_risk")
    model, constant = _held_out_losses(found.collect())
    assert model < 0.8 * constant


def _reviews(spark, ratings: list[tuple]):
    """Reviews, orders and vouchers of (merchant, month of 2020, rating), one order each."""
    orders = [(i, int(dt.datetime(2020, month, 15, tzinfo=dt.UTC).timestamp() * 1000)) for i, (_, month, _) in enumerate(ratings)]
    reviews = [(m, "INHOUSE", float(r), ([(i, 5)],)) for i, (m, _, r) in enumerate(ratings)]
    revenue = [(m, dt.date(2020, month, 15), i, "Redeemed") for i, (m, month, _) in enumerate(ratings)]
    return (
        spark.createDataFrame(revenue, "merchant_id long, order_date date, voucher_id long, order_status string"),
        spark.createDataFrame(
            reviews,
            "toMemberId long, source string, rating double, "
            "RatingContext struct<vouchers: array<struct<orderId: long, dealId: long>>>",
        ),
        spark.createDataFrame(orders, "orderid long, createdat long"),
    )


def test_trailing_rating_covers_calendar_months(spark):
    history = md.merchant_month_history(*_reviews(spark, [(1, 1, 1), (1, 2, 2), (1, 4, 4), (1, 8, 5), (2, 4, 3)]))
    found = {(r.merchant_id, r.month.month): (r.trailing_rating, r.label) for r in history.collect()}
    assert found == {(1, 1): (1.0, 2.0), (1, 2): (1.5, None), (1, 4): (3.0, None), (1, 8): (5.0, None), (2, 4): (3.0, None)}


def test_rating_forecast_follows_the_merchant(spark):
    rng = random.Random(4)
    usual = {m: rng.uniform(1.5, 4.5) for m in range(150)}
    rows = [(m, month, usual[m] + rng.gauss(0, 0.3)) for m in usual for month in range(1, 7)]
    found = md.merchant_rating_forecast(*_reviews(spark, rows)).where("held_out").collect()
    mean = sum(usual[r.merchant_id] for r in found) / len(found)
    model = sum((r.predicted_mean_rating - usual[r.merchant_id]) ** 2 for r in found)
    assert len(found) >= 10
    assert model < 0.25 * sum((mean - usual[r.merchant_id]) ** 2 for r in found)
