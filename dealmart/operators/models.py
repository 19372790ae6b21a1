"""Predictive jobs built with Spark ML: payment failure, voucher refund risk, deal demand,
merchant segments and next-month merchant rating.

Features are computed with DataFrame aggregations and joins; models train with Spark
ML estimators, which fit over partitioned data (no collection of training rows to the
driver). Train and held-out rows are split by a seeded hash of the entity (order,
voucher, merchant), so a recomputation after executor loss gives the same split and
the held-out rows never leak into training statistics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.outlets import _merchant_days
from dealmart.operators.ratings import order_ratings
from dealmart.session import cut_lineage

HOLDOUT_PERCENT = 20
# Decoded statuses that count as a refund or cancellation.
REFUND_STATUSES = (C.ORDER_STATUS[16], C.ORDER_STATUS[17])


def split_flag(seed: int, *cols: str):
    """True for the held-out share of entities, by a seeded hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(100)) < HOLDOUT_PERCENT


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
    return stages


def _probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def payment_failure_model(payment_transaction: DataFrame, order_header: DataFrame, seed: int = 17) -> DataFrame:
    """Chance that a gateway payment attempt fails, from gateway, platform, amount and local hour.

    Trains a logistic regression on the decided (failed or successful) distinct gateway
    attempts of the training orders and scores every gateway attempt, also undecided ones
    (``failed`` is NULL) and those of unknown orders. ``held_out`` marks the attempts of
    orders the model never saw.
    """
    decided = F.col("status").isin(C.FAILED_STATUS, C.SUCCESSFUL_STATUS)
    attempts = (
        payment_transaction.where(F.col("transactiontype") == C.CASH_TYPE)
        .distinct()
        .join(order_header.select("orderid", "source", "payable", "totalprice", "createdat"), "orderid", "left")
        .select(
            F.col("orderid").alias("order_id"),
            F.coalesce(C.decode_gateway("paymentmode"), F.lit("unknown")).alias("payment_gateway"),
            F.coalesce(C.normalized_text("source"), F.lit("unknown")).alias("platform"),
            C.major_units(F.coalesce("payable", "totalprice")).alias("amount"),
            F.coalesce(C.local_hour("createdat"), F.lit(-1)).cast("string").alias("local_hour"),
            F.when(decided, (F.col("status") == C.FAILED_STATUS).cast("double")).alias("failed"),
        )
        .withColumn("log_amount", F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))))
        .withColumn("held_out", split_flag(seed, "order_id"))
    )
    cats = ["payment_gateway", "platform", "local_hour"]
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(inputCols=[f"{c}__vec" for c in cats] + ["log_amount"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(attempts.where(~F.col("held_out") & F.col("failed").isNotNull()))
    scored = model.transform(attempts)
    return scored.select(
        "order_id",
        "payment_gateway",
        "platform",
        "amount",
        F.col("local_hour").cast("int").alias("local_hour"),
        F.col("failed").cast("boolean").alias("failed"),
        _probability().alias("failure_probability"),
        "held_out",
    )


def voucher_refund_model(
    revenue: DataFrame, order_header: DataFrame, deal: DataFrame, seed: int = 23, smoothing: float = 20.0
) -> DataFrame:
    """Refund or cancellation risk of every voucher, from deal, merchant, price, promo and platform.

    The merchant's and deal's refund rates are computed on training vouchers only,
    leaving each training voucher's own outcome out, and smoothed towards the overall
    rate (``smoothing`` pseudo-vouchers); then a logistic
    regression is trained on training vouchers. Every voucher is scored; ``held_out``
    marks the vouchers the model never saw.
    """
    vouchers = (
        revenue.groupBy("voucher_id")
        .agg(
            F.min("order_id").alias("order_id"),
            F.min("merchant_id").alias("merchant_id"),
            F.min("deal_id").alias("deal_id"),
            F.max("unit_price").alias("unit_price"),
            F.max(F.coalesce(F.col("order_status").isin(*REFUND_STATUSES), F.lit(False))).alias("refunded"),
        )
        .withColumn("held_out", split_flag(seed, "voucher_id"))
    )
    orders = order_header.select(
        F.col("orderid").alias("order_id"),
        F.coalesce(C.normalized_text("source"), F.lit("unknown")).alias("platform"),
        (~C.is_blank("promocode")).cast("double").alias("has_promo"),
    )
    categories = deal.select(
        F.col("_id").alias("deal_id"), F.coalesce("categoryId", F.lit("unknown")).alias("category_id")
    )
    # Counted once for all later steps: few rows, as most outlets sell few deals.
    counts = cut_lineage(
        vouchers.where(~F.col("held_out"))
        .groupBy("merchant_id", "deal_id")
        .agg(F.sum(F.col("refunded").cast("double")).alias("refunds"), F.count(F.lit(1)).cast("double").alias("n"))
    )
    base = counts.agg(F.sum("refunds") / F.sum("n")).scalar()
    own = F.when(~F.col("held_out"), F.col("refunded").cast("double")).otherwise(F.lit(0.0))
    own_n = F.when(~F.col("held_out"), F.lit(1.0)).otherwise(F.lit(0.0))

    def stats(key: str, prefix: str) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("refunds").alias(f"{prefix}_sum"), F.sum("n").alias(f"{prefix}_n"))

    def encoded(prefix: str):
        # Leave-one-out: a training voucher's own label is taken out of its group's rate.
        total = F.coalesce(F.col(f"{prefix}_sum"), F.lit(0.0)) - own
        n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0.0)) - own_n
        return (total + F.lit(smoothing) * base) / (n + F.lit(smoothing))

    data = (
        vouchers.join(orders, "order_id", "left")
        .join(categories, "deal_id", "left")
        .join(stats("merchant_id", "m"), "merchant_id", "left")
        .join(stats("deal_id", "d"), "deal_id", "left")
        .select(
            "voucher_id",
            "order_id",
            "merchant_id",
            "deal_id",
            "held_out",
            F.col("refunded").cast("double").alias("label"),
            F.coalesce("platform", F.lit("unknown")).alias("platform"),
            F.coalesce("category_id", F.lit("unknown")).alias("category_id"),
            F.coalesce("has_promo", F.lit(0.0)).alias("has_promo"),
            F.log1p(F.greatest(F.coalesce("unit_price", F.lit(0.0)), F.lit(0.0))).alias("log_price"),
            encoded("m").alias("merchant_rate"),
            encoded("d").alias("deal_rate"),
        )
    )
    cats = ["platform", "category_id"]
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(
                inputCols=[f"{c}__vec" for c in cats]
                + ["has_promo", "log_price", "merchant_rate", "deal_rate"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    # Every stage of the pipeline reads the training rows again.
    features = ["label", *cats, "has_promo", "log_price", "merchant_rate", "deal_rate"]
    model = pipeline.fit(cut_lineage(data.where(~F.col("held_out")).select(*features)))
    return model.transform(data).select(
        "voucher_id",
        "order_id",
        "merchant_id",
        "deal_id",
        F.col("label").cast("boolean").alias("refunded"),
        _probability().alias("refund_risk"),
        "held_out",
    )


def daily_deal_sales(revenue: DataFrame) -> DataFrame:
    """Distinct vouchers per deal and local order date."""
    return (
        revenue.where(F.col("deal_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("deal_id", "order_date")
        .agg(F.countDistinct("voucher_id").alias("vouchers"))
    )


def deal_demand_forecast(
    revenue: DataFrame, horizon_days: int = 14, half_life_days: int = 14, origin=None
) -> DataFrame:
    """Daily voucher forecast per deal for the ``horizon_days`` after the origin date.

    Every deal with a sale up to the origin gets a forecast from its whole history, in
    which a day's weight halves every ``half_life_days``. It is the deal's weighted mean
    of daily vouchers (days without sales count as zero) times a weekday factor: the
    deal's share of sales on that weekday, shrunk towards the all-deal weekday profile. ``origin`` defaults to the last order date in the data.
    """
    daily = daily_deal_sales(revenue)
    last = F.lit(origin) if origin is not None else daily.agg(F.max("order_date")).scalar()
    fade = 0.5 ** (1 / half_life_days)
    weight = F.pow(F.lit(fade), F.datediff(last, "order_date"))
    window = (
        daily.where(F.col("order_date") <= last)
        .withColumn("vouchers", F.col("vouchers") * weight)
        .withColumn("weekday", C.iso_weekday("order_date"))
    )
    # The weights of all past days add up to 1 / (1 - fade).
    level = window.groupBy("deal_id").agg((F.sum("vouchers") * (1 - fade)).alias("level"))
    total = window.agg(F.sum("vouchers")).scalar()
    overall = window.groupBy("weekday").agg((F.sum("vouchers") * 7 / total).alias("overall_factor"))
    by_deal = window.groupBy("deal_id", "weekday").agg(F.sum("vouchers").alias("wd_vouchers"))
    shrink = 10.0
    horizon = level.select(
        "deal_id",
        "level",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"),
    ).withColumn("weekday", C.iso_weekday("forecast_date"))
    return (
        horizon.join(overall, "weekday", "left")
        .join(by_deal, ["deal_id", "weekday"], "left")
        .join(window.groupBy("deal_id").agg(F.sum("vouchers").alias("deal_total_all")), "deal_id", "left")
        .select(
            "deal_id",
            "forecast_date",
            (
                F.col("level")
                * (
                    (
                        F.coalesce("wd_vouchers", F.lit(0.0)) * 7
                        + F.lit(shrink) * F.coalesce("overall_factor", F.lit(1.0))
                    )
                    / (F.coalesce("deal_total_all", F.lit(0.0)) + F.lit(shrink))
                )
            ).alias("forecast_vouchers"),
        )
    )


def merchant_features(revenue: DataFrame, reviews: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per merchant: gross billing, refund rate, first-party mean rating and live days."""
    vouchers = revenue.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "voucher_id").agg(
        F.max("gross_billing").alias("vb"),
        F.max(F.coalesce(F.col("order_status").isin(*REFUND_STATUSES), F.lit(False))).alias("refund"),
    )
    sales = vouchers.groupBy("merchant_id").agg(
        F.coalesce(F.sum("vb"), F.lit(0.0)).alias("billing"),
        F.avg(F.col("refund").cast("double")).alias("refund_rate"),
    )
    rating = (
        order_ratings(reviews)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.avg("rating").alias("mean_rating"))
    )
    live = _merchant_days(outlets).where(F.col("live")).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("live_days")
    )
    return (
        sales.join(rating, "merchant_id", "full")
        .join(live, "merchant_id", "full")
        .select(
            "merchant_id",
            F.coalesce("billing", F.lit(0.0)).alias("billing"),
            F.coalesce("refund_rate", F.lit(0.0)).alias("refund_rate"),
            "mean_rating",
            F.coalesce("live_days", F.lit(0)).cast("int").alias("live_days"),
        )
    )


def merchant_segments(
    revenue: DataFrame, reviews: DataFrame, outlets: DataFrame, k: int = 4, seed: int = 5
) -> DataFrame:
    """K-means segments of merchants on standardized billing, refund rate, rating and live days.

    Billing enters as log(1 + billing); a missing rating takes the mean of rated merchants.
    """
    feats = merchant_features(revenue, reviews, outlets)
    mean_rating = feats.agg(F.avg("mean_rating")).scalar()
    prepared = feats.withColumn("log_billing", F.log1p("billing")).withColumn(
        "rating_filled", F.coalesce(F.col("mean_rating"), F.coalesce(mean_rating, F.lit(0.0)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["log_billing", "refund_rate", "rating_filled", "live_days"], outputCol="raw"
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "merchant_id", F.col("segment").cast("int").alias("segment"), "billing", "refund_rate",
        "mean_rating", "live_days",
    )


def merchant_month_history(revenue: DataFrame, reviews: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per merchant and month: first-party ratings count and mean, refund rate, and the
    next month's mean rating (the label), with the mean over this and the two calendar
    months before it."""
    dates = order_header.select(F.col("orderid").alias("order_id"), C.local_date("createdat").alias("d"))
    ratings = (
        order_ratings(reviews)
        .where(F.col("rating").isNotNull() & F.col("merchant_id").isNotNull())
        .join(dates, "order_id")
        .where(F.col("d").isNotNull())
        .groupBy("merchant_id", C.month_start("d").alias("month"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )
    refunds = (
        revenue.where(F.col("merchant_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("merchant_id", C.month_start("order_date").alias("month"), "voucher_id")
        .agg(F.max(F.coalesce(F.col("order_status").isin(*REFUND_STATUSES), F.lit(False))).alias("r"))
        .groupBy("merchant_id", "month")
        .agg(F.avg(F.col("r").cast("double")).alias("refund_rate"))
    )
    by_merchant = Window.partitionBy("merchant_id").orderBy("month")
    by_calendar = Window.partitionBy("merchant_id").orderBy(F.year("month") * 12 + F.month("month"))
    return (
        ratings.join(refunds, ["merchant_id", "month"], "left")
        .withColumn("refund_rate", F.coalesce("refund_rate", F.lit(0.0)))
        .withColumn(
            "trailing_rating",
            F.avg("mean_rating").over(by_calendar.rangeBetween(-2, 0)),
        )
        .withColumn("next_month", F.lead("month").over(by_merchant))
        .withColumn("next_rating", F.lead("mean_rating").over(by_merchant))
        .withColumn(
            "label",
            F.when(F.col("next_month") == F.add_months("month", 1), F.col("next_rating")),
        )
    )


def merchant_rating_forecast(
    revenue: DataFrame, reviews: DataFrame, order_header: DataFrame, seed: int = 29, until=None
) -> DataFrame:
    """Next-month first-party mean rating per merchant from its review and refund history.

    A linear regression on (this month's mean and count of ratings, trailing three-
    month mean, refund rate) is trained on the training merchants' consecutive month
    pairs. Returns, for every merchant, a forecast for the month after its latest rated
    month, with ``held_out`` marking merchants the model never saw. ``until`` limits
    the history to orders dated before it, for backtests.
    """
    history = merchant_month_history(revenue, reviews, order_header)
    if until is not None:
        history = merchant_month_history(
            revenue.where(F.col("order_date") < F.lit(until)),
            reviews,
            order_header.where(C.local_date("createdat") < F.lit(until)),
        )
    history = history.withColumn("held_out", split_flag(seed, "merchant_id")).withColumn(
        "log_ratings", F.log1p("ratings")
    )
    assembler = VectorAssembler(
        inputCols=["mean_rating", "trailing_rating", "log_ratings", "refund_rate"], outputCol="features"
    )
    train = history.where(~F.col("held_out") & F.col("label").isNotNull())
    model = Pipeline(
        stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)]
    ).fit(train)
    latest = history.where(F.col("next_month").isNull())
    return model.transform(latest).select(
        "merchant_id",
        F.add_months("month", 1).alias("forecast_month"),
        F.col("mean_rating").alias("last_mean_rating"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_mean_rating"),
        "held_out",
    )
