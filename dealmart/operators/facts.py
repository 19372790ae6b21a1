"""One row per voucher for analysts, and what changed between two stored voucher tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.transactions import (
    GATEWAY_SQL,
    ORDER_CASHBACK_TOTALS_SQL,
    ORDER_LINE_REVENUE_SQL,
    REVENUE_COLUMNS,
    order_cashback_totals,
)

FACT_COLUMNS = [
    "order_id",
    "voucher_id",
    "user_id",
    "platform",
    "order_date",
    "merchant_id",
    "deal_id",
    "order_status",
    "gross_billing",
    "gross_revenue",
    "promo_amount",
    "merchant_cashback",
    "payment_status",
    "payment_gateway",
]


def order_payment_outcome(attempt_log: DataFrame) -> DataFrame:
    """Per order with a countable attempt: whether it was paid, and its last paying gateway."""
    status = F.col("status")
    paid_by = F.when(
        (status == C.SUCCESSFUL_STATUS) & (F.col("transactiontype") == C.CASH_TYPE),
        F.struct(
            F.col("attemptedat").isNull(), "attemptedat", "attemptid", C.decode_gateway("paymentmode").alias("gateway")
        ),
    )
    return (
        attempt_log.where(
            F.col("transactiontype").isin(C.CREDIT_TYPE, C.CASH_TYPE) & (F.col("paymentflag") == C.REPORTABLE_FLAG)
        )
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(
            F.max(
                F.when(status == C.SUCCESSFUL_STATUS, "SUCCESSFUL").when(status == C.FAILED_STATUS, "FAILED")
            ).alias("payment_status"),
            F.max(paid_by)["gateway"].alias("payment_gateway"),
        )
    )


def voucher_facts(revenue: DataFrame, order_bom: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """One row per order and voucher, with order amounts shared among the order's vouchers.

    Sums over any selection of vouchers therefore count no amount twice. A voucher delivered
    with several statuses takes the latest one (accepted, redeemed, refunded, cancelled). All
    steps are keyed by the order id, by which the revenue rows are already partitioned.
    """
    code = reduce(
        lambda found, s: found.when(F.col("order_status") == C.ORDER_STATUS[s], s),
        C.ORDER_STATUS,
        F.when(F.lit(False), 0),
    )
    of_order = ["user_id", "platform", "order_date", "promo_amount"]
    vouchers = revenue.groupBy("order_id", "voucher_id").agg(
        *(F.max(c).alias(c) for c in (*of_order, "merchant_id", "deal_id", "gross_billing", "gross_revenue")),
        C.decode_order_status(F.max(code)).alias("order_status"),
    )
    count = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return (
        vouchers.withColumn("vouchers", count)
        .join(order_cashback_totals(order_bom).drop("components"), "order_id", "left")
        .join(order_payment_outcome(attempt_log), "order_id", "left")
        .withColumns({c: F.col(c) / F.col("vouchers") for c in ("promo_amount", "merchant_cashback")})
        .select(*FACT_COLUMNS)
    )


def merchant_payment_mix(revenue: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Per merchant and order month, billing by the tenders that paid the order, for fee estimates.

    Gateways charge for what they collect, store credits cost nothing. An order counts as paid by
    every tender with a successful countable attempt. Each voucher counts once, with its largest
    billing and merchant id; vouchers without a merchant or a date form groups of their own.
    """
    paid = (
        attempt_log.where((F.col("paymentflag") == C.REPORTABLE_FLAG) & (F.col("status") == C.SUCCESSFUL_STATUS))
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(
            F.coalesce(F.bool_or(F.col("transactiontype") == C.CREDIT_TYPE), F.lit(False)).alias("credit"),
            F.coalesce(F.bool_or(F.col("transactiontype") == C.CASH_TYPE), F.lit(False)).alias("gateway"),
        )
    )
    vouchers = revenue.groupBy("order_id", "voucher_id").agg(
        *(F.max(c).alias(c) for c in ("order_date", "merchant_id", "gross_billing"))
    )
    by = F.when(F.expr("credit AND gateway"), "both").when(F.col("credit"), "credit").when(F.col("gateway"), "gateway")
    billed = lambda tender: F.coalesce(F.sum(F.when(F.col("paid_by") == tender, F.col("gross_billing"))), F.lit(0.0))
    return (
        vouchers.join(paid, "order_id", "left")
        .withColumn("paid_by", F.coalesce(by, F.lit("none")))
        .groupBy("merchant_id", C.month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("vouchers"),
            billed("credit").alias("credit_billing"),
            billed("gateway").alias("gateway_billing"),
            billed("both").alias("mixed_billing"),
            billed("none").alias("unpaid_billing"),
        )
    )


def voucher_table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vouchers added, changed and removed per order date between two voucher tables.

    Rows are compared in all columns, NULLs being equal. The date is part of a voucher, so
    one that moved to another date is removed there and added here.
    """
    sides = old.select(*REVENUE_COLUMNS, F.lit(True).alias("old"), F.lit(False).alias("new")).unionByName(
        new.select(*REVENUE_COLUMNS, F.lit(False).alias("old"), F.lit(True).alias("new"))
    )
    rows = sides.groupBy(*REVENUE_COLUMNS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    vouchers = rows.groupBy("order_id", "voucher_id", "order_date").agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        F.max(F.col("old") != F.col("new")).alias("differs"),
        F.max(F.when(F.col("old"), F.col("gross_billing"))).alias("before"),
        F.max(F.when(F.col("new"), F.col("gross_billing"))).alias("after"),
    )
    return (
        vouchers.groupBy("order_date")
        .agg(
            F.count_if(F.expr("new AND NOT old")).alias("added"),
            F.count_if(F.expr("new AND old AND differs")).alias("changed"),
            F.count_if(F.expr("old AND NOT new")).alias("removed"),
            F.coalesce(F.sum("before"), F.lit(0.0)).alias("billing_before"),
            F.coalesce(F.sum("after"), F.lit(0.0)).alias("billing_after"),
        )
        .where("added + changed + removed > 0")
    )


# Reference SQL (DuckDB) over the source tables.

VOUCHER_FACTS_SQL = f"""
WITH v AS (SELECT order_id, voucher_id, any_value(user_id) AS user_id, any_value(platform) AS platform,
    any_value(order_date) AS order_date, max(merchant_id) AS merchant_id, max(deal_id) AS deal_id,
    max(list_position(['Accepted', 'Redeemed', 'Refunded', 'Cancelled'], order_status)) AS s,
    max(gross_billing) AS gross_billing, max(gross_revenue) AS gross_revenue, any_value(promo_amount) AS promo
  FROM ({ORDER_LINE_REVENUE_SQL}) GROUP BY order_id, voucher_id),
p AS (SELECT * FROM payment_attempt_log WHERE transactiontype IN (1, 2) AND paymentflag = 2),
o AS (SELECT orderid, CASE WHEN bool_or(status = 23) THEN 'SUCCESSFUL' WHEN bool_or(status = 22) THEN 'FAILED' END
    AS payment_status FROM p GROUP BY ALL),
g AS (SELECT orderid, {GATEWAY_SQL} AS gateway FROM p WHERE transactiontype = 2 AND status = 23
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY attemptedat DESC NULLS FIRST, attemptid DESC) = 1)
SELECT v.order_id, voucher_id, user_id, platform, order_date, merchant_id, deal_id,
  ['Accepted', 'Redeemed', 'Refunded', 'Cancelled'][s] AS order_status, gross_billing, gross_revenue,
  promo / count(*) OVER (PARTITION BY v.order_id) AS promo_amount,
  merchant_cashback / count(*) OVER (PARTITION BY v.order_id) AS merchant_cashback, payment_status,
  gateway AS payment_gateway
FROM v LEFT JOIN ({ORDER_CASHBACK_TOTALS_SQL}) b ON v.order_id = b.order_id
LEFT JOIN o ON v.order_id = o.orderid LEFT JOIN g ON v.order_id = g.orderid
"""

MERCHANT_PAYMENT_MIX_SQL = f"""
WITH v AS (SELECT order_id, max(order_date) AS order_date, max(merchant_id) AS merchant_id,
    max(gross_billing) AS billing FROM ({ORDER_LINE_REVENUE_SQL}) GROUP BY order_id, voucher_id),
s AS (SELECT DISTINCT orderid, transactiontype FROM payment_attempt_log WHERE paymentflag = 2 AND status = 23),
t AS (SELECT *, order_id IN (SELECT orderid FROM s WHERE transactiontype = 1) AS credit,
    order_id IN (SELECT orderid FROM s WHERE transactiontype = 2) AS gateway FROM v)
SELECT merchant_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS vouchers,
  coalesce(sum(billing) FILTER (credit AND NOT gateway), 0) AS credit_billing,
  coalesce(sum(billing) FILTER (gateway AND NOT credit), 0) AS gateway_billing,
  coalesce(sum(billing) FILTER (credit AND gateway), 0) AS mixed_billing,
  coalesce(sum(billing) FILTER (NOT credit AND NOT gateway), 0) AS unpaid_billing
FROM t GROUP BY ALL
"""
