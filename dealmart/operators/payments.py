"""Payment analytics: gateway outcomes, daily failure reasons, per-order payment summary,
daily recovery after failures and the tender mix per platform.

Attempts are deduplicated first (exact repeats count once), then aggregated per order
or per code with map-side partial aggregation. The attempt log gives every attempt an id
and a time; from it come attempt sequences, repeated charges, losses and gateway health.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import transactions as tx
from dealmart.operators.transactions import cash_payments, credit_payments


def _count_status(code: int):
    return F.count(F.when(F.col("status") == code, 1))


def gateway_attempt_outcomes(payment_transaction: DataFrame) -> DataFrame:
    """Attempts, failures, successes and success rate per tender and decoded gateway."""
    out = (
        payment_transaction.distinct()
        .groupBy(
            C.tender("transactiontype").alias("tender"),
            C.decode_gateway("paymentmode").alias("payment_gateway"),
        )
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_status(C.FAILED_STATUS).alias("failed"),
            _count_status(C.SUCCESSFUL_STATUS).alias("successful"),
        )
    )
    decided = F.col("failed") + F.col("successful")
    return out.withColumn(
        "success_rate", F.when(decided > 0, F.col("successful") / decided)
    )


def daily_failure_reasons(payment_transaction: DataFrame, order_header: DataFrame) -> DataFrame:
    """Failed attempts per local order date, gateway and failure reason."""
    failed = payment_transaction.where(F.col("status") == C.FAILED_STATUS).distinct()
    dates = order_header.select("orderid", C.local_date("createdat").alias("order_date"))
    return (
        failed.join(dates, "orderid", "inner")
        .groupBy(
            "order_date",
            C.decode_gateway("paymentmode").alias("payment_gateway"),
            C.decode_failure_reason("failurereason").alias("failure_reason"),
        )
        .agg(F.count(F.lit(1)).alias("failed_attempts"), F.countDistinct("orderid").alias("orders"))
    )


def order_payment_summary(payment_transaction: DataFrame) -> DataFrame:
    """Per order: attempts, failures, successes, recovery, paid, and tenders used."""
    t = F.col("transactiontype")
    out = (
        payment_transaction.distinct()
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_status(C.FAILED_STATUS).alias("failed"),
            _count_status(C.SUCCESSFUL_STATUS).alias("successful"),
            F.coalesce(F.max(t == C.CREDIT_TYPE), F.lit(False)).alias("used_credit"),
            F.coalesce(F.max(t == C.CASH_TYPE), F.lit(False)).alias("used_cash"),
        )
    )
    return out.select(
        "order_id",
        "attempts",
        "failed",
        "successful",
        ((F.col("failed") > 0) & (F.col("successful") > 0)).alias("recovered"),
        (F.col("successful") > 0).alias("paid"),
        "used_credit",
        "used_cash",
    )


def payment_recovery_daily(payment_transaction: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per local order date: orders with a failed attempt and how many later succeeded."""
    summary = order_payment_summary(payment_transaction)
    dates = order_header.select(
        F.col("orderid").alias("order_id"), C.local_date("createdat").alias("order_date")
    )
    out = (
        summary.join(dates, "order_id", "inner")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders_with_attempts"),
            F.count(F.when(F.col("failed") > 0, 1)).alias("orders_failed"),
            F.count(F.when(F.col("recovered"), 1)).alias("orders_recovered"),
        )
    )
    return out.withColumn(
        "recovery_rate",
        F.when(F.col("orders_failed") > 0, F.col("orders_recovered") / F.col("orders_failed")),
    )


def tender_mix_by_platform(
    order_header: DataFrame, order_line: DataFrame, payment_transaction: DataFrame
) -> DataFrame:
    """Orders and vouchers per normalized platform by reportable tender mix."""
    credit = credit_payments(payment_transaction).select("order_id").distinct().withColumn(
        "has_credit", F.lit(True)
    )
    cash = cash_payments(payment_transaction).select("order_id").distinct().withColumn(
        "has_cash", F.lit(True)
    )
    has_credit = F.coalesce("has_credit", F.lit(False))
    has_cash = F.coalesce("has_cash", F.lit(False))
    mix = (
        F.when(has_credit & has_cash, "both")
        .when(has_credit, "credit_only")
        .when(has_cash, "cash_only")
        .otherwise("none")
    )
    orders = (
        order_header.select(
            F.col("orderid").alias("order_id"), C.normalized_text("source").alias("platform")
        )
        .join(credit, "order_id", "left")
        .join(cash, "order_id", "left")
        .select("order_id", "platform", mix.alias("tender_mix"))
    )
    counts = orders.groupBy("platform", "tender_mix").agg(F.count(F.lit(1)).alias("orders"))
    vouchers = (
        orders.join(
            order_line.select(F.col("orderid").alias("order_id"), "orderlineid"), "order_id", "inner"
        )
        .groupBy("platform", "tender_mix")
        .agg(F.countDistinct("orderlineid").alias("vouchers"))
    )
    joined = counts.join(
        vouchers.withColumnRenamed("platform", "v_platform").withColumnRenamed("tender_mix", "v_mix"),
        counts["platform"].eqNullSafe(F.col("v_platform")) & (counts["tender_mix"] == F.col("v_mix")),
        "left",
    )
    return joined.select(
        "platform", "tender_mix", "orders", F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers")
    )


def _attempts_in_order(attempt_log: DataFrame) -> DataFrame:
    """One row per order with its attempts as an array ordered by time, unknown times last."""
    attempt = F.struct(
        F.col("attemptedat").isNull().alias("undated"),
        "attemptedat",
        "attemptid",
        "transactiontype",
        "paymentflag",
        "status",
        C.decode_gateway("paymentmode").alias("gateway"),
    )
    return attempt_log.groupBy("orderid").agg(F.sort_array(F.collect_list(attempt)).alias("attempts"))


def payment_attempt_sequences(attempt_log: DataFrame) -> DataFrame:
    """Per order, its attempts in order of time, retries after a failure and gateway switches.

    A retry is an attempt right after a failed one. Unknown gateways count as one gateway.
    """
    a = F.col("attempts")
    before = F.slice(a, F.lit(1), F.size(a) - 1)
    after = F.slice(a, F.lit(2), F.size(a) - 1)
    switched = F.zip_with(
        before,
        after,
        lambda x, y: F.when(
            x["status"] == C.FAILED_STATUS, (~x["gateway"].eqNullSafe(y["gateway"])).cast("int")
        ),
    )
    counted = _attempts_in_order(attempt_log).select(
        F.col("orderid").alias("order_id"),
        F.size(a).cast("bigint").alias("attempts"),
        F.transform(a, lambda x: x["attemptid"]).alias("attempt_ids"),
        F.filter(switched, lambda x: x.isNotNull()).alias("retries"),
    )
    return counted.select(
        "order_id",
        "attempts",
        "attempt_ids",
        F.size("retries").cast("bigint").alias("retries"),
        F.size(F.filter("retries", lambda x: x == 1)).cast("bigint").alias("gateway_switches"),
    ).withColumn("switch_rate", F.when(F.col("retries") > 0, F.col("gateway_switches") / F.col("retries")))


def repeated_gateway_charges(attempt_log: DataFrame, order_header: DataFrame) -> DataFrame:
    """Orders with several successful gateway payments. Every attempt id is a charge of its own."""
    charges = (
        attempt_log.where(
            (F.col("transactiontype") == C.CASH_TYPE)
            & (F.col("paymentflag") == C.REPORTABLE_FLAG)
            & (F.col("status") == C.SUCCESSFUL_STATUS)
        )
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.min("attemptedat").alias("first_charge_at"),
            F.max("attemptedat").alias("last_charge_at"),
            F.size(F.collect_set(C.decode_gateway("paymentmode"))).cast("bigint").alias("gateways"),
        )
        .where("charges > 1")
    )
    headers = order_header.select(
        F.col("orderid").alias("order_id"),
        F.col("customerid").alias("customer_id"),
        C.major_units("payable").alias("payable"),
    )
    return charges.join(headers, "order_id", "left").select(
        "order_id", "customer_id", "payable", "charges", "first_charge_at", "last_charge_at", "gateways"
    )


def payment_failure_losses(attempt_log: DataFrame, order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Orders lost to failed payments per month and gateway, and those recovered later.

    A failed order is recovered if its customer later placed an order with one of the same
    deals and paid it. For that only the latest paid order of each customer and deal matters,
    so no order is paired with all others of its customer.
    """
    failed, paid = F.col("status") == C.FAILED_STATUS, F.col("status") == C.SUCCESSFUL_STATUS
    last_failure = F.max(
        F.when(
            failed,
            F.struct(
                F.col("attemptedat").isNull(), "attemptedat", "attemptid", C.decode_gateway("paymentmode").alias("gateway")
            ),
        )
    )
    attempted = attempt_log.groupBy("orderid").agg(
        F.coalesce(F.max(paid), F.lit(False)).alias("paid"), last_failure.alias("failure")
    )
    orders = attempted.where("paid OR failure IS NOT NULL").join(
        order_header.select("orderid", "customerid", "createdat", "payable"), "orderid"
    )
    deals = (
        orders.where("customerid IS NOT NULL AND createdat IS NOT NULL")
        .select("orderid", "customerid", "createdat", "paid")
        .join(order_line.where("dealid IS NOT NULL").select("orderid", "dealid"), "orderid")
    )
    last_paid = deals.where("paid").groupBy("customerid", "dealid").agg(F.max("createdat").alias("last_paid"))
    recovered = (
        deals.where("NOT paid")
        .join(last_paid, ["customerid", "dealid"])
        .where("last_paid > createdat")
        .select("orderid", F.lit(True).alias("recovered"))
        .distinct()
    )
    value = C.major_units("payable")
    return (
        orders.where("NOT paid")
        .join(recovered, "orderid", "left")
        .groupBy(
            C.month_start(C.local_date("createdat")).alias("month"),
            F.col("failure.gateway").alias("payment_gateway"),
        )
        .agg(
            F.count(F.lit(1)).alias("failed_orders"),
            F.count("recovered").alias("recovered_orders"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("failed_value"),
            F.coalesce(F.sum(F.when(F.col("recovered").isNull(), value)), F.lit(0.0)).alias("lost_value"),
        )
    )


def gateway_health(attempt_log: DataFrame, window_ms: int = 900_000) -> DataFrame:
    """Attempts, failures and successes per gateway and time window of the attempt log."""
    start = F.col("attemptedat") - F.pmod(F.col("attemptedat"), F.lit(window_ms))
    return (
        attempt_log.where("attemptedat IS NOT NULL")
        .groupBy(start.alias("window_start"), C.decode_gateway("paymentmode").alias("payment_gateway"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_status(C.FAILED_STATUS).alias("failed"),
            _count_status(C.SUCCESSFUL_STATUS).alias("successful"),
        )
        .withColumn("failure_rate", F.expr("CASE WHEN failed + successful > 0 THEN failed / (failed + successful) END"))
    )


# Reference SQL (DuckDB) over the source tables.

_TENDER = "CASE transactiontype WHEN 1 THEN 'credit' WHEN 2 THEN 'cash' ELSE 'other' END"
_LOCAL_DATE = "(DATE '1970-01-01' + CAST(floor((h.createdat + 19800000) / 86400000) AS INTEGER))"


GATEWAY_ATTEMPT_OUTCOMES_SQL = f"""
SELECT {_TENDER} AS tender, {tx.GATEWAY_SQL} AS payment_gateway, count(*) AS attempts,
  count(*) FILTER (WHERE status = 22) AS failed, count(*) FILTER (WHERE status = 23) AS successful,
  CASE WHEN count(*) FILTER (WHERE status IN (22, 23)) > 0
       THEN count(*) FILTER (WHERE status = 23) / count(*) FILTER (WHERE status IN (22, 23)) END
    AS success_rate
FROM (SELECT DISTINCT * FROM payment_transaction) GROUP BY ALL
"""

DAILY_FAILURE_REASONS_SQL = f"""
SELECT {_LOCAL_DATE} AS order_date, {tx.GATEWAY_SQL} AS payment_gateway,
  {tx.FAILURE_REASON_SQL} AS failure_reason, count(*) AS failed_attempts,
  count(DISTINCT p.orderid) AS orders
FROM (SELECT DISTINCT * FROM payment_transaction WHERE status = 22) p
JOIN order_header h ON p.orderid = h.orderid
GROUP BY ALL
"""

ORDER_PAYMENT_SUMMARY_SQL = """
SELECT orderid AS order_id, count(*) AS attempts, count(*) FILTER (WHERE status = 22) AS failed,
  count(*) FILTER (WHERE status = 23) AS successful,
  count(*) FILTER (WHERE status = 22) > 0 AND count(*) FILTER (WHERE status = 23) > 0 AS recovered,
  count(*) FILTER (WHERE status = 23) > 0 AS paid,
  coalesce(bool_or(transactiontype = 1), false) AS used_credit,
  coalesce(bool_or(transactiontype = 2), false) AS used_cash
FROM (SELECT DISTINCT * FROM payment_transaction) GROUP BY ALL
"""

PAYMENT_RECOVERY_DAILY_SQL = f"""
WITH s AS ({ORDER_PAYMENT_SUMMARY_SQL})
SELECT {_LOCAL_DATE} AS order_date, count(*) AS orders_with_attempts,
  count(*) FILTER (WHERE failed > 0) AS orders_failed,
  count(*) FILTER (WHERE recovered) AS orders_recovered,
  CASE WHEN count(*) FILTER (WHERE failed > 0) > 0
       THEN count(*) FILTER (WHERE recovered) / count(*) FILTER (WHERE failed > 0) END AS recovery_rate
FROM s JOIN order_header h ON s.order_id = h.orderid GROUP BY ALL
"""

TENDER_MIX_BY_PLATFORM_SQL = f"""
WITH cr AS (SELECT DISTINCT order_id FROM ({tx.CREDIT_PAYMENTS_SQL})),
ca AS (SELECT DISTINCT order_id FROM ({tx.CASH_PAYMENTS_SQL})),
o AS (SELECT h.orderid, nullif(lower(regexp_replace(h.source, '^\\s+|\\s+$', '', 'g')), '') AS platform,
        CASE WHEN cr.order_id IS NOT NULL AND ca.order_id IS NOT NULL THEN 'both'
             WHEN cr.order_id IS NOT NULL THEN 'credit_only'
             WHEN ca.order_id IS NOT NULL THEN 'cash_only' ELSE 'none' END AS tender_mix
      FROM order_header h LEFT JOIN cr ON h.orderid = cr.order_id
      LEFT JOIN ca ON h.orderid = ca.order_id)
SELECT platform, tender_mix, count(*) AS orders,
  (SELECT count(DISTINCT l.orderlineid) FROM order_line l JOIN o o2 ON l.orderid = o2.orderid
   WHERE o2.platform IS NOT DISTINCT FROM g.platform AND o2.tender_mix = g.tender_mix) AS vouchers
FROM o g GROUP BY ALL
"""

PAYMENT_ATTEMPT_SEQUENCES_SQL = f"""
WITH a AS (SELECT orderid, attemptid, status, coalesce({tx.GATEWAY_SQL}, '') AS gateway,
  row_number() OVER (PARTITION BY orderid ORDER BY attemptedat NULLS LAST, attemptid) AS i
  FROM payment_attempt_log),
p AS (SELECT a.*, b.status = 22 AS retry, b.gateway <> a.gateway AS switched
  FROM a LEFT JOIN a b ON a.orderid = b.orderid AND a.i = b.i + 1)
SELECT orderid AS order_id, count(*) AS attempts, list(attemptid ORDER BY i) AS attempt_ids,
  count(*) FILTER (WHERE retry) AS retries, count(*) FILTER (WHERE retry AND switched) AS gateway_switches,
  CASE WHEN count(*) FILTER (WHERE retry) > 0
       THEN count(*) FILTER (WHERE retry AND switched) / count(*) FILTER (WHERE retry) END AS switch_rate
FROM p GROUP BY ALL
"""

REPEATED_GATEWAY_CHARGES_SQL = f"""
SELECT p.orderid AS order_id, any_value(customerid) AS customer_id, any_value(payable) / 100 AS payable,
  count(*) AS charges, min(attemptedat) AS first_charge_at, max(attemptedat) AS last_charge_at,
  count(DISTINCT {tx.GATEWAY_SQL}) AS gateways
FROM payment_attempt_log p LEFT JOIN order_header h ON p.orderid = h.orderid
WHERE transactiontype = 2 AND paymentflag = 2 AND status = 23 GROUP BY p.orderid HAVING count(*) > 1
"""

PAYMENT_FAILURE_LOSSES_SQL = f"""
WITH a AS (SELECT orderid, coalesce(bool_or(status = 23), false) AS paid,
    coalesce(bool_or(status = 22), false) AS failed FROM payment_attempt_log GROUP BY orderid),
g AS (SELECT orderid, {tx.GATEWAY_SQL} AS gateway FROM payment_attempt_log WHERE status = 22
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY attemptedat DESC NULLS FIRST, attemptid DESC) = 1),
d AS (SELECT DISTINCT a.orderid, paid, failed, customerid, createdat, dealid
  FROM a JOIN order_header h ON a.orderid = h.orderid JOIN order_line l ON a.orderid = l.orderid),
r AS (SELECT DISTINCT x.orderid FROM d x JOIN d y ON x.customerid = y.customerid AND x.dealid = y.dealid
  AND y.createdat > x.createdat AND y.paid WHERE x.failed AND NOT x.paid)
SELECT CAST(date_trunc('month', {_LOCAL_DATE}) AS DATE) AS month, gateway AS payment_gateway,
  count(*) AS failed_orders, count(r.orderid) AS recovered_orders,
  coalesce(sum(payable), 0) / 100 AS failed_value,
  coalesce(sum(payable) FILTER (WHERE r.orderid IS NULL), 0) / 100 AS lost_value
FROM a JOIN g ON a.orderid = g.orderid JOIN order_header h ON a.orderid = h.orderid
LEFT JOIN r ON a.orderid = r.orderid WHERE NOT paid GROUP BY ALL
"""

GATEWAY_HEALTH_SQL = f"""
SELECT attemptedat // 900000 * 900000 AS window_start, {tx.GATEWAY_SQL} AS payment_gateway, count(*) AS attempts,
  count(*) FILTER (WHERE status = 22) AS failed, count(*) FILTER (WHERE status = 23) AS successful,
  CASE WHEN count(*) FILTER (WHERE status IN (22, 23)) > 0
       THEN count(*) FILTER (WHERE status = 22) / count(*) FILTER (WHERE status IN (22, 23)) END AS failure_rate
FROM payment_attempt_log WHERE attemptedat IS NOT NULL GROUP BY ALL
"""
