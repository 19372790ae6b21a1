"""Voucher-side reporting jobs: revenue per voucher, cashback, payments and the voucher mart.

Each job is a pure function of DataFrames. Joins are on equal order ids; every job
ends in a distinct over its output columns, because the sources carry repeated rows
and the marts keep one row per distinct combination, not per voucher.

Shuffle plan: the header-line join is a sort-merge join on the order id, so voucher
lines are exchanged once by order id. Every later step of the voucher chain (the
cashback join, the payment joins and the distincts, whose keys all include the order
id) reuses that partitioning, so the line data crosses the network once instead of
once per step. The exchange is an ordinary join exchange, so adaptive execution can
split an order holding a huge share of the lines (and then adds the one shuffle the
following distinct needs). Payments are deduplicated with map-side partial
aggregation before they are shuffled, and cashback totals are partial sums per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions import columns as C

REVENUE_COLUMNS = [
    "order_id",
    "user_id",
    "platform",
    "is_paid",
    "total_price",
    "order_date",
    "promo_code",
    "promo_amount",
    "unit_price",
    "flat_commission",
    "margin_pct",
    "order_status",
    "merchant_id",
    "deal_id",
    "platform_cashback",
    "voucher_id",
    "gross_billing",
    "gross_revenue",
]

CASHBACK_COLUMNS = [
    "order_date",
    "order_id",
    "user_id",
    "platform",
    "merchant_id",
    "deal_id",
    "is_paid",
    "total_price",
    "promo_code",
    "promo_amount",
    "order_status",
    "voucher_id",
    "platform_cashback",
    "merchant_cashback",
    "gross_billing",
    "gross_revenue",
]

MART_COLUMNS = CASHBACK_COLUMNS + [
    "cash_payment",
    "credit_payment",
    "transaction_status",
    "payment_gateway",
    "failure_reason",
]


def order_headers(order_header: DataFrame) -> DataFrame:
    """Order-level columns of the voucher tables, money in whole units."""
    return order_header.select(
        F.col("orderid").alias("order_id"),
        F.col("customerid").alias("user_id"),
        F.col("source").alias("platform"),
        F.col("ispaid").alias("is_paid"),
        C.major_units("totalprice").alias("total_price"),
        C.local_date("createdat").alias("order_date"),
        F.col("promocode").alias("promo_code"),
        C.major_units(F.col("totalprice") - F.col("payable")).alias("promo_amount"),
    )


def voucher_lines(order_line: DataFrame) -> DataFrame:
    """Voucher-level columns, money in whole units and the status decoded."""
    return order_line.select(
        F.col("orderid").alias("order_id"),
        C.major_units("unitprice").alias("unit_price"),
        C.major_units("flatcommission").alias("flat_commission"),
        F.col("marginpercentage").alias("margin_pct"),
        F.col("orderlineid").alias("voucher_id"),
        C.decode_order_status("status").alias("order_status"),
        F.col("merchantid").alias("merchant_id"),
        F.col("dealid").alias("deal_id"),
        C.major_units("cashbackamount").alias("platform_cashback"),
    )


def order_line_revenue(
    order_header: DataFrame, order_line: DataFrame, deduplicate: bool = True, sort_merge: bool = True
) -> DataFrame:
    """One row per distinct voucher: local order date, amounts, status, billing and revenue.

    Lines without a header and headers without lines drop (inner join). Gross billing
    is the unit price of paid orders; gross revenue is the flat commission, else the
    margin share of the unit price. Exact repeats collapse; a voucher delivered with
    differing rows (a status update) keeps one row per variant. ``deduplicate=False``
    skips the distinct for callers that end in one of their own (a distinct after
    joins on the order id removes the same repeats). ``sort_merge=False`` lets Spark
    broadcast a small side instead, for callers that join a few orders (one day, one
    batch) against the whole of the other table.
    """
    # Sort-merge join even when the headers are small: its order-id partitioning is what
    # the distinct and the later joins reuse.
    lines = voucher_lines(order_line)
    if sort_merge:
        lines = lines.hint("merge")
    rows = revenue_rows(order_headers(order_header).join(lines, "order_id", "inner"))
    return rows.distinct() if deduplicate else rows


def revenue_rows(joined: DataFrame) -> DataFrame:
    """Revenue columns of joined header and line rows: billing and revenue derived."""
    return joined.select(
        *[c for c in REVENUE_COLUMNS if c not in ("gross_billing", "gross_revenue")],
        C.gross_billing("is_paid", "unit_price").alias("gross_billing"),
        C.gross_revenue("flat_commission", "margin_pct", "unit_price").alias("gross_revenue"),
    )


def order_cashback_totals(order_bom: DataFrame) -> DataFrame:
    """Total merchant cashback per order over all its components.

    Repeated rows count each time, NULL amounts are skipped (all NULL gives NULL) and
    negative reversals count. The sum runs on the integer hundredths and is divided
    once, so it is exact and independent of row order. Aggregated map-side first.
    """
    return order_bom.groupBy(F.col("orderid").alias("order_id")).agg(
        C.major_units(F.sum("cashbackamount")).alias("merchant_cashback"),
        F.count(F.lit(1)).alias("components"),
    )


def order_line_cashback(revenue: DataFrame, order_bom: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Each voucher row of ``revenue`` with its order's total merchant cashback.

    Unit price, commission and margin are dropped, so revenue rows differing only in
    those collapse. The cashback is an order total repeated on each voucher.
    """
    totals = order_cashback_totals(order_bom).select("order_id", "merchant_cashback")
    rows = revenue.join(totals, "order_id", "left").select(*CASHBACK_COLUMNS)
    return rows.distinct() if deduplicate else rows


def transaction_mart_from_sources(
    order_header: DataFrame, order_line: DataFrame, order_bom: DataFrame, payment_transaction: DataFrame
) -> DataFrame:
    """The final voucher table straight from the sources, with one distinct at the end.

    Every intermediate step joins on the order id and keeps the columns the final
    distinct compares, so the intermediate distincts of the stored tables are skipped.
    """
    revenue = order_line_revenue(order_header, order_line, deduplicate=False)
    return transaction_mart(
        order_line_cashback(revenue, order_bom, deduplicate=False),
        cash_payments(payment_transaction),
        credit_payments(payment_transaction),
    )


def reportable_attempts(payment_transaction: DataFrame, transaction_type: int) -> DataFrame:
    """Attempts of one tender that count for reporting, with their codes decoded.

    Keeps type ``transaction_type``, payment flag 2 and a status other than
    initiated (21); a NULL in any of the three drops the row.
    """
    return payment_transaction.where(
        (F.col("transactiontype") == transaction_type)
        & (F.col("paymentflag") == C.REPORTABLE_FLAG)
        & (F.col("status") != C.INITIATED_STATUS)
    ).select(
        F.col("orderid").alias("order_id"),
        C.flag_equals("transactiontype", transaction_type).alias("payment_flag"),
        C.decode_gateway("paymentmode").alias("payment_gateway"),
        C.decode_failure_reason("failurereason").alias("failure_reason"),
        C.decode_attempt_status("status").alias("transaction_status"),
    )


def tender_payments(payment_transaction: DataFrame, transaction_type: int, flag_name: str) -> DataFrame:
    """Distinct decoded reportable attempts of one tender; the flag column is named ``flag_name``.

    Decoding happens before the distinct, so modes 4 and 5 (both Citrus) and unknown
    codes collapse.
    """
    return (
        reportable_attempts(payment_transaction, transaction_type)
        .withColumnRenamed("payment_flag", flag_name)
        .distinct()
    )


def credit_payments(payment_transaction: DataFrame) -> DataFrame:
    """Distinct decoded store-credit attempts that count for reporting."""
    return tender_payments(payment_transaction, C.CREDIT_TYPE, "credit_payment")


def cash_payments(payment_transaction: DataFrame) -> DataFrame:
    """Distinct decoded gateway (cash) attempts that count for reporting."""
    return tender_payments(payment_transaction, C.CASH_TYPE, "cash_payment")


def transaction_mart(cashback: DataFrame, cash: DataFrame, credit: DataFrame) -> DataFrame:
    """Final voucher table: vouchers with a reportable attempt, tender flags and outcome.

    Each voucher row pairs with every cash attempt of its order (or none), then with
    every credit attempt (or none); rows with neither drop. The outcome is 'FAILED'
    when the cash or credit attempt failed, else 'SUCCESSFUL'. Gateway and failure
    reason come from the cash attempt only. A failed attempt and a successful retry
    give the voucher one row each; order totals repeat per voucher.
    """
    credit_side = credit.select(
        "order_id", "credit_payment", F.col("transaction_status").alias("credit_status")
    )
    joined = (
        attach_cash(cashback, cash)
        .join(credit_side, "order_id", "left")
        .where(F.col("cash_payment").isNotNull() | F.col("credit_payment").isNotNull())
    )
    return joined.select(
        *CASHBACK_COLUMNS,
        "cash_payment",
        "credit_payment",
        C.payment_outcome("cash_status", "credit_status").alias("transaction_status"),
        "payment_gateway",
        "failure_reason",
    ).distinct()


def attach_cash(cashback: DataFrame, cash: DataFrame) -> DataFrame:
    """Each voucher row with every cash attempt of its order (or none)."""
    cash_side = cash.select(
        "order_id",
        "cash_payment",
        F.col("transaction_status").alias("cash_status"),
        "payment_gateway",
        "failure_reason",
    )
    return cashback.join(cash_side, "order_id", "left").select(
        *CASHBACK_COLUMNS, "cash_payment", "cash_status", "payment_gateway", "failure_reason"
    )


def payment_attempts_decoded(payment_transaction: DataFrame) -> DataFrame:
    """Every distinct payment attempt with tender, gateway, reason and status decoded."""
    status = F.col("status")
    return payment_transaction.distinct().select(
        F.col("orderid").alias("order_id"),
        F.col("transactiontype").alias("transaction_type"),
        F.col("paymentflag").alias("payment_flag"),
        status.alias("status_code"),
        C.tender("transactiontype").alias("tender"),
        C.decode_gateway("paymentmode").alias("payment_gateway"),
        C.decode_failure_reason("failurereason").alias("failure_reason"),
        C.decode_attempt_status("status").alias("transaction_status"),
        F.coalesce(
            (F.col("paymentflag") == C.REPORTABLE_FLAG) & (status != C.INITIATED_STATUS),
            F.lit(False),
        ).alias("counts_for_reporting"),
    )


def order_local_dates(order_header: DataFrame) -> DataFrame:
    """Local business date (UTC+05:30) of every order."""
    return order_header.select(
        F.col("orderid").alias("order_id"),
        F.col("createdat").alias("created_at_ms"),
        C.local_date("createdat").alias("order_date"),
    )


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.

LOCAL_DATE_SQL = "(DATE '1970-01-01' + CAST(floor((createdat + 19800000) / 86400000) AS INTEGER))"

ORDER_STATUS_SQL = (
    "CASE status WHEN 14 THEN 'Accepted' WHEN 15 THEN 'Redeemed' "
    "WHEN 16 THEN 'Refunded' WHEN 17 THEN 'Cancelled' END"
)

GATEWAY_SQL = (
    "CASE paymentmode WHEN 0 THEN 'Credits' WHEN 1 THEN 'PayU' WHEN 2 THEN 'PayTM' "
    "WHEN 3 THEN 'MobiKwik' WHEN 4 THEN 'Citrus' WHEN 5 THEN 'Citrus' "
    "WHEN 6 THEN 'FreeCharge' WHEN 7 THEN 'Airtel Money' WHEN 8 THEN 'PayTM Gateway' END"
)

FAILURE_REASON_SQL = (
    "CASE failurereason WHEN 1 THEN 'timeout' "
    "WHEN 2 THEN 'failed/cancelled at Payment gateway' END"
)

ATTEMPT_STATUS_SQL = "CASE status WHEN 22 THEN 'Failed' WHEN 23 THEN 'Successful transaction' END"

ORDER_LINE_REVENUE_SQL = f"""
SELECT DISTINCT
  h.orderid AS order_id, h.customerid AS user_id, h.source AS platform, h.ispaid AS is_paid,
  h.totalprice / 100 AS total_price, {LOCAL_DATE_SQL.replace('createdat', 'h.createdat')} AS order_date,
  h.promocode AS promo_code, (h.totalprice - h.payable) / 100 AS promo_amount,
  l.unitprice / 100 AS unit_price, l.flatcommission / 100 AS flat_commission,
  l.marginpercentage AS margin_pct, {ORDER_STATUS_SQL.replace('status', 'l.status')} AS order_status,
  l.merchantid AS merchant_id, l.dealid AS deal_id, l.cashbackamount / 100 AS platform_cashback,
  l.orderlineid AS voucher_id,
  CASE WHEN h.ispaid = 't' THEN l.unitprice / 100 END AS gross_billing,
  CASE WHEN l.flatcommission IS NULL THEN l.marginpercentage * (l.unitprice / 100) / 100
       ELSE l.flatcommission / 100 END AS gross_revenue
FROM order_header h JOIN order_line l ON h.orderid = l.orderid
"""

ORDER_CASHBACK_TOTALS_SQL = """
SELECT orderid AS order_id, CAST(SUM(cashbackamount) AS DOUBLE) / 100 AS merchant_cashback,
       COUNT(*) AS components
FROM order_bom GROUP BY orderid
"""

ORDER_LINE_CASHBACK_SQL = f"""
WITH rev AS ({ORDER_LINE_REVENUE_SQL}),
bom AS ({ORDER_CASHBACK_TOTALS_SQL})
SELECT DISTINCT r.order_date, r.order_id, r.user_id, r.platform, r.merchant_id, r.deal_id,
  r.is_paid, r.total_price, r.promo_code, r.promo_amount, r.order_status, r.voucher_id,
  r.platform_cashback, b.merchant_cashback, r.gross_billing, r.gross_revenue
FROM rev r LEFT JOIN bom b ON r.order_id = b.order_id
"""


def _tender_sql(transaction_type: int, flag_name: str) -> str:
    return f"""
SELECT DISTINCT orderid AS order_id, CAST(1 AS INTEGER) AS {flag_name},
  {GATEWAY_SQL} AS payment_gateway, {FAILURE_REASON_SQL} AS failure_reason,
  {ATTEMPT_STATUS_SQL} AS transaction_status
FROM payment_transaction
WHERE transactiontype = {transaction_type} AND paymentflag = 2 AND status <> 21
"""


CREDIT_PAYMENTS_SQL = _tender_sql(1, "credit_payment")
CASH_PAYMENTS_SQL = _tender_sql(2, "cash_payment")

TRANSACTION_MART_SQL = f"""
WITH cb AS ({ORDER_LINE_CASHBACK_SQL}),
cash AS ({CASH_PAYMENTS_SQL}),
credit AS ({CREDIT_PAYMENTS_SQL})
SELECT DISTINCT cb.*, cash.cash_payment, credit.credit_payment,
  CASE WHEN cash.transaction_status = 'Failed' OR credit.transaction_status = 'Failed'
       THEN 'FAILED' ELSE 'SUCCESSFUL' END AS transaction_status,
  cash.payment_gateway, cash.failure_reason
FROM cb LEFT JOIN cash ON cb.order_id = cash.order_id
        LEFT JOIN credit ON cb.order_id = credit.order_id
WHERE NOT (cash.cash_payment IS NULL AND credit.credit_payment IS NULL)
"""

PAYMENT_ATTEMPTS_DECODED_SQL = f"""
SELECT orderid AS order_id, transactiontype AS transaction_type, paymentflag AS payment_flag,
  status AS status_code,
  CASE transactiontype WHEN 1 THEN 'credit' WHEN 2 THEN 'cash' ELSE 'other' END AS tender,
  {GATEWAY_SQL} AS payment_gateway, {FAILURE_REASON_SQL} AS failure_reason,
  {ATTEMPT_STATUS_SQL} AS transaction_status,
  coalesce(paymentflag = 2 AND status <> 21, false) AS counts_for_reporting
FROM (SELECT DISTINCT * FROM payment_transaction)
"""

ORDER_LOCAL_DATES_SQL = f"""
SELECT orderid AS order_id, createdat AS created_at_ms, {LOCAL_DATE_SQL} AS order_date
FROM order_header
"""
