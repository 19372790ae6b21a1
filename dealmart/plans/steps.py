"""Named steps of the reporting jobs, runnable on their own over the whole sources.

The marts are built from these steps; running one alone shows (and tests) exactly the
intermediate table or derived column the jobs compute: schema-checked scans, stage
reads, projections, nested flattening, filters, joins, aggregations and the derived
columns (decoders, money, billing, revenue, flags, outcome, rounding).
Each function takes (spark, source root) and returns a DataFrame; the reference SQL
beside each states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import merchants as mc
from dealmart.operators import ratings as rt
from dealmart.operators import transactions as tx
from dealmart.session import new_work_dir
from dealmart.sources.stage import read_table, replace_table
from dealmart.sources.tables import Sources, read_source

_LOCAL_DATE = tx.LOCAL_DATE_SQL


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The largest flat source, read with its declared schema."""
    return read_source(spark, root, "order_line")


SCAN_TABLE_SQL = "SELECT * FROM order_line"


def scan_nested(spark: SparkSession, root: str) -> DataFrame:
    """A nested source (reviews with their voucher lists), read with its declared schema."""
    return read_source(spark, root, "ratings_and_reviews")


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """Store the voucher revenue stage, then read it back by name (its newest version)."""
    location = new_work_dir(spark, "stages")
    s = Sources(spark, root)
    replace_table(tx.order_line_revenue(s.order_header, s.order_line), location, "transaction_headerline")
    return read_table(spark, location, "transaction_headerline")


READ_STAGE_SQL = tx.ORDER_LINE_REVENUE_SQL


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Order-level columns renamed for the voucher tables."""
    return tx.order_headers(Sources(spark, root).order_header)


PROJECT_RENAME_SQL = f"""
SELECT orderid AS order_id, customerid AS user_id, source AS platform, ispaid AS is_paid,
  totalprice / 100 AS total_price, {_LOCAL_DATE} AS order_date, promocode AS promo_code,
  (totalprice - payable) / 100 AS promo_amount
FROM order_header
"""


def published_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Published merchants with their id as text, city (from the address record) and name."""
    return mc.published_merchants(Sources(spark, root).merchant)


PUBLISHED_MERCHANTS_SQL = """
SELECT CAST(merchantId AS VARCHAR) AS merchant_id, redemptionAddress.cityTown AS merchant_city,
  name AS merchant_name
FROM merchant WHERE isPublished
"""


def flatten_leaf(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit of every offer of a deal, NULL for empty lists."""
    return mc.offer_units(Sources(spark, root).offer)


OFFER_UNITS_SQL = """
SELECT o._id, u.e.otype AS otype
FROM offer o
LEFT JOIN LATERAL (SELECT unnest(o.offers) AS e) f ON true
LEFT JOIN LATERAL (SELECT unnest(f.e.units) AS e) u ON true
"""

DEAL_UNITS_SQL = """
SELECT d._id, d.categoryId, c.e.contractType AS contract_type
FROM deal d LEFT JOIN LATERAL (SELECT unnest(d.units) AS e) c ON true
"""


def filter_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Reportable gateway attempts (type 2, flag 2, status not 21), decoded, repeats kept."""
    return tx.reportable_attempts(Sources(spark, root).payment_transaction, C.CASH_TYPE)


FILTER_ATTEMPTS_SQL = f"""
SELECT orderid AS order_id, CAST(1 AS INTEGER) AS payment_flag,
  {tx.GATEWAY_SQL} AS payment_gateway, {tx.FAILURE_REASON_SQL} AS failure_reason,
  {tx.ATTEMPT_STATUS_SQL} AS transaction_status
FROM payment_transaction
WHERE transactiontype = 2 AND paymentflag = 2 AND status <> 21
"""


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """First-party means per order day, merchant, deal and source, before the exclusion."""
    s = Sources(spark, root)
    return rt.daily_means(s.order_header, rt.order_ratings(s.ratings_and_reviews))


DAILY_MEANS_SQL = f"""
WITH rat AS ({rt.ORDER_RATINGS_SQL}),
dated AS (
  SELECT (DATE '1970-01-01' + CAST(floor((h.createdat + 19800000) / 86400000) AS INTEGER)) AS order_date,
         r.merchant_id, r.deal_id, r.rating_source, r.rating
  FROM rat r JOIN order_header h ON r.order_id = h.orderid)
SELECT * FROM (
  SELECT order_date, merchant_id, deal_id, rating_source,
    CAST(floor((200 * sum(rating) + count(rating)) / (2 * count(rating))) AS DOUBLE) / 100 AS avg_rating
  FROM dated GROUP BY ALL)
WHERE avg_rating IS NOT NULL
"""


def merchant_links(spark: SparkSession, root: str) -> DataFrame:
    """Published merchants joined to the deal links of the mapping documents (left join)."""
    s = Sources(spark, root)
    return mc.merchant_links(s.merchant, s.mapping)


MERCHANT_LINKS_SQL = f"""
WITH links AS ({mc.DEAL_MAPPING_LINKS_SQL}),
pub AS ({PUBLISHED_MERCHANTS_SQL})
SELECT p.merchant_id, p.merchant_city, p.merchant_name, l.deal_id, l.chain_id, l.business_account_id
FROM pub p LEFT JOIN links l ON p.merchant_id = l.merchant_id
"""


def offer_deal_units(spark: SparkSession, root: str) -> DataFrame:
    """Every offer unit paired with every deal unit of the same deal."""
    s = Sources(spark, root)
    return mc.offer_deal_units(s.offer, s.deal)


OFFER_DEAL_UNITS_SQL = f"""
SELECT u._id, u.otype, c.categoryId, c.contract_type
FROM ({OFFER_UNITS_SQL}) u JOIN ({DEAL_UNITS_SQL}) c ON u._id = c._id
"""


def dated_ratings(spark: SparkSession, root: str) -> DataFrame:
    """First-party voucher ratings with their order's local date."""
    s = Sources(spark, root)
    return rt.dated_ratings(s.order_header, rt.order_ratings(s.ratings_and_reviews))


DATED_RATINGS_SQL = f"""
SELECT r.order_id, r.merchant_id, r.deal_id, r.rating_source, r.rating,
  (DATE '1970-01-01' + CAST(floor((h.createdat + 19800000) / 86400000) AS INTEGER)) AS order_date
FROM ({rt.ORDER_RATINGS_SQL}) r JOIN order_header h ON r.order_id = h.orderid
"""


def outlet_day_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Outlet-days with every daily first-party mean of the same date and merchant."""
    s = Sources(spark, root)
    reviews = s.ratings_and_reviews
    daily = rt.daily_deal_ratings(s.order_header, rt.order_ratings(reviews), rt.external_ratings(reviews))
    return mc.outlet_day_ratings(mc.outlet_days(s.outlets_open_with_deals), daily)


OUTLET_DAY_RATINGS_SQL = f"""
WITH daily AS ({rt.DAILY_DEAL_RATINGS_SQL}),
days AS (
  SELECT DISTINCT reporting_date AS report_date, CAST(Deal_ID AS VARCHAR) AS deal_id,
    Merchant_ID AS merchant_id,
    CAST(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END AS INTEGER) AS is_live
  FROM outlets_open_with_deals)
SELECT o.report_date, o.merchant_id, o.deal_id, o.is_live, d.rating_source AS source_first_party,
  d.avg_rating AS rating_first_party
FROM days o LEFT JOIN daily d ON o.report_date = d.order_date AND o.merchant_id = d.merchant_id
"""


def attach_cash(spark: SparkSession, root: str) -> DataFrame:
    """Voucher rows with cashback, each paired with every distinct cash attempt of its order."""
    s = Sources(spark, root)
    revenue = tx.order_line_revenue(s.order_header, s.order_line, deduplicate=False)
    cashback = tx.order_line_cashback(revenue, s.order_bom, deduplicate=False)
    # One distinct at the end: rows stay sorted by order through all joins until then.
    return tx.attach_cash(cashback, tx.cash_payments(s.payment_transaction)).distinct()


ATTACH_CASH_SQL = f"""
SELECT cb.*, c.cash_payment, c.transaction_status AS cash_status, c.payment_gateway, c.failure_reason
FROM ({tx.ORDER_LINE_CASHBACK_SQL}) cb LEFT JOIN ({tx.CASH_PAYMENTS_SQL}) c ON cb.order_id = c.order_id
"""


# Derived columns, each shown with the key and input columns it is computed from.


def id_to_string(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).merchant.select("merchantId", C.id_text("merchantId").alias("merchant_id"))


ID_TO_STRING_SQL = "SELECT merchantId, CAST(merchantId AS VARCHAR) AS merchant_id FROM merchant"


def to_major_units(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).order_line.select(
        "orderlineid",
        C.major_units("unitprice").alias("unit_price"),
        C.major_units("flatcommission").alias("flat_commission"),
        C.major_units("cashbackamount").alias("platform_cashback"),
    )


TO_MAJOR_UNITS_SQL = """
SELECT orderlineid, unitprice / 100 AS unit_price, flatcommission / 100 AS flat_commission,
  cashbackamount / 100 AS platform_cashback
FROM order_line
"""


def promo_amount(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).order_header.select(
        "orderid", "totalprice", "payable", C.major_units(F.col("totalprice") - F.col("payable")).alias("promo_amount")
    )


PROMO_AMOUNT_SQL = "SELECT orderid, totalprice, payable, (totalprice - payable) / 100 AS promo_amount FROM order_header"


def _revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return tx.order_line_revenue(s.order_header, s.order_line)


def gross_billing(spark: SparkSession, root: str) -> DataFrame:
    return _revenue(spark, root).select("voucher_id", "is_paid", "unit_price", "gross_billing")


GROSS_BILLING_SQL = f"SELECT voucher_id, is_paid, unit_price, gross_billing FROM ({tx.ORDER_LINE_REVENUE_SQL})"


def gross_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _revenue(spark, root).select(
        "voucher_id", "flat_commission", "margin_pct", "unit_price", "gross_revenue"
    )


GROSS_REVENUE_SQL = (
    f"SELECT voucher_id, flat_commission, margin_pct, unit_price, gross_revenue FROM ({tx.ORDER_LINE_REVENUE_SQL})"
)


def decode_order_status(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).order_line.select(
        "orderlineid", "status", C.decode_order_status("status").alias("order_status")
    )


DECODE_ORDER_STATUS_SQL = f"SELECT orderlineid, status, {tx.ORDER_STATUS_SQL} AS order_status FROM order_line"


def _attempt_codes(spark: SparkSession, root: str, code: str, decoded, name: str) -> DataFrame:
    return Sources(spark, root).payment_transaction.select("orderid", code, decoded(code).alias(name))


def decode_gateway(spark: SparkSession, root: str) -> DataFrame:
    return _attempt_codes(spark, root, "paymentmode", C.decode_gateway, "payment_gateway")


DECODE_GATEWAY_SQL = f"SELECT orderid, paymentmode, {tx.GATEWAY_SQL} AS payment_gateway FROM payment_transaction"


def decode_failure_reason(spark: SparkSession, root: str) -> DataFrame:
    return _attempt_codes(spark, root, "failurereason", C.decode_failure_reason, "failure_reason")


DECODE_FAILURE_REASON_SQL = (
    f"SELECT orderid, failurereason, {tx.FAILURE_REASON_SQL} AS failure_reason FROM payment_transaction"
)


def decode_attempt_status(spark: SparkSession, root: str) -> DataFrame:
    return _attempt_codes(spark, root, "status", C.decode_attempt_status, "transaction_status")


DECODE_ATTEMPT_STATUS_SQL = (
    f"SELECT orderid, status, {tx.ATTEMPT_STATUS_SQL} AS transaction_status FROM payment_transaction"
)


def tender_flag(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).payment_transaction.select(
        "orderid",
        "transactiontype",
        C.flag_equals("transactiontype", C.CREDIT_TYPE).alias("credit_payment"),
        C.flag_equals("transactiontype", C.CASH_TYPE).alias("cash_payment"),
    )


TENDER_FLAG_SQL = """
SELECT orderid, transactiontype,
  CAST(CASE WHEN transactiontype = 1 THEN 1 ELSE 0 END AS INTEGER) AS credit_payment,
  CAST(CASE WHEN transactiontype = 2 THEN 1 ELSE 0 END AS INTEGER) AS cash_payment
FROM payment_transaction
"""


def payment_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every pair of a cash and a credit attempt status of an order (or none)."""
    pay = Sources(spark, root).payment_transaction
    cash = tx.cash_payments(pay).select("order_id", F.col("transaction_status").alias("cash_status")).distinct()
    credit = tx.credit_payments(pay).select(
        F.col("order_id").alias("credit_order_id"), F.col("transaction_status").alias("credit_status")
    ).distinct()
    pairs = cash.join(credit, cash["order_id"] == credit["credit_order_id"], "full")
    return pairs.select(
        F.coalesce("order_id", "credit_order_id").alias("order_id"),
        "cash_status",
        "credit_status",
        C.payment_outcome("cash_status", "credit_status").alias("transaction_status"),
    )


PAYMENT_OUTCOME_SQL = f"""
WITH cash AS (SELECT DISTINCT order_id, transaction_status AS cash_status FROM ({tx.CASH_PAYMENTS_SQL})),
credit AS (SELECT DISTINCT order_id, transaction_status AS credit_status FROM ({tx.CREDIT_PAYMENTS_SQL}))
SELECT coalesce(cash.order_id, credit.order_id) AS order_id, cash_status, credit_status,
  CASE WHEN cash_status = 'Failed' OR credit_status = 'Failed' THEN 'FAILED' ELSE 'SUCCESSFUL' END
    AS transaction_status
FROM cash FULL JOIN credit ON cash.order_id = credit.order_id
"""


def raffle_flag(spark: SparkSession, root: str) -> DataFrame:
    return mc.offer_units(Sources(spark, root).offer).select("_id", "otype", C.raffle_flag("otype").alias("is_raffle"))


RAFFLE_FLAG_SQL = f"""
SELECT _id, otype, CAST(CASE WHEN otype = 'RAF' THEN 1 ELSE 0 END AS INTEGER) AS is_raffle
FROM ({OFFER_UNITS_SQL})
"""


def deal_type(spark: SparkSession, root: str) -> DataFrame:
    return mc.deal_units(Sources(spark, root).deal).select(
        "_id", "contract_type", C.deal_type("contract_type").alias("deal_type")
    )


DEAL_TYPE_SQL = f"""
SELECT _id, contract_type, CASE WHEN contract_type = 'PAL' THEN 'POSTPAID' ELSE 'PREPAID' END AS deal_type
FROM ({DEAL_UNITS_SQL})
"""


def live_flag(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).outlets_open_with_deals.select(
        "reporting_date", "Deal_ID", "Merchant_ID", "Outlet_live_status",
        C.live_flag("Outlet_live_status").alias("is_live"),
    )


LIVE_FLAG_SQL = """
SELECT reporting_date, Deal_ID, Merchant_ID, Outlet_live_status,
  CAST(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END AS INTEGER) AS is_live
FROM outlets_open_with_deals
"""
