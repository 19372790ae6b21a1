"""Order and voucher sales analytics: billing per day and merchant, platforms, promo codes,
customers and cohorts, rolling deal sales, city top lists, revenue basis, status mixes.

Vouchers can arrive as several differing rows (status updates), so every voucher-level
measure first collapses to one row per voucher (its largest billing and revenue) with a
fine-grained aggregation, and only then sums per group. Both steps pre-aggregate on the
map side, so a merchant or customer holding a large share of rows never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.transactions import ORDER_LINE_REVENUE_SQL
from dealmart.session import cut_lineage


def _per_voucher(revenue: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, voucher) with the voucher's largest billing and revenue."""
    return revenue.groupBy(*keys, "voucher_id").agg(
        F.max("gross_billing").alias("voucher_billing"),
        F.max("gross_revenue").alias("voucher_revenue"),
    )


def daily_merchant_billing(revenue: DataFrame) -> DataFrame:
    """Vouchers, paid vouchers, gross billing and revenue per local date and merchant,
    each voucher counted once (NULL dates and merchants are groups of their own)."""
    vouchers = _per_voucher(revenue, ["order_date", "merchant_id"])
    counted = F.col("voucher_id").isNotNull()
    return vouchers.groupBy("order_date", "merchant_id").agg(
        F.count("voucher_id").alias("vouchers"),
        F.count(F.when(counted & F.col("voucher_billing").isNotNull(), 1)).alias("paid_vouchers"),
        F.sum("voucher_billing").alias("gross_billing"),
        F.sum("voucher_revenue").alias("gross_revenue"),
    )


def platform_daily_orders(order_header: DataFrame) -> DataFrame:
    """Orders, paid, promo orders and order value per local date and normalized platform."""
    return (
        order_header.select(
            C.local_date("createdat").alias("order_date"),
            C.normalized_text("source").alias("platform"),
            "ispaid",
            "promocode",
            "totalprice",
        )
        .groupBy("order_date", "platform")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("ispaid") == "t", 1)).alias("paid_orders"),
            F.count(F.when(~C.is_blank("promocode"), 1)).alias("promo_orders"),
            C.major_units(F.sum("totalprice")).alias("order_value"),
        )
    )


def promo_code_performance(order_header: DataFrame) -> DataFrame:
    """Per normalized promo code (trimmed, upper case): orders, customers, paid, promo amount."""
    both = F.col("totalprice").isNotNull() & F.col("payable").isNotNull()
    return (
        order_header.where(~C.is_blank("promocode"))
        .withColumn("promo_code", F.upper(C.strip_space("promocode")))
        .groupBy("promo_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customerid").alias("customers"),
            F.count(F.when(F.col("ispaid") == "t", 1)).alias("paid_orders"),
            C.major_units(F.sum(F.when(both, F.col("totalprice") - F.col("payable")))).alias(
                "promo_amount"
            ),
        )
    )


def customer_order_summary(order_header: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per customer: orders, first and last local order date, paid orders, lifetime billing."""
    orders = (
        order_header.where(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min(C.local_date("createdat")).alias("first_order_date"),
            F.max(C.local_date("createdat")).alias("last_order_date"),
            F.count(F.when(F.col("ispaid") == "t", 1)).alias("paid_orders"),
        )
    )
    billing = (
        _per_voucher(revenue.where(F.col("user_id").isNotNull()), ["user_id"])
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(F.sum("voucher_billing").alias("billing"))
    )
    return orders.join(billing, "customer_id", "left").select(
        "customer_id",
        "orders",
        "first_order_date",
        "last_order_date",
        "paid_orders",
        F.coalesce("billing", F.lit(0.0)).alias("lifetime_billing"),
    )


def customer_monthly_cohorts(order_header: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month."""
    active = (
        order_header.where(F.col("customerid").isNotNull() & F.col("createdat").isNotNull())
        .select(
            F.col("customerid").alias("customer_id"),
            C.month_start(C.local_date("createdat")).alias("activity_month"),
        )
        .distinct()
    )
    cohort = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    counts = (
        active.join(cohort, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    months = (F.year("activity_month") - F.year("cohort_month")) * 12 + (
        F.month("activity_month") - F.month("cohort_month")
    )
    by_cohort = Window.partitionBy("cohort_month")
    return counts.select(
        "cohort_month",
        "activity_month",
        months.cast("int").alias("months_since"),
        "active_customers",
        F.max(F.when(months == 0, F.col("active_customers"))).over(by_cohort).alias("cohort_size"),
    )


def deal_rolling_sales(revenue: DataFrame, days: int = 7) -> DataFrame:
    """Daily vouchers per deal with a trailing ``days``-day total (missing days add 0).

    The window runs over one row per deal and day, so its partitions are bounded by
    the number of days, not by the deal's voucher count.
    """
    daily = (
        _per_voucher(
            revenue.where(F.col("deal_id").isNotNull() & F.col("order_date").isNotNull()),
            ["deal_id", "order_date"],
        )
        .groupBy("deal_id", "order_date")
        .agg(F.count("voucher_id").alias("vouchers"), F.sum("voucher_billing").alias("gross_billing"))
    )
    trailing = (
        Window.partitionBy("deal_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "deal_id",
        "order_date",
        "vouchers",
        F.sum("vouchers").over(trailing).alias("vouchers_7d"),
        "gross_billing",
    )


def top_merchants_by_city_month(revenue: DataFrame, merchant: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` merchants by gross billing per normalized city and month."""
    billing = (
        _per_voucher(
            revenue.where(F.col("order_date").isNotNull() & F.col("merchant_id").isNotNull()).withColumn(
                "month", C.month_start("order_date")
            ),
            ["merchant_id", "month"],
        )
        .groupBy("merchant_id", "month")
        .agg(F.coalesce(F.sum("voucher_billing"), F.lit(0.0)).alias("billing"))
    )
    cities = merchant.select(
        F.col("merchantId").alias("merchant_id"),
        C.normalized_text("redemptionAddress.cityTown").alias("city"),
    )
    ranked = billing.join(cities, "merchant_id", "inner").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("city", "month").orderBy(F.desc("billing"), F.asc("merchant_id"))
        ),
    )
    return ranked.where(F.col("rank") <= top).select(
        "city", "month", F.col("rank").cast("int").alias("rank"), "merchant_id", "billing"
    )


def revenue_basis_mix(order_line: DataFrame, deal: DataFrame) -> DataFrame:
    """Vouchers and gross revenue per deal category and revenue basis (flat, margin, none)."""
    lines = order_line.distinct()
    categories = deal.select(F.col("_id").alias("dealid"), F.col("categoryId").alias("category_id"))
    basis = (
        F.when(F.col("flatcommission").isNotNull(), "flat")
        .when(F.col("marginpercentage").isNotNull(), "margin")
        .otherwise("none")
    )
    amount = (
        F.when(F.col("basis") == "flat", F.col("flatcommission") / F.lit(100))
        .when(
            F.col("basis") == "margin",
            F.col("marginpercentage") * F.col("unitprice") / F.lit(10000),
        )
    )
    return (
        lines.join(categories, "dealid", "left")
        .withColumn("basis", basis)
        .groupBy("category_id", "basis")
        .agg(F.countDistinct("orderlineid").alias("vouchers"), F.sum(amount).alias("gross_revenue"))
    )


def _status_flags(order_line: DataFrame, key: str) -> DataFrame:
    """One row per (key, voucher) with a flag per status the voucher was seen in."""
    status = F.col("status")
    known = status.isin(list(C.ORDER_STATUS))
    return (
        order_line.where(F.col(key).isNotNull())
        .groupBy(key, "orderlineid")
        .agg(
            *[
                F.max(F.coalesce(status == code, F.lit(False))).alias(name.lower())
                for code, name in C.ORDER_STATUS.items()
            ],
            F.max(F.coalesce(~known, F.lit(True))).alias("other"),
        )
    )


def voucher_status_by_deal(order_line: DataFrame) -> DataFrame:
    """Per deal, distinct vouchers by status; a voucher seen in two statuses counts in both."""
    flags = _status_flags(order_line, "dealid")
    names = [n.lower() for n in C.ORDER_STATUS.values()] + ["other"]
    return flags.groupBy(F.col("dealid").alias("deal_id")).agg(
        F.count(F.lit(1)).alias("vouchers"),
        *[F.count(F.when(F.col(n), 1)).alias(n) for n in names],
    )


def merchant_refund_rate(order_line: DataFrame) -> DataFrame:
    """Per merchant, the share of vouchers refunded and cancelled."""
    flags = _status_flags(order_line, "merchantid")
    return (
        flags.groupBy(F.col("merchantid").alias("merchant_id"))
        .agg(
            F.count(F.lit(1)).alias("vouchers"),
            F.count(F.when(F.col("refunded"), 1)).alias("refunded"),
            F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"),
        )
        .withColumn("refund_rate", F.col("refunded") / F.col("vouchers"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("vouchers"))
    )


def cashback_reconciliation(order_line: DataFrame, order_bom: DataFrame) -> DataFrame:
    """Per order: platform cashback on its distinct voucher lines against merchant cashback
    on its components, with the difference."""
    platform = (
        order_line.distinct()
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(C.major_units(F.sum("cashbackamount")).alias("platform_cashback"))
        .withColumn("in_lines", F.lit(True))
    )
    merchant = (
        order_bom.groupBy(F.col("orderid").alias("order_id"))
        .agg(C.major_units(F.sum("cashbackamount")).alias("merchant_cashback"))
        .withColumn("in_bom", F.lit(True))
    )
    return platform.join(merchant, "order_id", "full").select(
        "order_id",
        "platform_cashback",
        "merchant_cashback",
        (
            F.coalesce("platform_cashback", F.lit(0.0)) - F.coalesce("merchant_cashback", F.lit(0.0))
        ).alias("difference"),
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        F.coalesce("in_bom", F.lit(False)).alias("in_bom"),
    )


def order_value_percentiles(order_header: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of order value per normalized platform.

    Orders collapse to (platform, value) counts with map-side aggregation, so the
    running-count window per platform holds distinct values, not orders. The rank test
    is integer arithmetic: the smallest value v with 100 * count(<= v) >= q * n.
    """
    counts = (
        order_header.where(F.col("totalprice").isNotNull())
        .select(C.normalized_text("source").alias("platform"), F.col("totalprice"))
        .groupBy("platform", "totalprice")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("platform").orderBy("totalprice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("platform")
    ranked = counts.select(
        "platform",
        "totalprice",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(whole).alias("orders"),
    )
    return ranked.groupBy("platform").agg(
        F.max("orders").alias("orders"),
        *[
            C.major_units(
                F.min(F.when(F.col("cum") * 100 >= F.col("orders") * q, F.col("totalprice")))
            ).alias(f"p{q}")
            for q in percents
        ],
    )


def approx_order_value_quantiles(
    order_header: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate order-value quantiles per normalized platform with a mergeable sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, merged across
    partitions; its rank error is at most 1/``accuracy`` of the group, and it returns
    values that occur in the group.
    """
    value = C.major_units("totalprice")
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = (
        order_header.where(F.col("totalprice").isNotNull())
        .groupBy(C.normalized_text("source").alias("platform"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("qs"))
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("platform", "orders", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)])


def hourly_order_load(order_header: DataFrame) -> DataFrame:
    """Orders and paid orders by local weekday (1 Monday .. 7 Sunday) and hour."""
    local = C.local_date("createdat")
    return (
        order_header.where(F.col("createdat").isNotNull())
        .groupBy(
            C.iso_weekday(local).alias("weekday"), C.local_hour("createdat").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("ispaid") == "t", 1)).alias("paid_orders"),
            F.countDistinct(local).alias("days"),
        )
    )


def late_arrival_profile(order_header: DataFrame, late_after_ms: int = C.MS_PER_HOUR) -> DataFrame:
    """How late orders arrive relative to arrival order (ascending order id), per local date.

    Lateness of an order is how far its creation time lies behind the latest creation
    time of all orders that arrived before it. The running maximum is computed as a
    distributed prefix scan: Spark cuts the orders into blocks of about equally many
    neighbouring ids, each block gets its running maximum with a window, and the maxima of
    all earlier blocks come from a table of one row per block. An id far off the others
    changes nothing, as blocks follow the rows and not the span of ids.
    """
    # Stored, because the cuts are drawn from a sample and both uses must see the same ones.
    with_block = cut_lineage(
        order_header.select("orderid", "createdat").repartitionByRange("orderid").withColumn("block", F.spark_partition_id())
    )
    block_max = with_block.groupBy("block").agg(F.max("createdat").alias("block_max"))
    earlier_blocks = block_max.select(
        "block",
        F.max("block_max")
        .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_block"),
    )
    within = Window.partitionBy("block").orderBy("orderid").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (
        with_block.withColumn("before_in_block", F.max("createdat").over(within))
        .join(earlier_blocks, "block", "left")
        .where(F.col("createdat").isNotNull())
    )
    latest_before = F.coalesce(F.greatest("before_block", "before_in_block"), F.lit(0))
    lateness = F.greatest(latest_before - F.col("createdat"), F.lit(0)).cast("bigint")
    return (
        scanned.select(C.local_date("createdat").alias("order_date"), lateness.alias("lateness_ms"))
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("lateness_ms") > late_after_ms, 1)).alias("late_orders"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )


def discount_without_code(order_header: DataFrame) -> DataFrame:
    """Orders charged above list price, or discounted without a promo code."""
    total, payable = F.col("totalprice"), F.col("payable")
    return (
        order_header.where(
            total.isNotNull()
            & payable.isNotNull()
            & ((payable > total) | ((payable < total) & C.is_blank("promocode")))
        )
        .select(
            F.col("orderid").alias("order_id"),
            F.col("promocode").alias("promo_code"),
            C.major_units(total).alias("total_price"),
            C.major_units(total - payable).alias("promo_amount"),
            F.when(payable > total, "overcharge").otherwise("uncoded_discount").alias("kind"),
        )
    )


def promo_code_reuse(order_header: DataFrame) -> DataFrame:
    """Customers who used one promo code on several orders, with the orders and the amount.

    Codes are compared trimmed and in upper case. Unpaid orders count.
    """
    return (
        order_header.where(F.col("customerid").isNotNull() & ~C.is_blank("promocode"))
        .groupBy(
            F.col("customerid").alias("customer_id"),
            F.upper(C.strip_space("promocode")).alias("promo_code"),
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sort_array(F.collect_list("orderid")).alias("order_ids"),
            C.major_units(F.sum(F.col("totalprice") - F.col("payable"))).alias("promo_amount"),
        )
        .where("orders > 1")
    )


# Reference SQL (DuckDB) over the source tables.

_LOCAL_DATE = "(DATE '1970-01-01' + CAST(floor((createdat + 19800000) / 86400000) AS INTEGER))"
_PLATFORM = "nullif(lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')), '')"
_BLANK = "(promocode IS NULL OR regexp_replace(promocode, '^\\s+|\\s+$', '', 'g') = '')"


def _with_revenue(body: str) -> str:
    return f"WITH rev AS ({ORDER_LINE_REVENUE_SQL}),\n{body}"


DAILY_MERCHANT_BILLING_SQL = _with_revenue("""
v AS (SELECT order_date, merchant_id, voucher_id, max(gross_billing) AS vb,
             max(gross_revenue) AS vr FROM rev GROUP BY ALL)
SELECT order_date, merchant_id, count(voucher_id) AS vouchers,
  count(*) FILTER (WHERE voucher_id IS NOT NULL AND vb IS NOT NULL) AS paid_vouchers,
  sum(vb) AS gross_billing, sum(vr) AS gross_revenue
FROM v GROUP BY ALL
""")

PLATFORM_DAILY_ORDERS_SQL = f"""
SELECT {_LOCAL_DATE} AS order_date, {_PLATFORM} AS platform, count(*) AS orders,
  count(*) FILTER (WHERE ispaid = 't') AS paid_orders,
  count(*) FILTER (WHERE NOT {_BLANK}) AS promo_orders,
  CAST(sum(totalprice) AS DOUBLE) / 100 AS order_value
FROM order_header GROUP BY ALL
"""

PROMO_CODE_PERFORMANCE_SQL = f"""
SELECT upper(regexp_replace(promocode, '^\\s+|\\s+$', '', 'g')) AS promo_code, count(*) AS orders,
  count(DISTINCT customerid) AS customers, count(*) FILTER (WHERE ispaid = 't') AS paid_orders,
  CAST(sum(totalprice - payable) AS DOUBLE) / 100 AS promo_amount
FROM order_header WHERE NOT {_BLANK} GROUP BY ALL
"""

CUSTOMER_ORDER_SUMMARY_SQL = _with_revenue(f"""
o AS (SELECT customerid AS customer_id, count(*) AS orders, min({_LOCAL_DATE}) AS first_order_date,
        max({_LOCAL_DATE}) AS last_order_date, count(*) FILTER (WHERE ispaid = 't') AS paid_orders
      FROM order_header WHERE customerid IS NOT NULL GROUP BY ALL),
v AS (SELECT user_id, voucher_id, max(gross_billing) AS vb FROM rev
      WHERE user_id IS NOT NULL GROUP BY ALL),
b AS (SELECT user_id, sum(vb) AS billing FROM v GROUP BY ALL)
SELECT o.*, coalesce(b.billing, 0.0) AS lifetime_billing
FROM o LEFT JOIN b ON o.customer_id = b.user_id
""")

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT customerid, CAST(date_trunc('month', {_LOCAL_DATE}) AS DATE) AS activity_month
           FROM order_header WHERE customerid IS NOT NULL AND createdat IS NOT NULL),
c AS (SELECT customerid, min(activity_month) AS cohort_month FROM a GROUP BY ALL),
g AS (SELECT c.cohort_month, a.activity_month, count(*) AS active_customers
      FROM a JOIN c USING (customerid) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT g.cohort_month, g.activity_month,
  CAST((year(g.activity_month) - year(g.cohort_month)) * 12
       + month(g.activity_month) - month(g.cohort_month) AS INTEGER) AS months_since,
  g.active_customers, s.cohort_size
FROM g JOIN s USING (cohort_month)
"""

DEAL_ROLLING_SALES_SQL = _with_revenue("""
v AS (SELECT deal_id, order_date, voucher_id, max(gross_billing) AS vb FROM rev
      WHERE deal_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
d AS (SELECT deal_id, order_date, count(voucher_id) AS vouchers, sum(vb) AS gross_billing
      FROM v GROUP BY ALL)
SELECT d.deal_id, d.order_date, d.vouchers,
  (SELECT sum(x.vouchers) FROM d x WHERE x.deal_id = d.deal_id
     AND x.order_date BETWEEN d.order_date - 6 AND d.order_date) AS vouchers_7d,
  d.gross_billing
FROM d
""")

TOP_MERCHANTS_BY_CITY_MONTH_SQL = _with_revenue("""
v AS (SELECT merchant_id, CAST(date_trunc('month', order_date) AS DATE) AS month, voucher_id,
        max(gross_billing) AS vb
      FROM rev WHERE order_date IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL),
m AS (SELECT merchant_id, month, coalesce(sum(vb), 0.0) AS billing FROM v GROUP BY ALL),
c AS (SELECT merchantId,
        nullif(lower(regexp_replace(redemptionAddress.cityTown, '^\\s+|\\s+$', '', 'g')), '') AS city
      FROM merchant),
r AS (SELECT c.city, m.month, m.merchant_id, m.billing,
        row_number() OVER (PARTITION BY c.city, m.month ORDER BY m.billing DESC, m.merchant_id) AS rnk
      FROM m JOIN c ON m.merchant_id = c.merchantId)
SELECT city, month, CAST(rnk AS INTEGER) AS rank, merchant_id, billing FROM r WHERE rnk <= 5
""")

REVENUE_BASIS_MIX_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_line),
b AS (SELECT l.*, d.categoryId AS category_id,
        CASE WHEN flatcommission IS NOT NULL THEN 'flat'
             WHEN marginpercentage IS NOT NULL THEN 'margin' ELSE 'none' END AS basis
      FROM l LEFT JOIN deal d ON d._id = l.dealid)
SELECT category_id, basis, count(DISTINCT orderlineid) AS vouchers,
  sum(CASE WHEN basis = 'flat' THEN flatcommission / 100
           WHEN basis = 'margin' THEN marginpercentage * unitprice / 10000 END) AS gross_revenue
FROM b GROUP BY ALL
"""

VOUCHER_STATUS_BY_DEAL_SQL = """
WITH f AS (SELECT dealid, orderlineid,
    bool_or(coalesce(status = 14, false)) AS a, bool_or(coalesce(status = 15, false)) AS r,
    bool_or(coalesce(status = 16, false)) AS f, bool_or(coalesce(status = 17, false)) AS c,
    bool_or(coalesce(status NOT IN (14, 15, 16, 17), true)) AS o
  FROM order_line WHERE dealid IS NOT NULL GROUP BY ALL)
SELECT dealid AS deal_id, count(*) AS vouchers, count(*) FILTER (WHERE a) AS accepted,
  count(*) FILTER (WHERE r) AS redeemed, count(*) FILTER (WHERE f) AS refunded,
  count(*) FILTER (WHERE c) AS cancelled, count(*) FILTER (WHERE o) AS other
FROM f GROUP BY ALL
"""

MERCHANT_REFUND_RATE_SQL = """
WITH f AS (SELECT merchantid, orderlineid, bool_or(coalesce(status = 16, false)) AS r,
    bool_or(coalesce(status = 17, false)) AS c
  FROM order_line WHERE merchantid IS NOT NULL GROUP BY ALL)
SELECT merchantid AS merchant_id, count(*) AS vouchers, count(*) FILTER (WHERE r) AS refunded,
  count(*) FILTER (WHERE c) AS cancelled,
  count(*) FILTER (WHERE r) / count(*) AS refund_rate, count(*) FILTER (WHERE c) / count(*) AS cancel_rate
FROM f GROUP BY ALL
"""

CASHBACK_RECONCILIATION_SQL = """
WITH p AS (SELECT orderid, CAST(sum(cashbackamount) AS DOUBLE) / 100 AS platform_cashback
           FROM (SELECT DISTINCT * FROM order_line) GROUP BY ALL),
m AS (SELECT orderid, CAST(sum(cashbackamount) AS DOUBLE) / 100 AS merchant_cashback
      FROM order_bom GROUP BY ALL)
SELECT coalesce(p.orderid, m.orderid) AS order_id, p.platform_cashback, m.merchant_cashback,
  coalesce(p.platform_cashback, 0) - coalesce(m.merchant_cashback, 0) AS difference,
  p.orderid IS NOT NULL AS in_lines, m.orderid IS NOT NULL AS in_bom
FROM p FULL JOIN m ON p.orderid = m.orderid
"""

ORDER_VALUE_PERCENTILES_SQL = f"""
WITH v AS (SELECT {_PLATFORM} AS platform, totalprice FROM order_header WHERE totalprice IS NOT NULL),
r AS (SELECT platform, totalprice,
        count(*) OVER (PARTITION BY platform ORDER BY totalprice
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        count(*) OVER (PARTITION BY platform) AS n
      FROM v)
SELECT platform, max(n) AS orders,
  min(totalprice) FILTER (WHERE cum * 100 >= n * 50) / 100 AS p50,
  min(totalprice) FILTER (WHERE cum * 100 >= n * 90) / 100 AS p90,
  min(totalprice) FILTER (WHERE cum * 100 >= n * 99) / 100 AS p99
FROM r GROUP BY ALL
"""

HOURLY_ORDER_LOAD_SQL = f"""
SELECT CAST(isodow({_LOCAL_DATE}) AS INTEGER) AS weekday,
  CAST(floor(((createdat + 19800000) % 86400000 + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour,
  count(*) AS orders, count(*) FILTER (WHERE ispaid = 't') AS paid_orders,
  count(DISTINCT {_LOCAL_DATE}) AS days
FROM order_header WHERE createdat IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH s AS (SELECT orderid, createdat,
    max(createdat) OVER (ORDER BY orderid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM order_header),
l AS (SELECT {_LOCAL_DATE} AS order_date, greatest(coalesce(m, 0) - createdat, 0) AS lateness_ms
      FROM s WHERE createdat IS NOT NULL)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE lateness_ms > 3600000) AS late_orders,
  CAST(max(lateness_ms) AS BIGINT) AS max_lateness_ms
FROM l GROUP BY ALL
"""

DISCOUNT_WITHOUT_CODE_SQL = f"""
SELECT orderid AS order_id, promocode AS promo_code, totalprice / 100 AS total_price,
  (totalprice - payable) / 100 AS promo_amount,
  CASE WHEN payable > totalprice THEN 'overcharge' ELSE 'uncoded_discount' END AS kind
FROM order_header
WHERE totalprice IS NOT NULL AND payable IS NOT NULL
  AND (payable > totalprice OR (payable < totalprice AND {_BLANK}))
"""

PROMO_CODE_REUSE_SQL = r"""
SELECT customerid AS customer_id, upper(regexp_replace(promocode, '^\s+|\s+$', '', 'g')) AS promo_code,
  count(*) AS orders, list(orderid ORDER BY orderid) AS order_ids, sum(totalprice - payable) / 100 AS promo_amount
FROM order_header WHERE customerid IS NOT NULL AND regexp_replace(promocode, '^\s+|\s+$', '', 'g') <> ''
GROUP BY ALL HAVING count(*) > 1
"""
