"""Voucher finance: month-end balances, payouts, the sales cube and status delays.

All jobs first collapse repeated rows to one row per voucher, with map-side partial
aggregation, so a merchant with a large share of all vouchers never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.transactions import (
    LOCAL_DATE_SQL,
    ORDER_CASHBACK_TOTALS_SQL,
    ORDER_LINE_REVENUE_SQL,
    order_cashback_totals,
)
from dealmart.session import cut_lineage

FINAL_STATUSES = (15, 16, 17)  # redeemed, refunded, cancelled
# Delays are counted in steps of this many milliseconds (about four minutes) first.
DELAY_STEP_MS = 1 << 18


def _month_number(date: str) -> Column:
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def _month_end(number: Column) -> Column:
    return F.last_day(F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)))


def outstanding_voucher_value(revenue: DataFrame, status_log: DataFrame) -> DataFrame:
    """Vouchers sold but not yet redeemed, refunded or cancelled, per merchant and month end.

    A sale opens on its earliest order date and closes on the local date of the voucher's
    first final status in the log. It adds to the balance at the first month end after it
    opened and is taken off at the first one after it closed; running sums of these monthly
    changes are the balances. Amounts are summed in hundredths, so nothing is left over when
    all vouchers of a merchant have closed.
    """
    sales = (
        revenue.where("merchant_id IS NOT NULL AND order_date IS NOT NULL AND gross_billing IS NOT NULL")
        .groupBy("merchant_id", "voucher_id")
        .agg(
            F.min("order_date").alias("opened"),
            F.round(F.max("gross_billing") * 100).cast("bigint").alias("worth"),
        )
    )
    closed = (
        status_log.where(F.col("status").isin(*FINAL_STATUSES) & F.col("changedat").isNotNull())
        .groupBy(F.col("orderlineid").alias("voucher_id"))
        .agg(C.local_date(F.min("changedat")).alias("closed"))
    )
    spans = sales.join(closed, "voucher_id", "left").select(
        "merchant_id",
        "worth",
        _month_number("opened").alias("first"),
        _month_number("closed").alias("end"),
    )
    opening = F.struct(F.col("first").alias("month"), F.lit(1).alias("sign"))
    closing = F.struct(F.col("end").alias("month"), F.lit(-1).alias("sign"))
    events = F.when(F.col("end").isNull(), F.array(opening)).when(
        F.col("end") > F.col("first"), F.array(opening, closing)
    )
    # One row per merchant and month. The calendar lasts until the month of the last sale,
    # also if that one closed at once, so such months stay as rows without a change.
    changes = cut_lineage(
        spans.select(
            "merchant_id",
            "worth",
            F.explode(F.coalesce(events, F.array(opening.withField("sign", F.lit(0))))).alias("event"),
        )
        .groupBy("merchant_id", "event.month")
        .agg(
            F.sum("event.sign").alias("vouchers"),
            F.sum(F.col("event.sign") * F.col("worth")).alias("worth"),
            F.max(F.col("event.sign") >= 0).alias("sold"),
        )
    )
    last_month = changes.where("sold").agg(F.max("month").alias("month")).scalar()
    by_month = Window.partitionBy("merchant_id").orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = changes.select(
        "merchant_id",
        "month",
        F.least(F.coalesce(F.lead("month").over(by_month) - 1, last_month), last_month).alias("until"),
        F.sum("vouchers").over(running).alias("vouchers"),
        F.sum("worth").over(running).alias("worth"),
    ).where("vouchers > 0 AND month <= until")
    return balances.select(
        F.explode(F.sequence("month", "until")).alias("month"), "merchant_id", "vouchers", "worth"
    ).select(
        _month_end(F.col("month")).alias("month_end"),
        "merchant_id",
        "vouchers",
        C.major_units("worth").alias("amount"),
    )


def merchant_payout_statement(revenue: DataFrame, order_bom: DataFrame) -> DataFrame:
    """Amount owed per merchant and month: billing less revenue less merchant cashback.

    An order's cashback is one total, shared equally among its vouchers, so the shares of
    all merchants add up to it again. NULL merchants and months are groups of their own.
    """
    group = ["merchant_id", "month"]
    lines = (
        revenue.withColumn("month", C.month_start("order_date"))
        .groupBy("order_id", *group, "voucher_id")
        .agg(F.max("gross_billing").alias("billing"), F.max("gross_revenue").alias("revenue"))
    )
    vouchers = (
        lines.groupBy(*group, "voucher_id")
        .agg(F.max("billing").alias("billing"), F.max("revenue").alias("revenue"))
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("vouchers"),
            F.sum("billing").alias("billing"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("cashback", F.lit(0.0))
    )
    part = F.col("n") / F.sum("n").over(Window.partitionBy("order_id"))
    shares = (
        lines.groupBy("order_id", *group)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("part", part)
        .join(order_cashback_totals(order_bom).select("order_id", "merchant_cashback"), "order_id")
        .groupBy(*group)
        .agg(F.sum(F.col("part") * F.col("merchant_cashback")).alias("cashback"))
        .select(
            *group,
            F.lit(0).cast("bigint").alias("vouchers"),
            F.lit(0.0).alias("billing"),
            F.lit(0.0).alias("revenue"),
            "cashback",
        )
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (
        vouchers.unionByName(shares)
        .groupBy(*group)
        .agg(
            F.sum("vouchers").alias("vouchers"),
            total("billing").alias("gross_billing"),
            total("revenue").alias("gross_revenue"),
            total("cashback").alias("merchant_cashback"),
        )
        .withColumn("payout", F.expr("gross_billing - gross_revenue - merchant_cashback"))
    )


CUBE = ["month", "city", "category_id", "platform"]
# Copies of a customer's cells, at most, that one task tells apart in memory.
COPIES_PER_TASK = 8_000_000


def monthly_sales_cube(revenue: DataFrame, merchant: DataFrame, deal: DataFrame) -> DataFrame:
    """Sales by month, city, deal category and platform, with the subtotals of all 16 levels.

    Vouchers and customers count once in every row they belong to, so their numbers don't
    simply add up. Those found in a single cell of the finest level do, and nearly all
    vouchers are: their cells are counted first, and only those counts go through the 16
    levels. Only vouchers and customers found in several cells are copied to each level and
    counted there one by one. Most customers are, so their number of tasks follows the copies.
    """
    cities = merchant.groupBy(F.col("merchantId").alias("merchant_id")).agg(
        F.max(C.normalized_text("redemptionAddress.cityTown")).alias("city")
    )
    categories = deal.groupBy(F.col("_id").alias("deal_id")).agg(F.max("categoryId").alias("category_id"))
    rows = (
        revenue.join(cities, "merchant_id", "left")
        .join(categories, "deal_id", "left")
        .select(
            C.month_start("order_date").alias("month"),
            "city",
            "category_id",
            C.normalized_text("platform").alias("platform"),
            "voucher_id",
            "user_id",
            "gross_billing",
            "gross_revenue",
        )
    )
    billing, worth = F.max("gross_billing").alias("gross_billing"), F.max("gross_revenue").alias("gross_revenue")
    vouchers = rows.groupBy("voucher_id", *CUBE).agg(billing, worth)
    tasks = 1 + revenue.count() * 2 ** len(CUBE) // COPIES_PER_TASK
    users = rows.where("user_id IS NOT NULL").select("user_id", *CUBE).distinct().repartition(tasks, "user_id")
    users = users.select("*", *(F.lit(None).cast("double").alias(c) for c in ("gross_billing", "gross_revenue")))
    parts = []
    for found, key, name in ((vouchers, "voucher_id", "vouchers"), (users, "user_id", "customers")):
        cells = found.withColumn("cells", F.count(F.lit(1)).over(Window.partitionBy(key)))
        alone = _summed(cells.where("cells = 1"), CUBE, F.count(F.lit(1)).alias("n"))
        spread = _levels(cells.where("cells > 1")).groupBy(key, "level", *CUBE).agg(billing, worth)
        for counts in (_levels(alone), _summed(spread, ["level", *CUBE], F.count(F.lit(1)).alias("n"))):
            parts.append(
                counts.select(
                    "level",
                    *CUBE,
                    *(
                        (F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c)
                        for c in ("vouchers", "customers")
                    ),
                    "gross_billing",
                    "gross_revenue",
                )
            )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    total = _summed(
        union, ["level", *CUBE], F.sum("vouchers").alias("vouchers"), F.sum("customers").alias("customers")
    )
    flags = ["by_month", "by_city", "by_category", "by_platform"]
    return total.select(
        *CUBE,
        *(F.getbit("level", F.lit(i)).cast("boolean").alias(flag) for i, flag in enumerate(flags)),
        "vouchers",
        "customers",
        "gross_billing",
        "gross_revenue",
    )


def _summed(rows: DataFrame, keys: list[str], *counts: Column) -> DataFrame:
    amounts = (F.sum(c).alias(c) for c in ("gross_billing", "gross_revenue"))
    return rows.groupBy(*keys).agg(*counts, *amounts)


def _levels(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the dimensions; the others become NULL."""
    copies = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE) - 1))))
    kept = {c: F.when(F.getbit("level", F.lit(i)) == 1, F.col(c)) for i, c in enumerate(CUBE)}
    return copies.withColumns(kept)


def voucher_status_delays(
    order_header: DataFrame, order_line: DataFrame, status_log: DataFrame, percents=(50, 90)
) -> DataFrame:
    """Exact percentiles of the days from order to redemption, refund or cancellation.

    Delays are counted per merchant, status and step of about four minutes; running counts
    show which step holds each percentile. Only the delays in those steps are then looked
    at one by one, of which there are at most ``DELAY_STEP_MS`` different ones. So no window
    grows with the vouchers of a merchant.
    """
    sales = (
        order_line.where("merchantid IS NOT NULL")
        .select("orderid", "orderlineid", "merchantid")
        .distinct()
        .join(order_header.where("createdat IS NOT NULL").select("orderid", "createdat"), "orderid")
    )
    first = [
        F.min(F.when(F.col("status") == s, F.col("changedat"))).alias(C.ORDER_STATUS[s]) for s in FINAL_STATUSES
    ]
    changes = (
        status_log.where(F.col("status").isin(*FINAL_STATUSES) & F.col("changedat").isNotNull())
        .groupBy("orderlineid")
        .agg(*first)
    )
    names = [C.ORDER_STATUS[s] for s in FINAL_STATUSES]
    change = F.explode(F.array(*[F.struct(F.lit(n).alias("status"), F.col(n).alias("at")) for n in names]))
    delays = (
        sales.join(changes, "orderlineid")
        .select(F.col("merchantid").alias("merchant_id"), "createdat", change.alias("change"))
        .where("change.at IS NOT NULL")
        .select(
            "merchant_id",
            F.col("change.status").alias("order_status"),
            (F.col("change.at") - F.col("createdat")).alias("delay"),
        )
        .withColumn("step", F.floor(F.col("delay") / F.lit(DELAY_STEP_MS)))
    )
    group = ["merchant_id", "order_status"]
    whole = Window.partitionBy(*group)
    before = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        delays.groupBy(*group, "step")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            *group,
            "step",
            "n",
            F.sum("n").over(whole).alias("vouchers"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        )
    )
    # The wanted rank is the least whole number of at least q % of the vouchers.
    ranks = F.array(
        *[
            F.struct(F.lit(q).alias("q"), F.expr(f"(vouchers * {q} + 99) div 100 - before").alias("rank"))
            for q in percents
        ]
    )
    wanted = steps.select(
        *group, "step", "vouchers", F.filter(ranks, lambda r: r["rank"].between(1, F.col("n"))).alias("wanted")
    ).where("size(wanted) > 0")
    running = Window.partitionBy(*group, "step").orderBy("delay")
    values = (
        delays.join(wanted, [*group, "step"])
        .groupBy(*group, "step", "delay")
        .agg(F.count(F.lit(1)).alias("n"), F.first("vouchers").alias("vouchers"), F.first("wanted").alias("wanted"))
        .withColumn("upto", F.sum("n").over(running))
        .select("*", F.explode("wanted").alias("w"))
        .where("w.rank > upto - n AND w.rank <= upto")
    )
    return values.groupBy(*group).agg(
        F.max("vouchers").alias("vouchers"),
        *[
            (F.max(F.when(F.col("w.q") == q, F.col("delay"))) / F.lit(C.MS_PER_DAY)).alias(f"p{q}_days")
            for q in percents
        ],
    )


# Reference SQL (DuckDB) over the source tables.

OUTSTANDING_VOUCHER_VALUE_SQL = f"""
WITH s AS (SELECT merchant_id, voucher_id, min(order_date) AS opened, max(gross_billing) AS worth
  FROM ({ORDER_LINE_REVENUE_SQL})
  WHERE merchant_id IS NOT NULL AND order_date IS NOT NULL AND gross_billing IS NOT NULL GROUP BY ALL),
c AS (SELECT orderlineid, {LOCAL_DATE_SQL.replace('createdat', 'min(changedat)')} AS closed
  FROM voucher_status_log WHERE status IN (15, 16, 17) AND changedat IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(opened)), date_trunc('month', max(opened)),
  INTERVAL 1 MONTH)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end FROM s)
SELECT month_end, merchant_id, count(*) AS vouchers, sum(worth) AS amount
FROM m JOIN s ON opened <= month_end LEFT JOIN c ON voucher_id = orderlineid
WHERE closed IS NULL OR closed > month_end GROUP BY ALL
"""

MERCHANT_PAYOUT_STATEMENT_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM ({ORDER_LINE_REVENUE_SQL})),
v AS (SELECT merchant_id, month, voucher_id, max(gross_billing) AS b, max(gross_revenue) AS g FROM r GROUP BY ALL),
p AS (SELECT DISTINCT order_id, month, merchant_id, voucher_id FROM r),
c AS (SELECT p.merchant_id, p.month,
    coalesce(t.merchant_cashback, 0) / count(*) OVER (PARTITION BY p.order_id) AS part
  FROM p LEFT JOIN ({ORDER_CASHBACK_TOTALS_SQL}) t ON p.order_id = t.order_id),
a AS (SELECT merchant_id, month, count(*) AS vouchers, coalesce(sum(b), 0.0::DOUBLE) AS gross_billing,
  coalesce(sum(g), 0.0::DOUBLE) AS gross_revenue FROM v GROUP BY ALL),
d AS (SELECT merchant_id, month, sum(part) AS merchant_cashback FROM c GROUP BY ALL)
SELECT a.*, d.merchant_cashback, gross_billing - gross_revenue - merchant_cashback AS payout
FROM a JOIN d ON a.merchant_id IS NOT DISTINCT FROM d.merchant_id AND a.month IS NOT DISTINCT FROM d.month
"""


def _text_sql(column: str) -> str:
    return f"nullif(lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')), '')"


MONTHLY_SALES_CUBE_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
    {_text_sql('m.redemptionAddress.cityTown')} AS city, d.categoryId AS category_id,
    {_text_sql('r.platform')} AS platform, voucher_id, user_id, gross_billing, gross_revenue
  FROM ({ORDER_LINE_REVENUE_SQL}) r LEFT JOIN merchant m ON r.merchant_id = m.merchantId
  LEFT JOIN deal d ON r.deal_id = d._id),
g AS (SELECT month, city, category_id, platform, grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city,
    grouping(category_id) = 0 AS by_category, grouping(platform) = 0 AS by_platform, voucher_id,
    max(gross_billing) AS b, max(gross_revenue) AS w
  FROM r GROUP BY CUBE (month, city, category_id, platform), voucher_id),
u AS (SELECT month, city, category_id, platform, grouping(month) = 0 AS by_month, grouping(city) = 0 AS by_city,
    grouping(category_id) = 0 AS by_category, grouping(platform) = 0 AS by_platform,
    count(DISTINCT user_id) AS customers
  FROM r GROUP BY CUBE (month, city, category_id, platform))
SELECT u.month, u.city, u.category_id, u.platform, u.by_month, u.by_city, u.by_category, u.by_platform,
  count(*) AS vouchers, any_value(customers) AS customers, sum(b) AS gross_billing, sum(w) AS gross_revenue
FROM u JOIN g ON u.by_month = g.by_month AND u.by_city = g.by_city AND u.by_category = g.by_category
  AND u.by_platform = g.by_platform AND u.month IS NOT DISTINCT FROM g.month
  AND u.city IS NOT DISTINCT FROM g.city AND u.category_id IS NOT DISTINCT FROM g.category_id
  AND u.platform IS NOT DISTINCT FROM g.platform GROUP BY ALL
"""

VOUCHER_STATUS_DELAYS_SQL = """
WITH s AS (SELECT DISTINCT l.merchantid, l.orderid, l.orderlineid, h.createdat
  FROM order_line l JOIN order_header h ON l.orderid = h.orderid
  WHERE l.merchantid IS NOT NULL AND h.createdat IS NOT NULL),
c AS (SELECT orderlineid, status, min(changedat) AS changedat FROM voucher_status_log
  WHERE status IN (15, 16, 17) AND changedat IS NOT NULL GROUP BY ALL),
d AS (SELECT merchantid AS merchant_id,
    CASE status WHEN 15 THEN 'Redeemed' WHEN 16 THEN 'Refunded' ELSE 'Cancelled' END AS order_status,
    (changedat - createdat) / 86400000 AS days FROM s JOIN c USING (orderlineid)),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_id, order_status ORDER BY days) AS i,
    count(*) OVER (PARTITION BY merchant_id, order_status) AS n FROM d)
SELECT merchant_id, order_status, max(n) AS vouchers, min(days) FILTER (WHERE 100 * i >= 50 * n) AS p50_days,
  min(days) FILTER (WHERE 100 * i >= 90 * n) AS p90_days
FROM r GROUP BY ALL
"""
