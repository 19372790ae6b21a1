"""Merchant and outlet analytics: live days and streaks, city coverage, rating coverage,
chain and deal reach, monthly merchant scorecards and rating summaries.

Distinct counts are computed in two aggregation steps (first to the distinct keys,
then counting them) rather than with several ``countDistinct`` in one aggregate, which
Spark would expand into one copy of every row per distinct expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.merchants import DEAL_MAPPING_LINKS_SQL, OUTLET_DAILY_STATUS_SQL, deal_mapping_links
from dealmart.operators.ratings import ORDER_RATINGS_SQL
from dealmart.operators.sales import _per_voucher
from dealmart.operators.transactions import ORDER_LINE_REVENUE_SQL


def _merchant_days(outlets: DataFrame) -> DataFrame:
    """One row per (merchant, date) listed, with whether any row that day was live."""
    return outlets.groupBy(
        F.col("Merchant_ID").alias("merchant_id"), F.col("reporting_date").alias("report_date")
    ).agg(F.coalesce(F.max(F.col("Outlet_live_status") == C.LIVE_OUTLET), F.lit(False)).alias("live"))


def merchant_live_days_monthly(outlets: DataFrame) -> DataFrame:
    """Per merchant and month: days listed, days live and deals listed."""
    days = (
        _merchant_days(outlets)
        .groupBy("merchant_id", C.month_start("report_date").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("listed_days"),
            F.count(F.when(F.col("live"), 1)).cast("int").alias("live_days"),
        )
    )
    deals = (
        outlets.select(
            F.col("Merchant_ID").alias("merchant_id"),
            C.month_start("reporting_date").alias("month"),
            "Deal_ID",
        )
        .distinct()
        .groupBy("merchant_id", "month")
        .agg(F.count("Deal_ID").alias("deals"))
    )
    return days.join(deals, ["merchant_id", "month"], "full").select(
        "merchant_id",
        "month",
        F.coalesce("listed_days", F.lit(0)).alias("listed_days"),
        F.coalesce("live_days", F.lit(0)).alias("live_days"),
        F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
    )


def merchant_live_streaks(outlets: DataFrame) -> DataFrame:
    """Longest run of consecutive live days per merchant, its first and last day, and runs.

    Gaps and islands: a live date minus its rank among the merchant's live dates is
    constant within a run. The window holds one row per live day of one merchant.
    """
    live = _merchant_days(outlets).where(F.col("live")).select("merchant_id", "report_date")
    ordered = Window.partitionBy("merchant_id").orderBy("report_date")
    runs = (
        live.withColumn("island", F.date_sub("report_date", F.row_number().over(ordered)))
        .groupBy("merchant_id", "island")
        .agg(
            F.min("report_date").alias("start"),
            F.max("report_date").alias("end"),
            F.count(F.lit(1)).alias("days"),
        )
    )
    best = F.max(F.struct(F.col("days"), (-F.unix_date("start")).alias("neg_start"), "start", "end"))
    return (
        runs.groupBy("merchant_id")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("runs"), F.sum("days").alias("live_days"))
        .select(
            "merchant_id",
            F.col("best.days").cast("int").alias("longest_days"),
            F.col("best.start").alias("streak_start"),
            F.col("best.end").alias("streak_end"),
            F.col("runs").cast("int").alias("runs"),
            F.col("live_days").cast("int").alias("live_days"),
        )
    )


def outlet_status_history(outlets: DataFrame) -> DataFrame:
    """Runs of unchanged live status per deal and outlet, as valid-from / valid-to rows.

    An outlet-day is live when any of its snapshot rows says 'Live Outlet' exactly. A
    run is a maximal set of consecutive calendar days with the same status; a day the
    outlet is not listed ends the run. The window holds the days of one deal and
    outlet, so it stays bounded however large a merchant is.
    """
    days = outlets.groupBy(
        F.col("Deal_ID").alias("deal_id"),
        F.col("Merchant_ID").alias("merchant_id"),
        F.col("reporting_date").alias("report_date"),
    ).agg(F.max(C.live_flag("Outlet_live_status")).alias("is_live"))
    ordered = Window.partitionBy("deal_id", "merchant_id", "is_live").orderBy("report_date")
    return (
        days.withColumn("island", F.date_sub("report_date", F.row_number().over(ordered)))
        .groupBy("deal_id", "merchant_id", "is_live", "island")
        .agg(
            F.min("report_date").alias("valid_from"),
            F.max("report_date").alias("valid_to"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .select("deal_id", "merchant_id", "is_live", "valid_from", "valid_to", "days")
    )


def city_merchant_coverage(merchant: DataFrame, outlets: DataFrame, order_line: DataFrame) -> DataFrame:
    """Per normalized city: merchants, published, ever live, and with vouchers."""
    ever_live = (
        outlets.where(F.col("Outlet_live_status") == C.LIVE_OUTLET)
        .select(F.col("Merchant_ID").alias("merchantId"))
        .distinct()
        .withColumn("is_live", F.lit(True))
    )
    selling = (
        order_line.select(F.col("merchantid").alias("merchantId"))
        .where(F.col("merchantId").isNotNull())
        .distinct()
        .withColumn("is_selling", F.lit(True))
    )
    per_merchant = (
        merchant.select(
            "merchantId",
            C.normalized_text("redemptionAddress.cityTown").alias("city"),
            F.coalesce(F.col("isPublished"), F.lit(False)).alias("is_published"),
        )
        .join(ever_live, "merchantId", "left")
        .join(selling, "merchantId", "left")
        .groupBy("city", "merchantId")
        .agg(
            F.max("is_published").alias("published"),
            F.max(F.coalesce("is_live", F.lit(False))).alias("live"),
            F.max(F.coalesce("is_selling", F.lit(False))).alias("selling"),
        )
    )
    return per_merchant.groupBy("city").agg(
        F.count("merchantId").alias("merchants"),
        F.count(F.when(F.col("published") & F.col("merchantId").isNotNull(), 1)).alias("published"),
        F.count(F.when(F.col("live") & F.col("merchantId").isNotNull(), 1)).alias("ever_live"),
        F.count(F.when(F.col("selling") & F.col("merchantId").isNotNull(), 1)).alias("selling"),
    )


def rating_coverage_daily(status: DataFrame) -> DataFrame:
    """Per report date and rating source: outlet-day rows, outlets, live rows, mean rating.

    The rows are dealt out anew for the groups, so that no task holds them next to what it
    needed to build the status rows.
    """
    outlet = ["report_date", "rating_source", "deal_id", "merchant_id"]
    per_outlet = status.repartition(*outlet).groupBy(*outlet).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_live") == 1, 1)).alias("live_rows"),
        F.sum("avg_rating").alias("rating_sum"),
        F.count("avg_rating").alias("rating_n"),
    )
    return (
        per_outlet.groupBy("report_date", "rating_source")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(
                F.when(F.col("deal_id").isNotNull() & F.col("merchant_id").isNotNull(), 1)
            ).alias("outlets"),
            F.sum("live_rows").cast("bigint").alias("live_rows"),
            (F.sum("rating_sum") / F.sum("rating_n")).alias("mean_rating"),
        )
    )


def chain_sales_rollup(mapping: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per chain: mapped outlets and deals, vouchers sold on those deals and their billing."""
    links = deal_mapping_links(mapping).where(F.col("chain_id").isNotNull())
    outlets = (
        links.select("chain_id", "merchant_id")
        .where(F.col("merchant_id").isNotNull())
        .distinct()
        .groupBy("chain_id")
        .agg(F.count(F.lit(1)).alias("outlets"))
    )
    chain_deals = links.select("chain_id", "deal_id").where(F.col("deal_id").isNotNull()).distinct()
    deals = chain_deals.groupBy("chain_id").agg(F.count(F.lit(1)).alias("deals"))
    vouchers = (
        _per_voucher(
            revenue.where(F.col("deal_id").isNotNull()).withColumn(
                "deal_text", C.id_text("deal_id")
            ),
            ["deal_text"],
        )
        .join(chain_deals, F.col("deal_text") == chain_deals["deal_id"], "inner")
        .groupBy("chain_id", "voucher_id")
        .agg(F.max("voucher_billing").alias("billing"))
        .groupBy("chain_id")
        .agg(F.count("voucher_id").alias("vouchers"), F.sum("billing").alias("gross_billing"))
    )
    chains = links.select("chain_id").distinct()
    return (
        chains.join(outlets, "chain_id", "left")
        .join(deals, "chain_id", "left")
        .join(vouchers, "chain_id", "left")
        .select(
            "chain_id",
            F.coalesce("outlets", F.lit(0)).cast("bigint").alias("outlets"),
            F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
            F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers"),
            F.coalesce("gross_billing", F.lit(0.0)).alias("gross_billing"),
        )
    )


def deal_outlet_reach(mapping: DataFrame, outlets: DataFrame, order_line: DataFrame) -> DataFrame:
    """Per deal (as text): outlets mapped in the catalogue, listed daily, and selling it."""
    mapped = deal_mapping_links(mapping).select(
        "deal_id", F.lit("mapped").alias("kind"), F.col("merchant_id").alias("outlet")
    )
    listed = outlets.select(
        C.id_text("Deal_ID").alias("deal_id"),
        F.lit("listed").alias("kind"),
        C.id_text("Merchant_ID").alias("outlet"),
    )
    sold = order_line.where(F.col("dealid").isNotNull()).select(
        C.id_text("dealid").alias("deal_id"),
        F.lit("sold").alias("kind"),
        C.id_text("merchantid").alias("outlet"),
    )
    tagged = mapped.unionByName(listed).unionByName(sold).distinct()
    has_outlet = F.col("outlet").isNotNull()
    return tagged.groupBy("deal_id").agg(
        *[
            F.count(F.when((F.col("kind") == k) & has_outlet, 1)).alias(k)
            for k in ("mapped", "listed", "sold")
        ]
    )


def merchant_monthly_scorecard(
    revenue: DataFrame, ratings: DataFrame, order_header: DataFrame, outlets: DataFrame
) -> DataFrame:
    """One monthly row per merchant: vouchers, billing, revenue, refunds, rating, live days."""
    keyed = revenue.where(F.col("merchant_id").isNotNull() & F.col("order_date").isNotNull()).withColumn(
        "month", C.month_start("order_date")
    )
    sales = (
        keyed.groupBy("merchant_id", "month", "voucher_id")
        .agg(
            F.max("gross_billing").alias("vb"),
            F.max("gross_revenue").alias("vr"),
            F.max(F.coalesce(F.col("order_status") == C.ORDER_STATUS[16], F.lit(False))).alias("refund"),
        )
        .groupBy("merchant_id", "month")
        .agg(
            F.count("voucher_id").alias("vouchers"),
            F.sum("vb").alias("gross_billing"),
            F.sum("vr").alias("gross_revenue"),
            F.count(F.when(F.col("refund") & F.col("voucher_id").isNotNull(), 1)).alias("refunded"),
        )
    )
    dates = order_header.select(
        F.col("orderid").alias("order_id"), C.local_date("createdat").alias("order_date")
    )
    rated = (
        ratings.join(dates, "order_id", "inner")
        .where(F.col("merchant_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("merchant_id", C.month_start("order_date").alias("month"))
        .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"))
    )
    live = (
        _merchant_days(outlets)
        .where(F.col("live"))
        .groupBy("merchant_id", C.month_start("report_date").alias("month"))
        .agg(F.count(F.lit(1)).cast("int").alias("live_days"))
    )
    keys = ["merchant_id", "month"]
    return (
        sales.join(rated, keys, "full")
        .join(live, keys, "full")
        .select(
            *keys,
            F.coalesce("vouchers", F.lit(0)).cast("bigint").alias("vouchers"),
            "gross_billing",
            "gross_revenue",
            F.coalesce("refunded", F.lit(0)).cast("bigint").alias("refunded"),
            F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
            "mean_rating",
            F.coalesce("live_days", F.lit(0)).cast("int").alias("live_days"),
        )
    )


def merchant_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per merchant: first-party review count and rating spread, and external sources."""
    src = F.col("source")
    first_party = src == C.FIRST_PARTY_SOURCE
    external = src.isin(list(C.EXTERNAL_SOURCES))
    own_rating = F.when(first_party, F.col("rating"))
    rows = reviews.where(F.col("toMemberId").isNotNull()).distinct()
    return (
        rows.groupBy(F.col("toMemberId").alias("merchant_id"))
        .agg(
            F.max(first_party | external).alias("relevant"),
            F.count(own_rating).alias("reviews"),
            F.avg(own_rating).alias("mean_rating"),
            F.min(own_rating).alias("min_rating"),
            F.max(own_rating).alias("max_rating"),
            *[F.max(src == s).alias(f"has_{s}") for s in C.EXTERNAL_SOURCES],
        )
        .where(F.col("relevant"))
        .select(
            "merchant_id",
            "reviews",
            "mean_rating",
            "min_rating",
            "max_rating",
            sum(
                F.coalesce(F.col(f"has_{s}"), F.lit(False)).cast("int") for s in C.EXTERNAL_SOURCES
            ).cast("int").alias("external_sources"),
        )
    )


def top_rated_deals_by_category(ratings: DataFrame, deal: DataFrame, top: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``top`` first-party rated deals per category among deals with enough ratings."""
    per_deal = (
        ratings.where(F.col("deal_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("deal_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    categories = deal.select(F.col("_id").alias("deal_id"), F.col("categoryId").alias("category_id"))
    ranked = per_deal.join(categories, "deal_id", "left").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_id").orderBy(
                F.desc("mean_rating"), F.desc("ratings"), F.asc("deal_id")
            )
        ),
    )
    return ranked.where(F.col("rank") <= top).select(
        "category_id", F.col("rank").cast("int").alias("rank"), "deal_id", "ratings", "mean_rating"
    )


# Reference SQL (DuckDB) over the source tables.

_MONTH = "CAST(date_trunc('month', reporting_date) AS DATE)"

MERCHANT_LIVE_DAYS_MONTHLY_SQL = f"""
SELECT Merchant_ID AS merchant_id, {_MONTH} AS month,
  CAST(count(DISTINCT reporting_date) AS INTEGER) AS listed_days,
  CAST(count(DISTINCT reporting_date) FILTER (WHERE Outlet_live_status = 'Live Outlet') AS INTEGER)
    AS live_days,
  count(DISTINCT Deal_ID) AS deals
FROM outlets_open_with_deals GROUP BY ALL
"""

MERCHANT_LIVE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT Merchant_ID AS merchant_id, reporting_date AS d
           FROM outlets_open_with_deals WHERE Outlet_live_status = 'Live Outlet'),
g AS (SELECT merchant_id, d, d - CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY d) AS INTEGER) AS grp FROM d),
r AS (SELECT merchant_id, min(d) AS s, max(d) AS e, count(*) AS n FROM g GROUP BY merchant_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, s) AS k FROM r)
SELECT merchant_id, CAST(max(n) FILTER (WHERE k = 1) AS INTEGER) AS longest_days,
  min(s) FILTER (WHERE k = 1) AS streak_start, min(e) FILTER (WHERE k = 1) AS streak_end,
  CAST(count(*) AS INTEGER) AS runs, CAST(sum(n) AS INTEGER) AS live_days
FROM b GROUP BY ALL
"""

CITY_MERCHANT_COVERAGE_SQL = """
WITH m AS (SELECT merchantId,
    nullif(lower(regexp_replace(redemptionAddress.cityTown, '^\\s+|\\s+$', '', 'g')), '') AS city,
    coalesce(isPublished, false) AS pub FROM merchant)
SELECT city, count(DISTINCT merchantId) AS merchants,
  count(DISTINCT merchantId) FILTER (WHERE pub) AS published,
  count(DISTINCT merchantId) FILTER (WHERE merchantId IN (
    SELECT Merchant_ID FROM outlets_open_with_deals WHERE Outlet_live_status = 'Live Outlet')) AS ever_live,
  count(DISTINCT merchantId) FILTER (WHERE merchantId IN (
    SELECT merchantid FROM order_line WHERE merchantid IS NOT NULL)) AS selling
FROM m GROUP BY ALL
"""

MERCHANT_RATING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings_and_reviews WHERE toMemberId IS NOT NULL)
SELECT toMemberId AS merchant_id,
  count(rating) FILTER (WHERE source = 'INHOUSE') AS reviews,
  avg(rating) FILTER (WHERE source = 'INHOUSE') AS mean_rating,
  min(rating) FILTER (WHERE source = 'INHOUSE') AS min_rating,
  max(rating) FILTER (WHERE source = 'INHOUSE') AS max_rating,
  CAST(count(DISTINCT source) FILTER (WHERE source IN ('ZOMATO', 'TRIPADVISOR')) AS INTEGER)
    AS external_sources
FROM r GROUP BY ALL
HAVING bool_or(source IN ('INHOUSE', 'ZOMATO', 'TRIPADVISOR'))
"""


def _with_ratings(body: str) -> str:
    return f"WITH rat AS ({ORDER_RATINGS_SQL}),\n{body}"


TOP_RATED_DEALS_BY_CATEGORY_SQL = _with_ratings("""
p AS (SELECT deal_id, count(*) AS ratings, avg(rating) AS mean_rating FROM rat
      WHERE deal_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL HAVING count(*) >= 5),
k AS (SELECT d.categoryId AS category_id, p.*,
        row_number() OVER (PARTITION BY d.categoryId ORDER BY p.mean_rating DESC, p.ratings DESC,
                           p.deal_id) AS rnk
      FROM p LEFT JOIN deal d ON d._id = p.deal_id)
SELECT category_id, CAST(rnk AS INTEGER) AS rank, deal_id, ratings, mean_rating FROM k WHERE rnk <= 10
""")

DEAL_OUTLET_REACH_SQL = """
WITH links AS (
  SELECT DISTINCT m.id AS deal_id, mm.e.id AS outlet
  FROM mapping m LEFT JOIN LATERAL (SELECT unnest(m.mappings.merchant) AS e) mm ON true
  WHERE m.type = 'deal'),
t AS (
  SELECT deal_id, 'mapped' AS kind, outlet FROM links
  UNION SELECT CAST(Deal_ID AS VARCHAR), 'listed', CAST(Merchant_ID AS VARCHAR) FROM outlets_open_with_deals
  UNION SELECT CAST(dealid AS VARCHAR), 'sold', CAST(merchantid AS VARCHAR) FROM order_line
        WHERE dealid IS NOT NULL)
SELECT deal_id,
  count(DISTINCT outlet) FILTER (WHERE kind = 'mapped') AS mapped,
  count(DISTINCT outlet) FILTER (WHERE kind = 'listed') AS listed,
  count(DISTINCT outlet) FILTER (WHERE kind = 'sold') AS sold
FROM t GROUP BY ALL
"""


def _with_status(body: str) -> str:
    return f"WITH st AS ({OUTLET_DAILY_STATUS_SQL})\n{body}"


RATING_COVERAGE_DAILY_SQL = _with_status("""
SELECT report_date, rating_source, count(*) AS rows,
  count(DISTINCT (deal_id, merchant_id)) FILTER (WHERE deal_id IS NOT NULL AND merchant_id IS NOT NULL)
    AS outlets,
  count(*) FILTER (WHERE is_live = 1) AS live_rows, avg(avg_rating) AS mean_rating
FROM st GROUP BY ALL
""")


def _with_revenue(body: str) -> str:
    return (
        f"WITH rev AS ({ORDER_LINE_REVENUE_SQL}),\nlinks AS ({DEAL_MAPPING_LINKS_SQL}),\n"
        f"rat AS ({ORDER_RATINGS_SQL}),\n{body}"
    )


CHAIN_SALES_ROLLUP_SQL = _with_revenue("""
cl AS (SELECT * FROM links WHERE chain_id IS NOT NULL),
cd AS (SELECT DISTINCT chain_id, deal_id FROM cl),
v AS (SELECT cd.chain_id, r.voucher_id, max(r.gross_billing) AS vb
      FROM rev r JOIN cd ON CAST(r.deal_id AS VARCHAR) = cd.deal_id GROUP BY ALL),
vs AS (SELECT chain_id, count(*) AS vouchers, sum(vb) AS gross_billing FROM v GROUP BY ALL)
SELECT c.chain_id, count(DISTINCT c.merchant_id) AS outlets, count(DISTINCT c.deal_id) AS deals,
  coalesce(any_value(vs.vouchers), 0) AS vouchers, coalesce(any_value(vs.gross_billing), 0.0) AS gross_billing
FROM cl c LEFT JOIN vs ON c.chain_id = vs.chain_id GROUP BY c.chain_id
""")

MERCHANT_MONTHLY_SCORECARD_SQL = _with_revenue("""
v AS (SELECT merchant_id, CAST(date_trunc('month', order_date) AS DATE) AS month, voucher_id,
        max(gross_billing) AS vb, max(gross_revenue) AS vr, bool_or(coalesce(order_status = 'Refunded', false)) AS rf
      FROM rev WHERE merchant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
s AS (SELECT merchant_id, month, count(voucher_id) AS vouchers, sum(vb) AS gross_billing,
        sum(vr) AS gross_revenue, count(*) FILTER (WHERE rf AND voucher_id IS NOT NULL) AS refunded
      FROM v GROUP BY ALL),
rd AS (SELECT r.merchant_id, CAST(date_trunc('month',
          DATE '1970-01-01' + CAST(floor((h.createdat + 19800000) / 86400000) AS INTEGER)) AS DATE) AS month,
          r.rating
       FROM rat r JOIN order_header h ON r.order_id = h.orderid),
ra AS (SELECT merchant_id, month, count(rating) AS ratings, avg(rating) AS mean_rating FROM rd
       WHERE merchant_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL),
lv AS (SELECT Merchant_ID AS merchant_id, CAST(date_trunc('month', reporting_date) AS DATE) AS month,
         count(DISTINCT reporting_date) AS live_days
       FROM outlets_open_with_deals WHERE Outlet_live_status = 'Live Outlet' GROUP BY ALL),
k AS (SELECT merchant_id, month FROM s UNION SELECT merchant_id, month FROM ra
      UNION SELECT merchant_id, month FROM lv)
SELECT k.merchant_id, k.month, coalesce(s.vouchers, 0) AS vouchers, s.gross_billing, s.gross_revenue,
  coalesce(s.refunded, 0) AS refunded, coalesce(ra.ratings, 0) AS ratings, ra.mean_rating,
  CAST(coalesce(lv.live_days, 0) AS INTEGER) AS live_days
FROM k LEFT JOIN s USING (merchant_id, month) LEFT JOIN ra USING (merchant_id, month)
LEFT JOIN lv USING (merchant_id, month)
""")


OUTLET_STATUS_HISTORY_SQL = """
WITH d AS (
  SELECT Deal_ID AS deal_id, Merchant_ID AS merchant_id, reporting_date AS report_date,
    CAST(max(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END) AS INTEGER) AS is_live
  FROM outlets_open_with_deals GROUP BY ALL),
g AS (
  SELECT *, report_date - CAST(row_number() OVER (
      PARTITION BY deal_id, merchant_id, is_live ORDER BY report_date) AS INTEGER) AS island
  FROM d)
SELECT deal_id, merchant_id, is_live, min(report_date) AS valid_from, max(report_date) AS valid_to,
  CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY deal_id, merchant_id, is_live, island
"""
