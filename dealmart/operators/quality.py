"""Data-quality and reconciliation reports over the raw sources and the marts.

They explain where rows go: lines without headers, headers without lines, voucher ids
delivered with conflicting rows, mapping ids that match no merchant, reviews of
unknown orders, vouchers that never reach the final table, and the causes of row
fan-out in both marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import merchants as mc
from dealmart.operators import ratings as rt
from dealmart.operators import transactions as tx
from dealmart.operators.merchants import deal_mapping_links

# First column of each source: the key whose NULLs the intake profile counts.
SOURCE_KEYS = {
    "merchant": "merchantId",
    "mapping": "id",
    "offer": "_id",
    "deal": "_id",
    "ratings_and_reviews": "toMemberId",
    "outlets_open_with_deals": "reporting_date",
    "order_header": "orderid",
    "order_line": "orderid",
    "order_bom": "orderid",
    "payment_transaction": "orderid",
}


def source_profile(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows, repeats and NULL-key rows of one source, in one pass.

    Rows are first grouped by every column (nested values compared whole, with
    map-side pre-aggregation), then the group counts are summed.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(f"`{key}`").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_key_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"),
        "null_key_rows",
    )


def source_intake_validation(sources: dict[str, DataFrame]) -> DataFrame:
    """One profile row per source (see ``source_profile``)."""
    return reduce(
        DataFrame.unionByName,
        [source_profile(name, df, SOURCE_KEYS[name]) for name, df in sources.items()],
    )


def orphan_order_lines(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """Orders referenced by lines but missing from the headers (the lines revenue drops).

    A placeholder order id may hold any number of vouchers, so rows are first counted per
    voucher and per merchant of an order, by many tasks, and those counts then per order.
    Both counts come from one pass, so a task sorts the lines and the headers only once.
    """
    orphans = order_line.where(F.col("orderid").isNotNull()).join(
        order_header.select("orderid"), "orderid", "left_anti"
    )
    found = F.stack(
        F.lit(2), F.lit(True), F.col("orderlineid"), F.lit(False), F.col("merchantid")
    ).alias("is_voucher", "id")
    counts = (
        orphans.select(F.col("orderid").alias("order_id"), found)
        .groupBy("order_id", "is_voucher", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("order_id").agg(
        F.sum(F.when(F.col("is_voucher"), F.col("n"))).alias("line_rows"),
        F.count(F.when(F.col("is_voucher"), F.col("id"))).alias("vouchers"),
        F.count(F.when(~F.col("is_voucher"), F.col("id"))).alias("merchants"),
    )


def orders_without_lines(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Order headers with no voucher line at all."""
    return order_header.join(order_line.select("orderid"), "orderid", "left_anti").select(
        F.col("orderid").alias("order_id"),
        C.local_date("createdat").alias("order_date"),
        F.col("source").alias("platform"),
        F.col("ispaid").alias("is_paid"),
        C.major_units("totalprice").alias("total_price"),
    )


def conflicting_voucher_rows(order_line: DataFrame) -> DataFrame:
    """Voucher ids delivered with more than one distinct row, and the statuses seen."""
    variants = order_line.groupBy(*order_line.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy(F.col("orderlineid").alias("voucher_id"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("bigint").alias("row_count"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("variants") >= 2)
    )


def unmatched_mapping_merchants(mapping: DataFrame, merchant: DataFrame) -> DataFrame:
    """Outlet ids of deal mappings that equal no merchant id written as decimal text.

    Also tells whether the trimmed text is all digits and, if so, whether its numeric
    value names a merchant (so padding or leading zeros are the only problem).
    """
    linked = (
        deal_mapping_links(mapping)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.countDistinct("deal_id").alias("deals"))
    )
    known = merchant.select(F.col("merchantId").alias("known_id")).where(
        F.col("known_id").isNotNull()
    ).distinct()
    unmatched = linked.join(
        known, linked["merchant_id"] == C.id_text(known["known_id"]), "left_anti"
    )
    trimmed = C.strip_space("merchant_id")
    parsed = unmatched.withColumn("parses_as_number", F.coalesce(trimmed.rlike("^[0-9]+$"), F.lit(False))).withColumn(
        "parsed_id", F.when(F.col("parses_as_number"), trimmed.try_cast("bigint"))
    )
    return parsed.join(known, parsed["parsed_id"] == known["known_id"], "left").select(
        "merchant_id",
        "deals",
        "parses_as_number",
        F.col("known_id").isNotNull().alias("matches_when_parsed"),
    )


def reviews_missing_orders(ratings: DataFrame, order_header: DataFrame) -> DataFrame:
    """First-party reviewed vouchers whose order has no header, per merchant."""
    return (
        ratings.where(F.col("order_id").isNotNull())
        .join(order_header.select(F.col("orderid").alias("order_id")), "order_id", "left_anti")
        .groupBy("merchant_id")
        .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rating_rows"))
    )


def mart_reconciliation(revenue: DataFrame, mart: DataFrame) -> DataFrame:
    """Per local order date: vouchers in the revenue table against those in the final
    transaction table, and the final table's outcome row counts."""
    upstream = revenue.groupBy("order_date").agg(F.countDistinct("voucher_id").alias("vouchers"))
    final = mart.groupBy(F.col("order_date").alias("mart_date")).agg(
        F.countDistinct("voucher_id").alias("in_mart"),
        F.count(F.when(F.col("transaction_status") == "FAILED", 1)).alias("failed_rows"),
        F.count(F.when(F.col("transaction_status") == "SUCCESSFUL", 1)).alias("successful_rows"),
    )
    joined = upstream.join(final, upstream["order_date"].eqNullSafe(final["mart_date"]), "left")
    in_mart = F.coalesce("in_mart", F.lit(0)).cast("bigint")
    return joined.select(
        "order_date",
        "vouchers",
        in_mart.alias("in_mart"),
        (F.col("vouchers") - in_mart).alias("dropped"),
        F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
        F.coalesce("successful_rows", F.lit(0)).cast("bigint").alias("successful_rows"),
    )


def external_rating_conflicts(external: DataFrame) -> DataFrame:
    """Merchants with more than one distinct rating from the same external source."""
    return (
        external.where(F.col("merchant_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("merchant_id", "rating_source")
        .agg(
            F.countDistinct("rating").alias("ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("ratings") >= 2)
    )


def transaction_mart_fanout(mart: DataFrame, revenue: DataFrame) -> DataFrame:
    """Vouchers on several rows of the final transaction table, with the causes."""
    status = F.col("transaction_status")
    per_voucher = (
        mart.groupBy("voucher_id")
        .agg(
            F.count(F.lit(1)).alias("mart_rows"),
            F.size(F.collect_set("transaction_status")).cast("bigint").alias("outcomes"),
            F.size(F.collect_set("payment_gateway")).cast("bigint").alias("gateways"),
            (
                F.coalesce(F.max(status == "FAILED"), F.lit(False))
                & F.coalesce(F.max(status == "SUCCESSFUL"), F.lit(False))
            ).alias("has_failed_and_successful"),
        )
        .where(F.col("mart_rows") >= 2)
    )
    variants = revenue.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("variants_upstream"))
    return per_voucher.join(variants, "voucher_id", "left").select(
        "voucher_id",
        "mart_rows",
        "outcomes",
        "gateways",
        "has_failed_and_successful",
        F.coalesce("variants_upstream", F.lit(0)).cast("bigint").alias("variants_upstream"),
    )


def merchant_mart_fanout(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """(date, merchant, deal) keys on several merchant-mart rows, with the row factors.

    The mart pairs every catalog row with every status row of a key, so the product of two
    small counts is its number of rows, and the mart itself is not built.
    """
    catalog_rows = catalog.groupBy("merchant_id", "deal_id").agg(F.count(F.lit(1)).alias("catalog_rows"))
    # Dealt out anew, so that no task counts rows next to what it needed to build them.
    key = ["report_date", "merchant_id", "deal_id"]
    status = status.withColumn("merchant_id", C.id_text("merchant_id")).repartition(*key)
    status_rows = status.groupBy(*key).agg(
        F.count(F.lit(1)).alias("status_rows"), F.countDistinct("rating_source", "avg_rating").alias("ratings")
    )
    return (
        status_rows.join(catalog_rows, ["merchant_id", "deal_id"])
        .withColumn("mart_rows", F.col("catalog_rows") * F.col("status_rows"))
        .where("mart_rows >= 2")
        .select("report_date", "merchant_id", "deal_id", "mart_rows", "catalog_rows", "status_rows", "ratings")
    )


# Reference SQL (DuckDB).

_PROFILE_SQL = """
SELECT '{name}' AS table_name, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeat_rows,
  count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows
FROM {name}
"""

SOURCE_INTAKE_VALIDATION_SQL = "\nUNION ALL\n".join(
    _PROFILE_SQL.format(name=n, key=k) for n, k in SOURCE_KEYS.items()
)

ORPHAN_ORDER_LINES_SQL = """
SELECT orderid AS order_id, count(*) AS line_rows, count(DISTINCT orderlineid) AS vouchers,
  count(DISTINCT merchantid) AS merchants
FROM order_line WHERE orderid NOT IN (SELECT orderid FROM order_header)
GROUP BY orderid
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT orderid AS order_id,
  (DATE '1970-01-01' + CAST(floor((createdat + 19800000) / 86400000) AS INTEGER)) AS order_date,
  source AS platform, ispaid AS is_paid, totalprice / 100 AS total_price
FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.orderid = h.orderid)
"""

CONFLICTING_VOUCHER_ROWS_SQL = """
SELECT orderlineid AS voucher_id, count(*) AS variants, CAST(sum(n) AS BIGINT) AS row_count,
  coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
           CAST([] AS INTEGER[])) AS statuses
FROM (SELECT *, count(*) AS n FROM order_line GROUP BY ALL) g
GROUP BY orderlineid HAVING count(*) >= 2
"""

EXTERNAL_RATING_CONFLICTS_SQL = """
SELECT toMemberId AS merchant_id, source AS rating_source, count(DISTINCT rating) AS ratings,
  min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings_and_reviews
WHERE source IN ('ZOMATO', 'TRIPADVISOR') AND toMemberId IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT rating) >= 2
"""


UNMATCHED_MAPPING_MERCHANTS_SQL = f"""
WITH links AS ({mc.DEAL_MAPPING_LINKS_SQL}),
c AS (SELECT merchant_id, count(DISTINCT deal_id) AS deals FROM links
      WHERE merchant_id IS NOT NULL GROUP BY ALL),
u AS (SELECT * FROM c WHERE merchant_id NOT IN (
        SELECT CAST(merchantId AS VARCHAR) FROM merchant WHERE merchantId IS NOT NULL)),
p AS (SELECT *, coalesce(regexp_full_match(regexp_replace(merchant_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+'),
                         false) AS parses_as_number
      FROM u)
SELECT merchant_id, deals, parses_as_number,
  parses_as_number AND TRY_CAST(regexp_replace(merchant_id, '^\\s+|\\s+$', '', 'g') AS BIGINT)
    IN (SELECT merchantId FROM merchant WHERE merchantId IS NOT NULL) AS matches_when_parsed
FROM p
"""

REVIEWS_MISSING_ORDERS_SQL = f"""
WITH rat AS ({rt.ORDER_RATINGS_SQL})
SELECT merchant_id, count(DISTINCT order_id) AS orders, count(*) AS rating_rows
FROM rat WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT orderid FROM order_header)
GROUP BY ALL
"""

MART_RECONCILIATION_SQL = f"""
WITH rev AS ({tx.ORDER_LINE_REVENUE_SQL}),
mart AS ({tx.TRANSACTION_MART_SQL}),
u AS (SELECT order_date, count(DISTINCT voucher_id) AS vouchers FROM rev GROUP BY ALL),
f AS (SELECT order_date, count(DISTINCT voucher_id) AS in_mart,
        count(*) FILTER (WHERE transaction_status = 'FAILED') AS failed_rows,
        count(*) FILTER (WHERE transaction_status = 'SUCCESSFUL') AS successful_rows
      FROM mart GROUP BY ALL)
SELECT u.order_date, u.vouchers, coalesce(f.in_mart, 0) AS in_mart,
  u.vouchers - coalesce(f.in_mart, 0) AS dropped, coalesce(f.failed_rows, 0) AS failed_rows,
  coalesce(f.successful_rows, 0) AS successful_rows
FROM u LEFT JOIN f ON u.order_date IS NOT DISTINCT FROM f.order_date
"""

TRANSACTION_MART_FANOUT_SQL = f"""
WITH rev AS ({tx.ORDER_LINE_REVENUE_SQL}),
mart AS ({tx.TRANSACTION_MART_SQL}),
v AS (SELECT voucher_id, count(*) AS variants_upstream FROM rev GROUP BY ALL)
SELECT m.voucher_id, count(*) AS mart_rows, count(DISTINCT transaction_status) AS outcomes,
  count(DISTINCT payment_gateway) AS gateways,
  bool_or(transaction_status = 'FAILED') AND bool_or(transaction_status = 'SUCCESSFUL')
    AS has_failed_and_successful,
  any_value(v.variants_upstream) AS variants_upstream
FROM mart m LEFT JOIN v ON m.voucher_id = v.voucher_id
GROUP BY m.voucher_id HAVING count(*) >= 2
"""

MERCHANT_MART_FANOUT_SQL = f"""
WITH cat AS ({mc.MERCHANT_DEAL_CATALOG_SQL}),
st AS ({mc.OUTLET_DAILY_STATUS_SQL}),
mart AS ({mc.MERCHANT_DAILY_MART_SQL}),
k AS (SELECT report_date, merchant_id, deal_id, count(*) AS mart_rows,
        count(DISTINCT (rating_source, avg_rating))
          FILTER (WHERE rating_source IS NOT NULL AND avg_rating IS NOT NULL) AS ratings
      FROM mart GROUP BY ALL HAVING count(*) >= 2),
c AS (SELECT merchant_id, deal_id, count(*) AS catalog_rows FROM cat GROUP BY ALL),
s AS (SELECT report_date, CAST(merchant_id AS VARCHAR) AS merchant_id, deal_id, count(*) AS status_rows
      FROM st GROUP BY ALL)
SELECT k.report_date, k.merchant_id, k.deal_id, k.mart_rows, c.catalog_rows, s.status_rows, k.ratings
FROM k LEFT JOIN c ON k.merchant_id = c.merchant_id AND k.deal_id = c.deal_id
LEFT JOIN s ON k.report_date = s.report_date AND k.merchant_id = s.merchant_id AND k.deal_id = s.deal_id
"""
