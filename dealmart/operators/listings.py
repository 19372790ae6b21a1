"""Outlet listings that miss from the merchant report, and sales of deals that were not live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators.merchants import DEAL_MAPPING_LINKS_SQL, deal_mapping_links
from dealmart.operators.transactions import ORDER_LINE_REVENUE_SQL


def missing_outlet_listings(merchant: DataFrame, mapping: DataFrame, outlets: DataFrame) -> DataFrame:
    """Listed deals of an outlet that the merchant-day mart lacks, per day and first reason.

    The mart holds a listing exactly if its merchant is published and mapped to the deal, so
    two joins on ids tell what is missing and why, without building the mart. Live status is
    first reduced to one flag per listing.
    """
    merchants = merchant.groupBy(F.col("merchantId").alias("merchant_id")).agg(
        F.max(F.coalesce("isPublished", F.lit(False))).alias("published")
    )
    links = deal_mapping_links(mapping).select(
        F.col("merchant_id").alias("merchant_text"), F.col("deal_id").alias("deal_text"), F.lit(True).alias("mapped")
    )
    listings = outlets.groupBy(
        F.col("reporting_date").alias("report_date"),
        F.col("Deal_ID").alias("deal_id"),
        F.col("Merchant_ID").alias("merchant_id"),
    ).agg(F.max(C.live_flag("Outlet_live_status")).alias("live"))
    reason = (
        F.when(F.col("published").isNull(), "unknown merchant")
        .when(~F.col("published"), "unpublished")
        .when(F.col("mapped").isNull(), "unmapped")
    )
    return (
        listings.join(merchants, "merchant_id", "left")
        .withColumns({"merchant_text": C.id_text("merchant_id"), "deal_text": C.id_text("deal_id")})
        .join(links.distinct(), ["merchant_text", "deal_text"], "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        # One row per merchant first, which makes its distinct count a plain one.
        .groupBy("report_date", "reason", "merchant_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("live").alias("live_listings"))
        .groupBy("report_date", "reason")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("live_listings").alias("live_listings"),
            F.count(F.lit(1)).alias("merchants"),
        )
    )


def closed_outlet_sales(revenue: DataFrame, outlets: DataFrame) -> DataFrame:
    """Vouchers sold for a deal that was not live at its outlet on the order date.

    The nearest live days are looked up once per outlet, deal and day, not per voucher, so
    the windows hold days and stay small for outlets with very many sales. Days outside the
    snapshot's first and last date are unknown and drop.
    """
    key = ["merchant_id", "deal_id", "order_date"]
    span = outlets.agg(F.min("reporting_date").alias("first"), F.max("reporting_date").alias("last"))
    sales = (
        revenue.where(" AND ".join(f"{k} IS NOT NULL" for k in key))
        .where(F.col("order_date").between(span.select("first").scalar(), span.select("last").scalar()))
        .select("order_id", "voucher_id", *key)
        .distinct()
    )
    listed = outlets.groupBy(
        F.col("Merchant_ID").alias("merchant_id"),
        F.col("Deal_ID").alias("deal_id"),
        F.col("reporting_date").alias("order_date"),
    ).agg(F.lit(0).alias("sold"), F.lit(1).alias("listed"), F.max(C.live_flag("Outlet_live_status")).alias("live"))
    sold = sales.select(*key, F.lit(1).alias("sold"), F.lit(0).alias("listed"), F.lit(0).alias("live")).distinct()
    days = sold.unionByName(listed).groupBy(*key).agg(*(F.max(c).alias(c) for c in ("sold", "listed", "live")))
    by_day = Window.partitionBy("merchant_id", "deal_id").orderBy("order_date")
    live_day = F.when(F.col("live") == 1, F.col("order_date"))
    closed = (
        days.withColumn("last_live_date", F.max(live_day).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("next_live_date", F.min(live_day).over(by_day.rowsBetween(1, Window.unboundedFollowing)))
        .where("sold = 1 AND live = 0")
    )
    return sales.join(closed, key).select(
        "order_id",
        "voucher_id",
        *key,
        F.col("listed").cast("boolean").alias("listed"),
        "last_live_date",
        "next_live_date",
    )


# Reference SQL (DuckDB) over the source tables.

MISSING_OUTLET_LISTINGS_SQL = f"""
WITH l AS (SELECT reporting_date AS report_date, Deal_ID AS d, Merchant_ID AS m,
    max(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END) AS live
  FROM outlets_open_with_deals GROUP BY ALL),
k AS (SELECT DISTINCT merchant_id, deal_id FROM ({DEAL_MAPPING_LINKS_SQL})),
r AS (SELECT l.*, CASE WHEN NOT EXISTS (FROM merchant WHERE merchantId = l.m) THEN 'unknown merchant'
    WHEN NOT EXISTS (FROM merchant WHERE merchantId = l.m AND isPublished) THEN 'unpublished'
    WHEN k.deal_id IS NULL THEN 'unmapped' END AS reason
  FROM l LEFT JOIN k ON k.merchant_id = CAST(l.m AS VARCHAR) AND k.deal_id = CAST(l.d AS VARCHAR))
SELECT report_date, reason, count(*) AS listings, CAST(sum(live) AS BIGINT) AS live_listings,
  count(DISTINCT m) AS merchants FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

CLOSED_OUTLET_SALES_SQL = f"""
WITH s AS (SELECT DISTINCT order_id, voucher_id, merchant_id, deal_id, order_date FROM ({ORDER_LINE_REVENUE_SQL})
  WHERE merchant_id IS NOT NULL AND deal_id IS NOT NULL
    AND order_date >= (SELECT min(reporting_date) FROM outlets_open_with_deals)
    AND order_date <= (SELECT max(reporting_date) FROM outlets_open_with_deals)),
o AS (SELECT Merchant_ID AS m, Deal_ID AS d, reporting_date AS day,
    bool_or(coalesce(Outlet_live_status = 'Live Outlet', false)) AS live
  FROM outlets_open_with_deals GROUP BY ALL)
SELECT order_id, voucher_id, merchant_id, deal_id, order_date,
  coalesce(bool_or(day = order_date), false) AS listed,
  max(day) FILTER (WHERE live AND day < order_date) AS last_live_date,
  min(day) FILTER (WHERE live AND day > order_date) AS next_live_date
FROM s LEFT JOIN o ON merchant_id = m AND deal_id = d GROUP BY order_id, voucher_id, merchant_id, deal_id, order_date
HAVING NOT coalesce(bool_or(live AND day = order_date), false)
"""
