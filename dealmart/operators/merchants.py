"""Merchant-side reporting jobs: catalog of published merchants and deals, daily outlet
status with ratings, and the final merchant-day mart.

Nested mapping and deal documents are flattened with ``explode_outer`` one array
level at a time, so a NULL or empty list contributes a single NULL and no parent is
lost. Integer ids are written as decimal text before they meet the text ids of the
mapping documents, and matched by exact string equality ('0123' never equals 123).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.functions.nested import explode_levels
from dealmart.operators import ratings as _ratings

CATALOG_COLUMNS = [
    "merchant_id",
    "merchant_city",
    "merchant_name",
    "deal_id",
    "chain_id",
    "business_account_id",
    "category_id",
    "deal_type",
    "is_raffle",
]

STATUS_COLUMNS = ["report_date", "deal_id", "merchant_id", "is_live", "rating_source", "avg_rating"]

MART_COLUMNS = [
    "report_date",
    "merchant_id",
    "merchant_name",
    "merchant_city",
    "chain_id",
    "business_account_id",
    "is_live",
    "deal_id",
    "category_id",
    "deal_type",
    "is_raffle",
    "avg_rating",
    "rating_source",
]


def deal_mapping_links(mapping: DataFrame, entity_type: str = "deal") -> DataFrame:
    """Every (deal, outlet, chain, business account) combination of the deal documents.

    Only rows whose type is exactly 'deal'. The three link lists are expanded one
    after another (a cross product per document, bounded by the list lengths); all
    ids stay text exactly as stored. Distinct, so repeated documents count once.
    """
    docs = mapping.where(F.col("type") == entity_type).select(
        F.col("id").alias("deal_id"),
        F.col("mappings.merchant").alias("m"),
        F.col("mappings.chain").alias("c"),
        F.col("mappings.businessAccount").alias("b"),
    )
    out = explode_levels(docs, "m", ["id"], "merchant_id")
    out = explode_levels(out, "c", ["id"], "chain_id")
    out = explode_levels(out, "b", ["id"], "business_account_id")
    return out.select("deal_id", "merchant_id", "chain_id", "business_account_id").distinct()


def deal_attributes(offer: DataFrame, deal: DataFrame) -> DataFrame:
    """Distinct raffle flag, category and prepaid/postpaid type per deal with an offer and a deal row.

    Every offer unit of every offer is paired with every deal unit; defaults (0,
    'PREPAID') apply to NULL codes here, before any outer join, so deals without
    attributes later show NULLs rather than defaults.
    """
    return (
        offer_deal_units(offer, deal)
        .select(
            C.id_text("_id").alias("deal_id"),
            C.raffle_flag("otype").alias("is_raffle"),
            F.col("categoryId").alias("category_id"),
            C.deal_type("contract_type").alias("deal_type"),
        )
        .distinct()
    )


def offer_units(offer: DataFrame) -> DataFrame:
    """One row per offer unit of every offer of a deal: (_id, otype); empty lists give NULL."""
    return explode_levels(offer.select("_id", "offers"), "offers", ["units", "otype"], "otype").select(
        "_id", "otype"
    )


def deal_units(deal: DataFrame) -> DataFrame:
    """One row per deal unit: (_id, categoryId, contract_type); empty lists give NULL."""
    return explode_levels(
        deal.select("_id", "categoryId", "units"), "units", ["contractType"], "contract_type"
    ).select("_id", "categoryId", "contract_type")


def offer_deal_units(offer: DataFrame, deal: DataFrame) -> DataFrame:
    """Every offer unit paired with every deal unit of the same deal (deals need both)."""
    return offer_units(offer).join(deal_units(deal), "_id", "inner")


def published_merchants(merchant: DataFrame) -> DataFrame:
    return merchant.where(F.col("isPublished")).select(
        C.id_text("merchantId").alias("merchant_id"),
        F.col("redemptionAddress.cityTown").alias("merchant_city"),
        F.col("name").alias("merchant_name"),
    )


def merchant_deal_catalog(
    merchant: DataFrame, mapping: DataFrame, offer: DataFrame, deal: DataFrame
) -> DataFrame:
    """Published merchants with each mapped deal, chain, business account and deal attributes.

    Merchants without a mapped deal keep one row with NULL deal, chain and account;
    deals without attributes get NULL category, type and raffle flag.
    """
    return (
        merchant_links(merchant, mapping)
        .join(deal_attributes(offer, deal), "deal_id", "left")
        .select(*CATALOG_COLUMNS)
        .distinct()
    )


def merchant_links(merchant: DataFrame, mapping: DataFrame) -> DataFrame:
    """Published merchants with every mapped (deal, chain, account); unmapped ones keep NULLs."""
    return published_merchants(merchant).join(deal_mapping_links(mapping), "merchant_id", "left")


def outlet_daily_status(outlets: DataFrame, daily: DataFrame, external: DataFrame) -> DataFrame:
    """Each outlet-day with its live flag and a rating from whichever source has one.

    The daily first-party means join on date and merchant only (the deal is not a
    key), then external ratings on the merchant; source and rating are each the first
    non-NULL of the first-party and external values. A merchant with several reviewed
    deals that day, or several external ratings, gives several rows per outlet-day.

    The snapshot rows join as they are and the final distinct removes repeats, so the
    snapshot is shuffled once: by all output columns when the rating sides are
    broadcast (no key can be hot), or in the join exchange otherwise, which adaptive
    execution splits for a hot merchant.
    """
    days = outlet_days(outlets, deduplicate=False)
    ext = external.select(
        "merchant_id",
        F.col("rating_source").alias("source_external"),
        F.col("rating").alias("rating_external"),
    )
    return (
        outlet_day_ratings(days, daily)
        .join(ext, "merchant_id", "left")
        .select(
            "report_date",
            "deal_id",
            "merchant_id",
            "is_live",
            F.coalesce("source_first_party", "source_external").alias("rating_source"),
            F.coalesce("rating_first_party", "rating_external").alias("avg_rating"),
        )
        .distinct()
    )


def outlet_days(outlets: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Outlet-days: report date, deal id as text, merchant and live flag (distinct unless
    ``deduplicate`` is off for a caller that ends in a distinct of its own)."""
    days = outlets.select(
        F.col("reporting_date").alias("report_date"),
        C.id_text("Deal_ID").alias("deal_id"),
        F.col("Merchant_ID").alias("merchant_id"),
        C.live_flag("Outlet_live_status").alias("is_live"),
    )
    return days.distinct() if deduplicate else days


def outlet_day_ratings(days: DataFrame, daily: DataFrame) -> DataFrame:
    """Outlet-days with every first-party daily mean of the same date and merchant (any deal)."""
    first_party = daily.select(
        F.col("order_date").alias("report_date"),
        "merchant_id",
        F.col("rating_source").alias("source_first_party"),
        F.col("avg_rating").alias("rating_first_party"),
    )
    return days.join(first_party, ["report_date", "merchant_id"], "left")


def merchant_daily_mart(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Final merchant-day table: every catalog row times every status row of the same
    merchant (as text) and deal. No deduplication; (date, merchant, deal) is not a key."""
    st = status.select(
        "report_date",
        C.id_text("merchant_id").alias("merchant_id"),
        "deal_id",
        "is_live",
        "avg_rating",
        "rating_source",
    )
    return catalog.join(st, ["merchant_id", "deal_id"], "inner").select(*MART_COLUMNS)


# Reference SQL (DuckDB). Nested lists expand with LEFT JOIN LATERAL unnest, which keeps
# parents with NULL or empty lists.

DEAL_MAPPING_LINKS_SQL = """
SELECT DISTINCT m.id AS deal_id, mm.e.id AS merchant_id, mc.e.id AS chain_id,
  mb.e.id AS business_account_id
FROM mapping m
LEFT JOIN LATERAL (SELECT unnest(m.mappings.merchant) AS e) mm ON true
LEFT JOIN LATERAL (SELECT unnest(m.mappings."chain") AS e) mc ON true
LEFT JOIN LATERAL (SELECT unnest(m.mappings.businessAccount) AS e) mb ON true
WHERE m.type = 'deal'
"""

DEAL_ATTRIBUTES_SQL = """
WITH units AS (
  SELECT o._id, u.e.otype AS otype
  FROM offer o
  LEFT JOIN LATERAL (SELECT unnest(o.offers) AS e) f ON true
  LEFT JOIN LATERAL (SELECT unnest(f.e.units) AS e) u ON true),
contracts AS (
  SELECT d._id, d.categoryId, c.e.contractType AS contract_type
  FROM deal d LEFT JOIN LATERAL (SELECT unnest(d.units) AS e) c ON true)
SELECT DISTINCT CAST(u._id AS VARCHAR) AS deal_id,
  CAST(CASE WHEN u.otype = 'RAF' THEN 1 ELSE 0 END AS INTEGER) AS is_raffle,
  c.categoryId AS category_id,
  CASE WHEN c.contract_type = 'PAL' THEN 'POSTPAID' ELSE 'PREPAID' END AS deal_type
FROM units u JOIN contracts c ON u._id = c._id
"""

MERCHANT_DEAL_CATALOG_SQL = f"""
WITH links AS ({DEAL_MAPPING_LINKS_SQL}),
attrs AS ({DEAL_ATTRIBUTES_SQL}),
pub AS (
  SELECT CAST(merchantId AS VARCHAR) AS merchant_id, redemptionAddress.cityTown AS merchant_city,
         name AS merchant_name
  FROM merchant WHERE isPublished)
SELECT DISTINCT p.merchant_id, p.merchant_city, p.merchant_name, l.deal_id, l.chain_id,
  l.business_account_id, a.category_id, a.deal_type, a.is_raffle
FROM pub p LEFT JOIN links l ON p.merchant_id = l.merchant_id
LEFT JOIN attrs a ON l.deal_id = a.deal_id
"""


def _status_sql(daily_sql: str, external_sql: str) -> str:
    return f"""
WITH daily AS ({daily_sql}),
ext AS ({external_sql}),
days AS (
  SELECT reporting_date AS report_date, CAST(Deal_ID AS VARCHAR) AS deal_id,
    Merchant_ID AS merchant_id,
    CAST(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END AS INTEGER) AS is_live
  FROM outlets_open_with_deals)
SELECT DISTINCT o.report_date, o.deal_id, o.merchant_id, o.is_live,
  coalesce(d.rating_source, e.rating_source) AS rating_source,
  coalesce(d.avg_rating, e.rating) AS avg_rating
FROM days o
LEFT JOIN daily d ON o.report_date = d.order_date AND o.merchant_id = d.merchant_id
LEFT JOIN ext e ON o.merchant_id = e.merchant_id
"""


def _mart_sql(catalog_sql: str, status_sql: str) -> str:
    return f"""
WITH cat AS ({catalog_sql}),
st AS ({status_sql})
SELECT s.report_date, c.merchant_id, c.merchant_name, c.merchant_city, c.chain_id,
  c.business_account_id, s.is_live, c.deal_id, c.category_id, c.deal_type, c.is_raffle,
  s.avg_rating, s.rating_source
FROM cat c JOIN st s ON c.merchant_id = CAST(s.merchant_id AS VARCHAR) AND c.deal_id = s.deal_id
"""


OUTLET_DAILY_STATUS_SQL = _status_sql(
    _ratings.DAILY_DEAL_RATINGS_SQL, _ratings.EXTERNAL_RATINGS_SQL
)

MERCHANT_DAILY_MART_SQL = _mart_sql(MERCHANT_DEAL_CATALOG_SQL, OUTLET_DAILY_STATUS_SQL)
