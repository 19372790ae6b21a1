"""Merchant ratings: external site ratings, first-party ratings per voucher, daily deal means.

First-party ratings are dated by their order's local date, averaged per day, merchant,
deal and source, and withheld for merchants that an external site rates (SQL
``NOT IN`` semantics, including its NULL rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions import columns as C

RATING_COLUMNS = ["order_id", "merchant_id", "deal_id", "rating_source", "rating"]
DAILY_COLUMNS = ["order_date", "merchant_id", "deal_id", "rating_source", "avg_rating"]


def external_ratings(reviews: DataFrame, sources=C.EXTERNAL_SOURCES) -> DataFrame:
    """Distinct (merchant, source, rating) from the external review sites, undated.

    Source codes match exactly ('zomato' is not 'ZOMATO'); NULL merchant ids and
    ratings are kept as values. The vouchers list plays no part.
    """
    return (
        reviews.where(F.col("source").isin(list(sources)))
        .select(
            F.col("toMemberId").alias("merchant_id"),
            F.col("source").alias("rating_source"),
            F.col("rating"),
        )
        .distinct()
    )


def order_ratings(reviews: DataFrame, source: str = C.FIRST_PARTY_SOURCE) -> DataFrame:
    """First-party ratings, one row per reviewed voucher's (order, deal), deduplicated.

    A NULL or empty voucher list gives one row with NULL order and deal. Repeated
    reviews and repeated voucher pairs count once; two different ratings of the same
    order, merchant and deal stay two rows.
    """
    voucher = F.col("voucher")
    return (
        reviews.where(F.col("source") == source)
        .select(
            F.col("toMemberId").alias("merchant_id"),
            F.col("source").alias("rating_source"),
            F.col("rating"),
            F.explode_outer("RatingContext.vouchers").alias("voucher"),
        )
        .select(
            voucher.getField("orderId").alias("order_id"),
            "merchant_id",
            voucher.getField("dealId").alias("deal_id"),
            "rating_source",
            "rating",
        )
        .distinct()
    )


def exclude_merchants_not_in(df: DataFrame, excluded: DataFrame, col: str = "merchant_id") -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``excluded[col]``, with SQL NULL semantics.

    - ``excluded`` empty: every row stays, NULL keys included.
    - ``excluded`` holds a NULL: no row stays.
    - otherwise a row stays when its key is non-NULL and absent from ``excluded``.

    Planned as an ordinary equi anti join (shuffled or broadcast by size) plus two
    scalar subqueries, instead of a null-aware anti join that falls back to a nested
    loop once the excluded set is too large to broadcast.
    """
    ids = excluded.select(F.col(col).alias("__excluded_id"))
    has_null = ids.select(F.coalesce(F.max(F.col("__excluded_id").isNull()), F.lit(False))).scalar()
    is_empty = ids.select(F.count(F.lit(1)) == 0).scalar()
    present = ids.where(F.col("__excluded_id").isNotNull()).distinct()
    kept = df.join(present, df[col] == present["__excluded_id"], "left_anti")
    return kept.where(is_empty | (F.col(col).isNotNull() & ~has_null))


def daily_deal_ratings(order_header: DataFrame, ratings: DataFrame, external: DataFrame) -> DataFrame:
    """Mean first-party rating per order day, merchant, deal and source.

    Ratings take their order's local date (orders missing from ``order_header`` drop);
    the mean skips NULL ratings and is rounded to 2 places, halves up; NULL means are
    dropped; merchants in ``external`` are withheld (NOT IN).
    """
    return exclude_merchants_not_in(daily_means(order_header, ratings), external).select(*DAILY_COLUMNS)


def dated_ratings(order_header: DataFrame, ratings: DataFrame) -> DataFrame:
    """Voucher ratings with their order's local date; ratings of unknown orders drop."""
    return ratings.join(
        order_header.select(
            F.col("orderid").alias("order_id"), C.local_date("createdat").alias("order_date")
        ),
        "order_id",
        "inner",
    )


def daily_means(order_header: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per order day, merchant, deal and source, 2 places, NULL means dropped."""
    return (
        dated_ratings(order_header, ratings)
        .groupBy("order_date", "merchant_id", "deal_id", "rating_source")
        .agg(F.round(F.avg("rating"), 2).alias("avg_rating"))
        .where(F.col("avg_rating").isNotNull())
    )


# Reference SQL (DuckDB).

EXTERNAL_RATINGS_SQL = """
SELECT DISTINCT toMemberId AS merchant_id, source AS rating_source, rating
FROM ratings_and_reviews WHERE source IN ('ZOMATO', 'TRIPADVISOR')
"""

ORDER_RATINGS_SQL = """
SELECT DISTINCT v.e.orderId AS order_id, r.toMemberId AS merchant_id, v.e.dealId AS deal_id,
  r.source AS rating_source, r.rating
FROM ratings_and_reviews r
LEFT JOIN LATERAL (SELECT unnest(r.RatingContext.vouchers) AS e) v ON true
WHERE r.source = 'INHOUSE'
"""

# Halves-up rounding of the mean, exact for whole-number ratings: floor(100 * s / n + 1/2).
DAILY_DEAL_RATINGS_SQL = f"""
WITH ext AS ({EXTERNAL_RATINGS_SQL}),
rat AS ({ORDER_RATINGS_SQL}),
dated AS (
  SELECT (DATE '1970-01-01' + CAST(floor((h.createdat + 19800000) / 86400000) AS INTEGER)) AS order_date,
         r.merchant_id, r.deal_id, r.rating_source, r.rating
  FROM rat r JOIN order_header h ON r.order_id = h.orderid),
means AS (
  SELECT order_date, merchant_id, deal_id, rating_source,
    CAST(floor((200 * sum(rating) + count(rating)) / (2 * count(rating))) AS DOUBLE) / 100 AS avg_rating
  FROM dated GROUP BY ALL)
SELECT * FROM means
WHERE avg_rating IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM ext)
"""
