"""Sketch-based and sampling reports: distinct buyers, heavy deals and a voucher audit sample.

All run as distributed aggregations: sketches merge across partitions, and the audit
sample picks its vouchers with a deterministic seeded hash, so a lost executor
recomputes exactly the same sample.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_daily_unique_customers(
    revenue: DataFrame, lg_config_k: int = 16, exact_below: int = 16
) -> DataFrame:
    """Estimated distinct buyers per local order date and merchant, with exact voucher counts.

    Buyers are counted with a HyperLogLog sketch per group (``hll_sketch_agg``); with
    ``lg_config_k`` = 16 the relative standard error is about 0.4%. Even a small group's
    sketch may take two buyers for one, about once in a million groups, so groups estimated
    below ``exact_below`` are counted one by one.
    """
    group = ["order_date", "merchant_id"]
    rows = revenue.where(" AND ".join(f"{c} IS NOT NULL" for c in ("user_id", *group)))
    found = rows.groupBy(*group).agg(
        F.countDistinct("voucher_id").alias("vouchers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("estimate"),
    )
    small = found.where(F.col("estimate") < exact_below).select(*group)
    exact = rows.join(small, group, "left_semi").groupBy(*group).agg(F.countDistinct("user_id").alias("exact"))
    return found.join(exact, group, "left").select(
        *group, "vouchers", F.coalesce("exact", "estimate").alias("customers_est")
    )


def approx_heavy_deals(order_line: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Deals holding at least ``min_share`` of all voucher rows with a non-NULL deal.

    The per-deal counts are combined on the map side, so only one partial count per
    deal and partition is shuffled; the counts are exact, which satisfies any error
    bound on the estimate, and the share threshold is a scalar subquery.
    """
    rows = order_line.where(F.col("dealid").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(F.col("dealid").alias("deal_id")).agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.where(F.col("rows_est") >= F.lit(min_share) * total).select(
        "deal_id", "rows_est", (F.col("rows_est") / total).alias("share_est")
    )


def _uniform(seed: int, *cols: str):
    """A deterministic pseudo-random number in [0, 1) from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def voucher_audit_sample(
    revenue: DataFrame, rate: float = 0.01, seed: int | None = None, rows_per_range: int = 10_000
) -> DataFrame:
    """A uniform random sample of each merchant's vouchers: round(n * rate), at least one.

    Each distinct (merchant, voucher) gets a seeded hash value u; a merchant's sample is
    its k vouchers with the smallest u. The values are cut into ranges of about
    ``rows_per_range`` vouchers. Counts per range tell which ranges the sample covers and how
    many of the last one's vouchers it takes, so no task ranks more than one range of a
    merchant. Each sampled voucher shows its row with the largest billing.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    population = revenue.where(F.col("merchant_id").isNotNull()).select("merchant_id", "voucher_id").distinct()
    sizes = population.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    keyed = (
        population.join(sizes, "merchant_id")
        .withColumn("u", _uniform(seed, "merchant_id", "voucher_id"))
        .withColumn("range", F.floor(F.col("u") * F.ceil(F.col("n") / F.lit(rows_per_range))))
    )
    before = Window.partitionBy("merchant_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    k = F.greatest(F.lit(1), F.round(F.col("n") * F.lit(rate)).cast("bigint"))
    covered = (
        keyed.groupBy("merchant_id", "range")
        .agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("rows"))
        .select("merchant_id", "range", (k - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("wanted"))
        .where("wanted > 0")
    )
    by_u = Window.partitionBy("merchant_id", "range").orderBy("u", "voucher_id")
    chosen = (
        keyed.join(covered, ["merchant_id", "range"])
        .withColumn("pos", F.row_number().over(by_u))
        .where("pos <= wanted")
        .select("merchant_id", "voucher_id")
    )
    best = F.max_by(
        F.struct("order_id", "order_date", "gross_billing", "gross_revenue", "order_status"),
        F.coalesce(F.col("gross_billing"), F.lit(float("-inf"))),
    )
    return (
        revenue.join(chosen, ["merchant_id", "voucher_id"], "left_semi")
        .groupBy("merchant_id", "voucher_id")
        .agg(best.alias("r"))
        .select(
            "merchant_id",
            "voucher_id",
            "r.order_id",
            "r.order_date",
            "r.gross_billing",
            "r.gross_revenue",
            "r.order_status",
        )
    )
