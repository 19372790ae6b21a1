"""Sketches, the audit sample and outlet groups, checked against exact or brute-force results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealmart.operators import approx as ap
from dealmart.operators import graph as gr
from dealmart.operators import merchants as mc
from dealmart.operators import sales as sa
from dealmart.operators import transactions as tx
from dealmart.sources.schemas import MAPPING
from dealmart.sources.tables import Sources
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark):
    return Sources(spark, data_dir(request.param))


def test_unique_customers_within_bounds(src):
    revenue = tx.order_line_revenue(src.order_header, src.order_line)
    est = ap.approx_daily_unique_customers(revenue)
    exact = (
        revenue.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("order_date", "merchant_id")
        .agg(F.countDistinct("user_id").alias("exact"), F.countDistinct("voucher_id").alias("v"))
    )
    rows = est.join(exact, ["order_date", "merchant_id"], "full").collect()
    assert rows and all(r.exact is not None and r.customers_est is not None for r in rows)
    for r in rows:
        assert r.vouchers == r.v
        if r.exact <= 10:
            assert r.customers_est == r.exact
        assert abs(r.customers_est - r.exact) <= 0.05 * r.exact


def test_heavy_deals_bounds(src):
    lines = src.order_line.where(F.col("dealid").isNotNull())
    n = lines.count()
    exact = {r.dealid: r["count"] for r in lines.groupBy("dealid").count().collect()}
    got = {r.deal_id: r for r in ap.approx_heavy_deals(src.order_line).collect()}
    for deal, c in exact.items():
        if c >= 0.005 * n:
            assert deal in got
        if c < 0.004 * n:
            assert deal not in got
    for deal, r in got.items():
        assert exact[deal] <= r.rows_est <= exact[deal] + 0.001 * n
        assert math.isclose(r.share_est, r.rows_est / n)


def test_approx_quantiles_rank_error(src):
    got = {r.platform: r for r in sa.approx_order_value_quantiles(src.order_header).collect()}
    values = (
        src.order_header.where(F.col("totalprice").isNotNull())
        .groupBy(F.lower(F.trim("source")).alias("p"))
        .agg(F.collect_list(F.col("totalprice") / 100).alias("vs"))
        .collect()
    )
    by_platform = {}
    for r in values:
        key = r.p if r.p else None
        by_platform.setdefault(key, []).extend(r.vs)
    for platform, vs in by_platform.items():
        row = got[platform]
        assert row.orders == len(vs)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vs
            frac = sum(1 for x in vs if x <= v) / len(vs)
            assert q - 0.01 <= frac <= q + 0.01 or (frac >= q and sum(1 for x in vs if x < v) / len(vs) < q)


def test_audit_sample_counts_and_rows(src):
    revenue = tx.order_line_revenue(src.order_header, src.order_line)
    sample = ap.voucher_audit_sample(revenue, seed=7)
    pop = revenue.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.countDistinct("voucher_id").alias("n")
    )
    want = {r.merchant_id: max(1, math.floor(r.n / 100 + 0.5)) for r in pop.collect()}
    got = {r.merchant_id: r["count"] for r in sample.groupBy("merchant_id").count().collect()}
    assert got == want
    assert sample.count() == sample.select("merchant_id", "voucher_id").distinct().count()
    best = revenue.groupBy("merchant_id", "voucher_id").agg(F.max("gross_billing").alias("best"))
    joined = sample.join(best, ["merchant_id", "voucher_id"], "left")
    assert joined.where(~F.col("gross_billing").eqNullSafe(F.col("best"))).count() == 0


def test_audit_sample_varies_with_seed(spark):
    s = Sources(spark, data_dir("sf0.001"))
    revenue = tx.order_line_revenue(s.order_header, s.order_line)
    picks = [
        {(r.merchant_id, r.voucher_id) for r in ap.voucher_audit_sample(revenue, seed=i).collect()}
        for i in range(3)
    ]
    assert picks[0] != picks[1] or picks[1] != picks[2]


def _union_find_groups(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for deal, merchant, chain, account in links:
        if merchant is None:
            continue
        m = ("0", merchant)
        find(m)
        for kind, hub in (("d", deal), ("c", chain), ("b", account)):
            if hub is not None:
                union(m, ("1" + kind, hub))
    groups = {}
    for node in list(parent):
        if node[0] == "0":
            groups.setdefault(find(node), []).append(node[1])
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_groups_match_union_find(src):
    links = mc.deal_mapping_links(src.mapping).collect()
    expected = _union_find_groups([tuple(r) for r in links])
    got = {r.merchant_id: (r.group_id, r.group_size) for r in gr.merchant_account_groups(src.mapping).collect()}
    assert got == expected


def test_groups_on_a_long_chain(spark):
    # Made-up mapping documents: deal i links outlets i and i+1, a path of 40 outlets.
    docs = [
        (str(i), "deal", ([(f"{i:03d}",), (f"{i + 1:03d}",)], [], None)) for i in range(39)
    ] + [("x", "deal", ([("abc",)], [("C9",)], [])), ("y", "deal", ([(" 7",)], [("C9",)], None))]
    mapping = spark.createDataFrame(docs, MAPPING)
    got = {r.merchant_id: (r.group_id, r.group_size) for r in gr.merchant_account_groups(mapping).collect()}
    assert got["039"] == ("000", 40) and got["017"] == ("000", 40)
    assert got["abc"] == (" 7", 2) and got[" 7"] == (" 7", 2)
