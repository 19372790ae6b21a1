"""Voucher finance, payment log, companion and listing reports against reference SQL and worked rows."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealmart.operators import approx as ap
from dealmart.operators import balances as bl
from dealmart.operators import facts as fa
from dealmart.operators import listings as li
from dealmart.operators import payments as pm
from dealmart.operators import sales as sa
from dealmart.plans import run
from tests.conftest import data_dir


# Made-up rows below: small days worked out by hand, with NULLs, ties and repeated rows.

DAY = 86_400_000


def _rows(spark, columns: str, rows: list):
    return spark.createDataFrame(rows, columns)


def _found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def _revenue(spark, rows):
    columns = (
        "merchant_id long, voucher_id long, order_date string, gross_billing double, gross_revenue double, "
        "order_id long, user_id long, deal_id long, platform string"
    )
    padded = [r + (None,) * (9 - len(r)) for r in rows]
    return _rows(spark, columns, padded).withColumn("order_date", F.to_date("order_date"))


def test_cube_counts_customers_in_more_tasks_when_there_are_more_rows(spark, monkeypatch):
    rows = [(1 + i % 3, i, f"2017-0{1 + i % 4}-01", 10.0, 1.0, i, i % 7, 5, "ios") for i in range(60)]
    merchant = _rows(spark, "merchantId long, redemptionAddress struct<cityTown:string>", [(1, ("Pune",)), (2, ("Goa",))])
    deal = _rows(spark, "_id long, categoryId string", [(5, "SPA")])
    cube = lambda: bl.monthly_sales_cube(_revenue(spark, rows), merchant, deal)
    plan = lambda df: df._jdf.queryExecution().logical().toString()
    expected, before = _found(cube()), plan(cube())
    monkeypatch.setattr(bl, "COPIES_PER_TASK", 100)
    assert "RepartitionByExpression" in before and plan(cube()) != before
    assert _found(cube()) == expected
    total = cube().where("NOT (by_month OR by_city OR by_category OR by_platform)").first()
    assert (total.vouchers, total.customers, total.gross_billing) == (60, 7, 600.0)



def test_balances_at_month_ends(spark):
    revenue = _revenue(spark, [
        (1, 1, "2017-01-31", 10.1), (1, 1, "2017-02-03", 12.2),  # repeated: opens early, worth most
        (1, 2, "2017-01-05", 5.0),  # closes within the month
        (1, 3, "2017-02-01", 7.0),  # never closes
        (2, 4, "2017-04-10", 1.0),  # closes before it opens
        (2, 5, None, 9.0), (None, 6, "2017-01-01", 9.0), (2, 7, "2017-01-01", None),
    ])
    # Local midnight of 1 March is 18:30 UTC of the day before.
    march = (17226 * 24 - 5.5) * 3_600_000
    log = _rows(spark, "orderlineid long, status int, changedat long", [
        (1, 15, int(march)), (1, 16, int(march) + 9 * DAY), (1, 14, 0), (1, 15, None),
        (2, 17, 17190 * DAY), (4, 15, 17200 * DAY),
    ])
    got = [(str(r[0]), *r[1:]) for r in bl.outstanding_voucher_value(revenue, log).collect()]
    assert sorted(got) == [
        ("2017-01-31", 1, 1, 12.2), ("2017-02-28", 1, 2, 19.2), ("2017-03-31", 1, 1, 7.0), ("2017-04-30", 1, 1, 7.0),
    ]


def test_payout_shares_add_up(spark):
    revenue = _revenue(spark, [
        (1, 1, "2017-01-01", 100.0, 10.0, 5), (1, 1, "2017-01-01", 90.0, 12.0, 5), (2, 2, "2017-01-01", 50.0, None, 5),
        (None, 3, "2017-01-01", None, None, 5), (1, 4, None, 20.0, 1.0, 6),
    ])
    bom = _rows(spark, "orderid long, cashbackamount long", [(5, 400), (5, 500), (5, None), (9, 100)])
    got = bl.merchant_payout_statement(revenue, bom).selectExpr(
        "merchant_id", "string(month)", "vouchers", "gross_billing", "gross_revenue", "merchant_cashback", "payout"
    )
    assert _found(got) == sorted([
        (1, "2017-01-01", 1, 100.0, 12.0, 3.0, 85.0), (2, "2017-01-01", 1, 50.0, 0.0, 3.0, 47.0),
        (None, "2017-01-01", 1, 0.0, 0.0, 3.0, -3.0), (1, None, 1, 20.0, 1.0, 0.0, 19.0),
    ], key=str)


def test_cube_counts_spread_vouchers_once(spark):
    # Voucher 1 was sold in two cities, user 8 bought on two platforms.
    revenue = _revenue(spark, [
        (1, 1, "2017-01-01", 10.0, 1.0, 1, 8, 5, "web"), (2, 1, "2017-01-01", 12.0, None, 1, 8, 5, "web"),
        (1, 2, "2017-01-09", None, None, 2, 8, None, " IOS "), (1, 3, None, 4.0, 1.0, 3, None, 5, "web"),
    ])
    merchant = _rows(spark, "merchantId long, redemptionAddress struct<cityTown:string>", [(1, ("Goa ",)), (2, ("Agra",))])
    cube = bl.monthly_sales_cube(revenue, merchant, _rows(spark, "_id long, categoryId string", [(5, "SPA")]))
    flags = "by_month, by_city, by_category, by_platform".split(", ")
    total = cube.where(" AND ".join(f"NOT {f}" for f in flags)).collect()
    assert [tuple(r)[8:] for r in total] == [(3, 1, 16.0, 2.0)]
    by_city = cube.where("by_city AND NOT by_month AND NOT by_category AND NOT by_platform")
    assert _found(by_city.select("city", "vouchers", "customers", "gross_billing", "gross_revenue")) == [
        ("agra", 1, 1, 12.0, None), ("goa", 3, 1, 14.0, 2.0),
    ]
    assert cube.select(*flags).distinct().count() == 16


def test_delay_percentiles_of_a_hot_merchant(spark):
    # 1,001 vouchers with delays of 0 to 1,000 days in mixed order, one reported twice.
    n = 1001
    header = spark.range(n).selectExpr("id AS orderid", "1000 + id AS createdat")
    line = spark.range(n).selectExpr("id AS orderid", "id AS orderlineid", "1L AS merchantid")
    log = spark.range(n).selectExpr("id AS orderlineid", "15 AS status", f"1000 + id + (id * 5 % {n}) * {DAY}L AS changedat")
    log = log.union(log.where("orderlineid = 4").selectExpr("orderlineid", "status", "changedat + 5"))
    log = log.union(_rows(spark, "a long, b int, c long", [(3, 16, 503), (5, None, 1), (6, 17, None)]))
    got = bl.voucher_status_delays(header, line.union(line), log)
    assert _found(got) == [(1, "Redeemed", n, 500.0, 900.0), (1, "Refunded", 1, -500 / DAY, -500 / DAY)]


ATTEMPT = "attemptid long, orderid long, attemptedat long, transactiontype int, paymentflag int, status int, paymentmode int"


def test_attempt_sequences(spark):
    log = _rows(spark, ATTEMPT, [
        (3, 1, 100, 2, 2, 22, 4), (2, 1, 100, 2, 2, 22, 5), (1, 1, None, 2, 2, 23, 99), (4, 1, 90, 2, 2, 22, None),
        (9, 2, None, None, None, None, None),
    ])
    assert _found(pm.payment_attempt_sequences(log)) == [
        (1, 4, [4, 2, 3, 1], 3, 2, 2 / 3), (2, 1, [9], 0, 0, None),
    ]
    header = _rows(spark, "orderid long, customerid long, payable long", [(1, 5, 150)])
    twice = _rows(spark, ATTEMPT, [(1, 1, None, 2, 2, 23, 4), (2, 1, 7, 2, 2, 23, 5), (3, 2, 7, 2, 2, 23, 1), (4, 2, 7, 1, 2, 23, 1)])
    assert _found(pm.repeated_gateway_charges(twice, header)) == [(1, 5, 1.5, 2, 7, 7, 1)]


def test_first_reason_of_missing_listings(spark):
    import datetime as dt

    day = dt.date(2017, 1, 1)
    merchant = _rows(spark, "merchantId long, isPublished boolean", [(1, True), (2, None), (3, True)])
    links = "struct<merchant:array<struct<id:string>>,chain:array<struct<id:string>>,businessAccount:array<struct<id:string>>>"
    mapping = _rows(spark, f"id string, type string, mappings {links}", [
        ("10", "deal", ([("1",)], None, None)), ("10", "deal", ([("03",)], None, None)), ("11", "Deal", ([("1",)], None, None)),
    ])
    outlets = _rows(spark, "reporting_date date, Deal_ID long, Merchant_ID long, Outlet_live_status string", [
        (day, 10, 1, "Live Outlet"), (day, 11, 1, "Live Outlet"), (day, 11, 1, None), (day, 10, 2, "Live Outlet"),
        (day, 10, 3, "live outlet"), (day, 10, 4, "Live Outlet"), (day, 11, 4, None),
    ])
    assert _found(li.missing_outlet_listings(merchant, mapping, outlets)) == sorted([
        (day, "unmapped", 2, 1, 2), (day, "unpublished", 1, 1, 1), (day, "unknown merchant", 2, 1, 1),
    ], key=str)


def test_equal_voucher_tables_have_no_changes(spark):
    table = run.order_line_revenue(spark, data_dir("odd"))
    assert fa.voucher_table_changes(table, table).count() == 0
    fewer = table.where("order_id % 5 <> 0")
    removed = fa.voucher_table_changes(table, fewer).selectExpr("sum(added + changed)", "sum(removed)").first()
    gone = table.where("order_id % 5 = 0").select("order_id", "voucher_id", "order_date").distinct().count()
    assert tuple(removed) == (0, gone)


def test_lateness_with_an_order_id_far_off(spark):
    # Order 5 is late by two hours, and the last order, whose id is far off, by one.
    hours = [(i, 20 + i) for i in range(5)] + [(5, 22), (6, 26), (7, None), (10**15, 25)]
    header = _rows(spark, "orderid long, createdat long", [(i, h and h * 3_600_000 - 19_800_000) for i, h in hours])
    found = sa.late_arrival_profile(header).agg(F.sum("orders"), F.sum("late_orders"), F.max("max_lateness_ms"))
    assert tuple(found.first()) == (8, 1, 2 * 3_600_000)


def test_audit_sample_over_several_ranges(spark):
    revenue = spark.range(3000).selectExpr(
        "id % 3 % 2 AS merchant_id", "id AS voucher_id", "id AS order_id", "DATE '2017-01-01' AS order_date",
        "1D AS gross_billing", "1D AS gross_revenue", "'Accepted' AS order_status",
    )
    sample = lambda n: ap.voucher_audit_sample(revenue, rate=0.1, seed=3, rows_per_range=n)
    assert _found(sample(50).groupBy("merchant_id").count()) == [(0, 200), (1, 100)]
    assert _found(sample(50).select("voucher_id")) == _found(sample(10**6).select("voucher_id"))


def test_payment_mix_counts_each_voucher_under_its_orders_tenders(spark):
    revenue = _rows(
        spark,
        "order_id long, voucher_id long, merchant_id long, order_date string, gross_billing double",
        [(1, 1, 7, "2020-01-31", 10.0), (1, 1, 7, "2020-01-31", 10.0), (1, 2, 7, "2020-01-31", None),
         (2, 3, 7, "2020-01-01", 5.0), (3, 4, 7, "2020-02-01", 3.0), (4, 5, 8, "2020-02-01", 2.0), (5, 6, None, None, 1.0)],
    ).withColumn("order_date", F.to_date("order_date"))
    log = _rows(
        spark,
        "orderid long, transactiontype int, paymentflag int, status int",
        # Order 2 is paid by both; order 3 only has a failed and an uncounted attempt.
        [(1, 2, 2, 23), (1, 2, 2, 23), (1, 1, 2, 22), (2, 1, 2, 23), (2, 2, 2, 23), (3, 2, 2, 22), (3, 2, 1, 23),
         (4, 1, 2, 23), (5, None, 2, 23)],
    )
    found = fa.merchant_payment_mix(revenue, log).withColumn("month", F.col("month").cast("string"))
    assert _found(found) == [
        (7, "2020-01-01", 3, 0.0, 10.0, 5.0, 0.0),
        (7, "2020-02-01", 1, 0.0, 0.0, 0.0, 3.0),
        (8, "2020-02-01", 1, 2.0, 0.0, 0.0, 0.0),
        (None, None, 1, 0.0, 0.0, 0.0, 1.0),
    ]
