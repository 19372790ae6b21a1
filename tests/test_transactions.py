"""Voucher-side jobs: hand-worked case, DuckDB reference at sf0.01 and on odd rows, invariants."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealmart.operators import transactions as tx
from dealmart.plans import run
from dealmart.sources import schemas as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

REFERENCE = [
    ("order_line_revenue", tx.ORDER_LINE_REVENUE_SQL),
    ("order_line_cashback", tx.ORDER_LINE_CASHBACK_SQL),
    ("credit_payments", tx.CREDIT_PAYMENTS_SQL),
    ("cash_payments", tx.CASH_PAYMENTS_SQL),
    ("transaction_mart", tx.TRANSACTION_MART_SQL),
    ("order_cashback_totals", tx.ORDER_CASHBACK_TOTALS_SQL),
    ("payment_attempts_decoded", tx.PAYMENT_ATTEMPTS_DECODED_SQL),
    ("order_local_dates", tx.ORDER_LOCAL_DATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", REFERENCE, ids=[n for n, _ in REFERENCE])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(getattr(run, name)(spark, root), expected)


@pytest.fixture()
def golden(spark):
    """A tiny hand-worked marketplace day (made-up rows)."""
    header = spark.createDataFrame(
        [
            (1, 10, "web", "t", 50000, 45000, "SAVE", 1483295399999),  # last ms of 2017-01-01
            (2, 11, "ios", "f", 20000, 20000, None, 1483295400000),  # first ms of 2017-01-02
            (3, 12, "web", "t", 10000, 10000, None, 1483228800000),
            (4, 13, "web", "t", 10000, 10000, None, 1483228800000),  # no lines
        ],
        S.ORDER_HEADER,
    )
    line = spark.createDataFrame(
        [
            (1, 101, 30000, None, 10.0, 15, 1, 100, 500),
            (1, 101, 30000, None, 10.0, 15, 1, 100, 500),
            (1, 102, 20000, 0, 10.0, 18, 1, 200, None),
            (2, 201, 20000, 2500, None, 17, 2, 100, 0),
            (3, 301, 10000, None, None, 14, 1, 100, 0),
        ],
        S.ORDER_LINE,
    )
    bom = spark.createDataFrame([(1, 150), (1, 250), (2, None)], S.ORDER_BOM)
    pay = spark.createDataFrame(
        [
            (1, 2, 2, 22, 1, 1),
            (1, 2, 2, 23, 4, None),
            (1, 2, 2, 23, 5, None),
            (1, 1, 2, 23, 0, None),
            (2, 1, 2, 24, 0, None),
            (3, 2, 2, 21, 1, None),
            (3, 2, 1, 23, 1, None),
            (3, 2, 2, None, 1, None),
        ],
        S.PAYMENT_TRANSACTION,
    )
    return header, line, bom, pay


def test_golden_voucher_mart(golden):
    header, line, bom, pay = golden
    revenue = tx.order_line_revenue(header, line)
    cashback = tx.order_line_cashback(revenue, bom)
    cash, credit = tx.cash_payments(pay), tx.credit_payments(pay)
    mart = tx.transaction_mart(cashback, cash, credit)
    assert (revenue.count(), cashback.count(), credit.count(), cash.count(), mart.count()) == (
        4, 4, 2, 2, 5,
    )
    got = mart.select(
        "voucher_id", "order_date", "order_status", "gross_billing", "gross_revenue",
        "merchant_cashback", "cash_payment", "credit_payment", "transaction_status",
        "payment_gateway", "failure_reason",
    )
    d1, d2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
    expected = pd.DataFrame(
        [
            (101, d1, "Redeemed", 300.0, 30.0, 4.0, 1, 1, "FAILED", "PayU", "timeout"),
            (101, d1, "Redeemed", 300.0, 30.0, 4.0, 1, 1, "SUCCESSFUL", "Citrus", None),
            (102, d1, None, 200.0, 0.0, 4.0, 1, 1, "FAILED", "PayU", "timeout"),
            (102, d1, None, 200.0, 0.0, 4.0, 1, 1, "SUCCESSFUL", "Citrus", None),
            (201, d2, "Cancelled", None, 25.0, None, None, 1, "SUCCESSFUL", None, None),
        ],
        columns=got.columns,
    )
    assert_same_rows(got, expected)


def test_local_date_ignores_session_time_zone(spark, golden):
    header = golden[0]
    before = tx.order_local_dates(header).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = tx.order_local_dates(header).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    by_id = {r.order_id: r.order_date for r in after}
    assert by_id[1] == dt.date(2017, 1, 1) and by_id[2] == dt.date(2017, 1, 2)


def test_cashback_join_keeps_voucher_rows(spark):
    root = data_dir("sf0.01")
    s = run.Sources(spark, root)
    revenue = tx.order_line_revenue(s.order_header, s.order_line)
    keyed = revenue.drop("unit_price", "flat_commission", "margin_pct").distinct()
    assert tx.order_line_cashback(revenue, s.order_bom).count() == keyed.count()


def test_every_mart_row_has_a_tender(spark):
    df = run.transaction_mart(spark, data_dir("sf0.01"))
    assert df.where(F.col("cash_payment").isNull() & F.col("credit_payment").isNull()).count() == 0
    assert df.count() == df.distinct().count()
