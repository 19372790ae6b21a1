"""A hand-worked merchant day (made-up rows): every merchant job's rows and fan-out."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from dealmart.operators import merchants as mc
from dealmart.operators import ratings as rt
from dealmart.sources import schemas as S
from tests.compare import assert_same_rows

D1, D2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)


def _ids(*xs):
    return [(x,) for x in xs]


@pytest.fixture()
def day(spark):
    merchant = spark.createDataFrame(
        [(1, "Spa", ("Delhi",), True), (2, "Cafe", ("Pune",), True), (3, "Gym", ("Goa",), True),
         (4, "Bar", ("Agra",), False)],
        S.MERCHANT,
    )
    mapping = spark.createDataFrame(
        [("100", "deal", (_ids("1", "2", "4"), _ids("C1"), [])),
         ("200", "deal", (_ids("1"), [], _ids("B1"))),
         ("300", "voucher", (_ids("3"), [], []))],
        S.MAPPING,
    )
    offer = spark.createDataFrame([(100, [([("RAF",), ("STD",)],)])], S.OFFER)
    deal = spark.createDataFrame([(100, "FNB", [("PAL",)]), (200, "SPA", [("PRE",)])], S.DEAL)
    reviews = [
        (1, "INHOUSE", 5.0, ([(1, 100)],)),
        (1, "INHOUSE", 5.0, ([(1, 100)],)),
        (1, "INHOUSE", 4.0, ([(3, 100)],)),
        (1, "INHOUSE", 2.0, ([(1, 200)],)),
        (2, "INHOUSE", 1.0, ([(2, 100)],)),
        (2, "ZOMATO", 3.5, ([],)),
        (2, "TRIPADVISOR", 4.0, None),
        (1, "OTHER", 1.0, ([],)),
    ]
    outlets = spark.createDataFrame(
        [(D1, 100, 1, "Live Outlet"), (D2, 200, 1, "Closed Outlet"), (D2, 100, 2, "Live Outlet"),
         (D2, 100, 4, "Live Outlet")],
        S.OUTLETS_OPEN_WITH_DEALS,
    )
    header = spark.createDataFrame(
        [(1, 10, "web", "t", 50000, 45000, "SAVE", 1483295399999),
         (2, 11, "ios", "f", 20000, 20000, None, 1483295400000),
         (3, 12, "web", "t", 10000, 10000, None, 1483228800000),
         (4, 13, "web", "t", 10000, 10000, None, 1483228800000)],
        S.ORDER_HEADER,
    )
    return {"merchant": merchant, "mapping": mapping, "offer": offer, "deal": deal,
            "reviews": reviews, "outlets": outlets, "header": header}


def _run(spark, d, extra_reviews=(), extra_mapping=()):
    reviews = spark.createDataFrame(d["reviews"] + list(extra_reviews), S.RATINGS_AND_REVIEWS)
    mapping = d["mapping"]
    if extra_mapping:
        mapping = mapping.unionByName(spark.createDataFrame(list(extra_mapping), S.MAPPING))
    catalog = mc.merchant_deal_catalog(d["merchant"], mapping, d["offer"], d["deal"])
    external = rt.external_ratings(reviews)
    ratings = rt.order_ratings(reviews)
    daily = rt.daily_deal_ratings(d["header"], ratings, external)
    status = mc.outlet_daily_status(d["outlets"], daily, external)
    mart = mc.merchant_daily_mart(catalog, status)
    return catalog, external, ratings, daily, status, mart


def test_row_counts(spark, day):
    counts = [df.count() for df in _run(spark, day)]
    assert counts == [6, 2, 4, 2, 6, 9]


def test_merchant_mart_rows(spark, day):
    mart = _run(spark, day)[-1].select(
        "report_date", "merchant_id", "deal_id", "chain_id", "business_account_id", "is_live",
        "category_id", "deal_type", "is_raffle", "rating_source", "avg_rating",
    )
    rows = []
    for raffle in (0, 1):
        for rating in (4.5, 2.0):
            rows.append((D1, "1", "100", "C1", None, 1, "FNB", "POSTPAID", raffle, "INHOUSE", rating))
        for source, rating in (("ZOMATO", 3.5), ("TRIPADVISOR", 4.0)):
            rows.append((D2, "2", "100", "C1", None, 1, "FNB", "POSTPAID", raffle, source, rating))
    rows.append((D2, "1", "200", None, "B1", 0, None, None, None, None, None))
    assert_same_rows(mart, pd.DataFrame(rows, columns=mart.columns))


def test_daily_means_rounding_and_exclusion(spark, day):
    daily = _run(spark, day)[3]
    expected = pd.DataFrame(
        [(D1, 1, 100, "INHOUSE", 4.5), (D1, 1, 200, "INHOUSE", 2.0)], columns=daily.columns
    )
    assert_same_rows(daily, expected)


def test_null_external_merchant_empties_daily_means(spark, day):
    daily = _run(spark, day, extra_reviews=[(None, "ZOMATO", 3.0, ([],))])[3]
    assert daily.count() == 0


def test_external_null_rating_still_excludes_and_shows_source(spark, day):
    _, _, _, daily, status, _ = _run(spark, day, extra_reviews=[(1, "ZOMATO", None, ([],))])
    assert daily.count() == 0
    m1 = status.where("merchant_id = 1").select("rating_source", "avg_rating").distinct().collect()
    assert [(r.rating_source, r.avg_rating) for r in m1] == [("ZOMATO", None)]


def test_halves_round_up(spark, day):
    # 39 ratings of 1 and one of 2 on distinct orders of the same day: mean 1.025 -> 1.03.
    reviews = [(9, "INHOUSE", 1.0, ([(1000 + i, 500)],)) for i in range(39)]
    reviews.append((9, "INHOUSE", 2.0, ([(1039, 500)],)))
    header = spark.createDataFrame(
        [(1000 + i, 1, "web", "t", 100, 100, None, 1483228800000) for i in range(40)], S.ORDER_HEADER
    )
    frame = spark.createDataFrame(reviews, S.RATINGS_AND_REVIEWS)
    daily = rt.daily_deal_ratings(header, rt.order_ratings(frame), rt.external_ratings(frame))
    assert [r.avg_rating for r in daily.collect()] == [1.03]


def test_padded_and_text_ids_do_not_match(spark, day):
    extra = [("400", "deal", (_ids("01", "abc"), [], []))]
    catalog = _run(spark, day, extra_mapping=extra)[0]
    assert catalog.where("deal_id = '400'").count() == 0
    assert catalog.count() == 6


def test_outlet_status_history_runs(spark):
    from dealmart.operators.outlets import outlet_status_history

    d = [dt.date(2017, 1, i) for i in range(1, 8)]
    # Made-up snapshot: live on days 1-2, a mixed day 3 (counts as live), closed day 4,
    # not listed day 5, live days 6-7.
    rows = [
        (d[0], 100, 1, "Live Outlet"), (d[1], 100, 1, "Live Outlet"), (d[2], 100, 1, "Closed Outlet"),
        (d[2], 100, 1, "Live Outlet"), (d[3], 100, 1, "Closed Outlet"), (d[5], 100, 1, "Live Outlet"),
        (d[6], 100, 1, "Live Outlet"), (d[6], 100, 1, "Live Outlet"),
    ]
    got = outlet_status_history(spark.createDataFrame(rows, S.OUTLETS_OPEN_WITH_DEALS))
    expected = pd.DataFrame(
        [(100, 1, 1, d[0], d[2], 3), (100, 1, 0, d[3], d[3], 1), (100, 1, 1, d[5], d[6], 2)],
        columns=got.columns,
    )
    assert_same_rows(got, expected)
