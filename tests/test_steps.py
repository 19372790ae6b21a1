"""Named job steps against their DuckDB reference SQL, on sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from dealmart.plans import steps
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

REFERENCE = [
    ("scan_table", steps.SCAN_TABLE_SQL),
    ("read_stage", steps.READ_STAGE_SQL),
    ("project_rename", steps.PROJECT_RENAME_SQL),
    ("published_merchants", steps.PUBLISHED_MERCHANTS_SQL),
    ("flatten_leaf", steps.OFFER_UNITS_SQL),
    ("filter_attempts", steps.FILTER_ATTEMPTS_SQL),
    ("daily_means", steps.DAILY_MEANS_SQL),
    ("merchant_links", steps.MERCHANT_LINKS_SQL),
    ("offer_deal_units", steps.OFFER_DEAL_UNITS_SQL),
    ("dated_ratings", steps.DATED_RATINGS_SQL),
    ("outlet_day_ratings", steps.OUTLET_DAY_RATINGS_SQL),
    ("attach_cash", steps.ATTACH_CASH_SQL),
    ("id_to_string", steps.ID_TO_STRING_SQL),
    ("to_major_units", steps.TO_MAJOR_UNITS_SQL),
    ("promo_amount", steps.PROMO_AMOUNT_SQL),
    ("gross_billing", steps.GROSS_BILLING_SQL),
    ("gross_revenue", steps.GROSS_REVENUE_SQL),
    ("decode_order_status", steps.DECODE_ORDER_STATUS_SQL),
    ("decode_gateway", steps.DECODE_GATEWAY_SQL),
    ("decode_failure_reason", steps.DECODE_FAILURE_REASON_SQL),
    ("decode_attempt_status", steps.DECODE_ATTEMPT_STATUS_SQL),
    ("tender_flag", steps.TENDER_FLAG_SQL),
    ("payment_outcome", steps.PAYMENT_OUTCOME_SQL),
    ("raffle_flag", steps.RAFFLE_FLAG_SQL),
    ("deal_type", steps.DEAL_TYPE_SQL),
    ("live_flag", steps.LIVE_FLAG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", REFERENCE, ids=[n for n, _ in REFERENCE])
def test_step_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same_rows(getattr(steps, name)(spark, root), duck_for(root).execute(sql).df())


def test_nested_scan_round_trip(spark):
    root = data_dir("odd")
    df = steps.scan_nested(spark, root)
    con = duck_for(root)
    assert df.count() == con.execute("SELECT count(*) FROM ratings_and_reviews").fetchone()[0]
    vouchers = df.selectExpr("sum(size(coalesce(RatingContext.vouchers, array())))").first()[0]
    expected = con.execute(
        "SELECT sum(coalesce(len(RatingContext.vouchers), 0)) FROM ratings_and_reviews"
    ).fetchone()[0]
    assert vouchers == expected
