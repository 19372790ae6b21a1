"""Analytic, payment, outlet and data-quality queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from dealmart.operators import outlets as ol
from dealmart.operators import payments as pm
from dealmart.operators import quality as qa
from dealmart.operators import sales as sa
from dealmart.plans import run
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

REFERENCE = [
    ("source_intake_validation", qa.SOURCE_INTAKE_VALIDATION_SQL),
    ("orphan_order_lines", qa.ORPHAN_ORDER_LINES_SQL),
    ("orders_without_lines", qa.ORDERS_WITHOUT_LINES_SQL),
    ("conflicting_voucher_rows", qa.CONFLICTING_VOUCHER_ROWS_SQL),
    ("unmatched_mapping_merchants", qa.UNMATCHED_MAPPING_MERCHANTS_SQL),
    ("reviews_missing_orders", qa.REVIEWS_MISSING_ORDERS_SQL),
    ("mart_reconciliation", qa.MART_RECONCILIATION_SQL),
    ("external_rating_conflicts", qa.EXTERNAL_RATING_CONFLICTS_SQL),
    ("transaction_mart_fanout", qa.TRANSACTION_MART_FANOUT_SQL),
    ("merchant_mart_fanout", qa.MERCHANT_MART_FANOUT_SQL),
    ("daily_merchant_billing", sa.DAILY_MERCHANT_BILLING_SQL),
    ("platform_daily_orders", sa.PLATFORM_DAILY_ORDERS_SQL),
    ("promo_code_performance", sa.PROMO_CODE_PERFORMANCE_SQL),
    ("customer_order_summary", sa.CUSTOMER_ORDER_SUMMARY_SQL),
    ("customer_monthly_cohorts", sa.CUSTOMER_MONTHLY_COHORTS_SQL),
    ("deal_rolling_sales", sa.DEAL_ROLLING_SALES_SQL),
    ("top_merchants_by_city_month", sa.TOP_MERCHANTS_BY_CITY_MONTH_SQL),
    ("revenue_basis_mix", sa.REVENUE_BASIS_MIX_SQL),
    ("voucher_status_by_deal", sa.VOUCHER_STATUS_BY_DEAL_SQL),
    ("merchant_refund_rate", sa.MERCHANT_REFUND_RATE_SQL),
    ("cashback_reconciliation", sa.CASHBACK_RECONCILIATION_SQL),
    ("order_value_percentiles", sa.ORDER_VALUE_PERCENTILES_SQL),
    ("hourly_order_load", sa.HOURLY_ORDER_LOAD_SQL),
    ("late_arrival_profile", sa.LATE_ARRIVAL_PROFILE_SQL),
    ("discount_without_code", sa.DISCOUNT_WITHOUT_CODE_SQL),
    ("gateway_attempt_outcomes", pm.GATEWAY_ATTEMPT_OUTCOMES_SQL),
    ("daily_failure_reasons", pm.DAILY_FAILURE_REASONS_SQL),
    ("order_payment_summary", pm.ORDER_PAYMENT_SUMMARY_SQL),
    ("payment_recovery_daily", pm.PAYMENT_RECOVERY_DAILY_SQL),
    ("tender_mix_by_platform", pm.TENDER_MIX_BY_PLATFORM_SQL),
    ("merchant_live_days_monthly", ol.MERCHANT_LIVE_DAYS_MONTHLY_SQL),
    ("merchant_live_streaks", ol.MERCHANT_LIVE_STREAKS_SQL),
    ("outlet_status_history", ol.OUTLET_STATUS_HISTORY_SQL),
    ("city_merchant_coverage", ol.CITY_MERCHANT_COVERAGE_SQL),
    ("rating_coverage_daily", ol.RATING_COVERAGE_DAILY_SQL),
    ("chain_sales_rollup", ol.CHAIN_SALES_ROLLUP_SQL),
    ("deal_outlet_reach", ol.DEAL_OUTLET_REACH_SQL),
    ("merchant_monthly_scorecard", ol.MERCHANT_MONTHLY_SCORECARD_SQL),
    ("merchant_rating_summary", ol.MERCHANT_RATING_SUMMARY_SQL),
    ("top_rated_deals_by_category", ol.TOP_RATED_DEALS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", REFERENCE, ids=[n for n, _ in REFERENCE])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(getattr(run, name)(spark, root), expected)
