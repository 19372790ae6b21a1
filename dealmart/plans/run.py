"""Jobs runnable from a source root: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the raw sources as ``<name>.parquet``. Sources are read
with their declared schemas. No rows pass through the driver; at most a single scalar
(the latest order date of the day refresh) is fetched to parameterize a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import approx as ap
from dealmart.operators import balances as bl
from dealmart.operators import companions as cp
from dealmart.operators import facts as fa
from dealmart.operators import graph as gr
from dealmart.operators import listings as li
from dealmart.operators import merchants as mc
from dealmart.operators import models as md
from dealmart.operators import outlets as ol
from dealmart.operators import payments as pm
from dealmart.operators import quality as qa
from dealmart.operators import ratings as rt
from dealmart.operators import sales as sa
from dealmart.operators import suggestions as sg
from dealmart.operators import transactions as tx
from dealmart.plans import incremental as inc
from dealmart.plans import refresh as rf
from dealmart.session import new_work_dir
from dealmart.sources.schemas import SOURCE_SCHEMAS
from dealmart.sources.stage import read_keyed, read_table
from dealmart.sources.tables import Sources
from dealmart.streaming import jobs as sj
from dealmart.streaming.sources import stream_source


# Voucher side.


def order_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return tx.order_line_revenue(s.order_header, s.order_line)


def order_line_cashback(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return tx.order_line_cashback(_revenue_rows(s), s.order_bom)


def credit_payments(spark: SparkSession, root: str) -> DataFrame:
    return tx.credit_payments(Sources(spark, root).payment_transaction)


def cash_payments(spark: SparkSession, root: str) -> DataFrame:
    return tx.cash_payments(Sources(spark, root).payment_transaction)


def transaction_mart(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return tx.transaction_mart_from_sources(
        s.order_header, s.order_line, s.order_bom, s.payment_transaction
    )


def order_cashback_totals(spark: SparkSession, root: str) -> DataFrame:
    return tx.order_cashback_totals(Sources(spark, root).order_bom)


def payment_attempts_decoded(spark: SparkSession, root: str) -> DataFrame:
    return tx.payment_attempts_decoded(Sources(spark, root).payment_transaction)


def order_local_dates(spark: SparkSession, root: str) -> DataFrame:
    return tx.order_local_dates(Sources(spark, root).order_header)


# Merchant side.


def merchant_deal_catalog(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return mc.merchant_deal_catalog(s.merchant, s.mapping, s.offer, s.deal)


def deal_mapping_links(spark: SparkSession, root: str) -> DataFrame:
    return mc.deal_mapping_links(Sources(spark, root).mapping)


def deal_attributes(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return mc.deal_attributes(s.offer, s.deal)


def external_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.external_ratings(Sources(spark, root).ratings_and_reviews)


def order_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.order_ratings(Sources(spark, root).ratings_and_reviews)


def _daily(s: Sources) -> DataFrame:
    reviews = s.ratings_and_reviews
    return rt.daily_deal_ratings(
        s.order_header, rt.order_ratings(reviews), rt.external_ratings(reviews)
    )


def daily_deal_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _daily(Sources(spark, root))


def _status(s: Sources) -> DataFrame:
    return mc.outlet_daily_status(
        s.outlets_open_with_deals, _daily(s), rt.external_ratings(s.ratings_and_reviews)
    )


def outlet_daily_status(spark: SparkSession, root: str) -> DataFrame:
    return _status(Sources(spark, root))


def merchant_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    catalog = mc.merchant_deal_catalog(s.merchant, s.mapping, s.offer, s.deal)
    return mc.merchant_daily_mart(catalog, _status(s))


def _revenue(s: Sources) -> DataFrame:
    return tx.order_line_revenue(s.order_header, s.order_line)


def _revenue_rows(s: Sources) -> DataFrame:
    """Revenue rows before their distinct, for jobs whose result ignores repeated rows
    (per-voucher maxima, distinct counts): saves one wide aggregation over all vouchers."""
    return tx.order_line_revenue(s.order_header, s.order_line, deduplicate=False)


def _mart(s: Sources) -> DataFrame:
    return tx.transaction_mart_from_sources(
        s.order_header, s.order_line, s.order_bom, s.payment_transaction
    )


def _catalog(s: Sources) -> DataFrame:
    return mc.merchant_deal_catalog(s.merchant, s.mapping, s.offer, s.deal)


# Data quality and reconciliation.


def source_intake_validation(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.source_intake_validation({name: s.table(name) for name in SOURCE_SCHEMAS})


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.orphan_order_lines(s.order_line, s.order_header)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.orders_without_lines(s.order_header, s.order_line)


def conflicting_voucher_rows(spark: SparkSession, root: str) -> DataFrame:
    return qa.conflicting_voucher_rows(Sources(spark, root).order_line)


def unmatched_mapping_merchants(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.unmatched_mapping_merchants(s.mapping, s.merchant)


def reviews_missing_orders(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.reviews_missing_orders(rt.order_ratings(s.ratings_and_reviews), s.order_header)


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.mart_reconciliation(_revenue_rows(s), _mart(s))


def external_rating_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return qa.external_rating_conflicts(rt.external_ratings(Sources(spark, root).ratings_and_reviews))


def transaction_mart_fanout(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.transaction_mart_fanout(_mart(s), _revenue(s))


def merchant_mart_fanout(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return qa.merchant_mart_fanout(_catalog(s), _status(s))


# Sales.


def daily_merchant_billing(spark: SparkSession, root: str) -> DataFrame:
    return sa.daily_merchant_billing(_revenue_rows(Sources(spark, root)))


def platform_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    return sa.platform_daily_orders(Sources(spark, root).order_header)


def promo_code_performance(spark: SparkSession, root: str) -> DataFrame:
    return sa.promo_code_performance(Sources(spark, root).order_header)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sa.customer_order_summary(s.order_header, _revenue_rows(s))


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return sa.customer_monthly_cohorts(Sources(spark, root).order_header)


def deal_rolling_sales(spark: SparkSession, root: str) -> DataFrame:
    return sa.deal_rolling_sales(_revenue_rows(Sources(spark, root)))


def top_merchants_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sa.top_merchants_by_city_month(_revenue_rows(s), s.merchant)


def revenue_basis_mix(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sa.revenue_basis_mix(s.order_line, s.deal)


def voucher_status_by_deal(spark: SparkSession, root: str) -> DataFrame:
    return sa.voucher_status_by_deal(Sources(spark, root).order_line)


def merchant_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    return sa.merchant_refund_rate(Sources(spark, root).order_line)


def cashback_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sa.cashback_reconciliation(s.order_line, s.order_bom)


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sa.order_value_percentiles(Sources(spark, root).order_header)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sa.approx_order_value_quantiles(Sources(spark, root).order_header)


def hourly_order_load(spark: SparkSession, root: str) -> DataFrame:
    return sa.hourly_order_load(Sources(spark, root).order_header)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return sa.late_arrival_profile(Sources(spark, root).order_header)


def discount_without_code(spark: SparkSession, root: str) -> DataFrame:
    return sa.discount_without_code(Sources(spark, root).order_header)


def promo_code_reuse(spark: SparkSession, root: str) -> DataFrame:
    return sa.promo_code_reuse(Sources(spark, root).order_header)


def deal_companions(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return cp.deal_companions(s.order_header, s.order_line)


def personal_deal_suggestions(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sg.personal_deal_suggestions(s.order_header, s.order_line)


def monthly_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bl.monthly_sales_cube(_revenue_rows(s), s.merchant, s.deal)


def outstanding_voucher_value(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bl.outstanding_voucher_value(_revenue_rows(s), s.voucher_status_log)


def merchant_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bl.merchant_payout_statement(_revenue_rows(s), s.order_bom)


def voucher_status_delays(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bl.voucher_status_delays(s.order_header, s.order_line, s.voucher_status_log)


def voucher_facts(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return fa.voucher_facts(_revenue_rows(s), s.order_bom, s.payment_attempt_log)


def merchant_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return fa.merchant_payment_mix(_revenue_rows(s), s.payment_attempt_log)


# Payments.


def payment_attempt_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pm.payment_attempt_sequences(Sources(spark, root).payment_attempt_log)


def repeated_gateway_charges(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return pm.repeated_gateway_charges(s.payment_attempt_log, s.order_header)


def payment_failure_losses(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return pm.payment_failure_losses(s.payment_attempt_log, s.order_header, s.order_line)


def gateway_attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return pm.gateway_attempt_outcomes(Sources(spark, root).payment_transaction)


def daily_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return pm.daily_failure_reasons(s.payment_transaction, s.order_header)


def order_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return pm.order_payment_summary(Sources(spark, root).payment_transaction)


def payment_recovery_daily(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return pm.payment_recovery_daily(s.payment_transaction, s.order_header)


def tender_mix_by_platform(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return pm.tender_mix_by_platform(s.order_header, s.order_line, s.payment_transaction)


# Merchants and outlets.


def merchant_live_days_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ol.merchant_live_days_monthly(Sources(spark, root).outlets_open_with_deals)


def merchant_live_streaks(spark: SparkSession, root: str) -> DataFrame:
    return ol.merchant_live_streaks(Sources(spark, root).outlets_open_with_deals)


def outlet_status_history(spark: SparkSession, root: str) -> DataFrame:
    return ol.outlet_status_history(Sources(spark, root).outlets_open_with_deals)


def missing_outlet_listings(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return li.missing_outlet_listings(s.merchant, s.mapping, s.outlets_open_with_deals)


def closed_outlet_sales(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return li.closed_outlet_sales(_revenue_rows(s), s.outlets_open_with_deals)


def city_merchant_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ol.city_merchant_coverage(s.merchant, s.outlets_open_with_deals, s.order_line)


def rating_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    return ol.rating_coverage_daily(_status(Sources(spark, root)))


def chain_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ol.chain_sales_rollup(s.mapping, _revenue_rows(s))


def deal_outlet_reach(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ol.deal_outlet_reach(s.mapping, s.outlets_open_with_deals, s.order_line)


def merchant_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ol.merchant_monthly_scorecard(
        _revenue_rows(s), rt.order_ratings(s.ratings_and_reviews), s.order_header, s.outlets_open_with_deals
    )


def merchant_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return ol.merchant_rating_summary(Sources(spark, root).ratings_and_reviews)


def top_rated_deals_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ol.top_rated_deals_by_category(rt.order_ratings(s.ratings_and_reviews), s.deal)


def merchant_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return gr.merchant_account_groups(Sources(spark, root).mapping)


# Sketches and samples.


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_daily_unique_customers(_revenue_rows(Sources(spark, root)))


def approx_heavy_deals(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_heavy_deals(Sources(spark, root).order_line)


def voucher_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return ap.voucher_audit_sample(_revenue_rows(Sources(spark, root)))


# Reporting refreshes: tables are written under a new folder in the shared checkpoint
# location for each call; production runs pass their warehouse location instead.


def merchant_reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    return rf.merchant_reporting_refresh(spark, root, new_work_dir(spark, "reporting"))


def transaction_reporting_refresh(spark: SparkSession, root: str) -> DataFrame:
    return rf.transaction_reporting_refresh(spark, root, new_work_dir(spark, "reporting"))


def daily_reporting_run(spark: SparkSession, root: str) -> DataFrame:
    return rf.daily_reporting_run(spark, root, new_work_dir(spark, "reporting"))


def stage_table_replace(spark: SparkSession, root: str) -> DataFrame:
    external = rt.external_ratings(Sources(spark, root).ratings_and_reviews)
    return rf.stage_table_replace(external, new_work_dir(spark, "reporting"), "rating_source_zt")


# Streaming jobs: each call streams the source tables through a new query, with its own
# checkpoint, stores and sink in the shared checkpoint location, runs it until the
# available input is consumed, and returns the sink.


def _stream_paths(spark: SparkSession, purpose: str) -> dict[str, str]:
    work = new_work_dir(spark, purpose)
    return {"sink": f"{work}/sink", "store": f"{work}/store", "checkpoint": f"{work}/checkpoint"}


def stream_voucher_revenue(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-voucher-revenue")
    sj.start_voucher_revenue(
        stream_source(spark, root, "order_line"),
        lambda: Sources(spark, root).order_header,
        p["sink"],
        p["store"],
        p["checkpoint"],
    ).awaitTermination()
    return read_keyed(spark, p["sink"])


def stream_order_payment_state(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-order-payment-state")
    sj.start_order_payment_state(
        stream_source(spark, root, "payment_transaction"), p["sink"], p["checkpoint"]
    ).awaitTermination()
    return read_keyed(spark, p["sink"])


def stream_daily_billing(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-daily-billing")
    sj.start_daily_billing(
        stream_source(spark, root, "order_line"),
        lambda: Sources(spark, root).order_header,
        p["sink"],
        p["store"],
        p["checkpoint"],
    ).awaitTermination()
    return read_keyed(spark, p["sink"])


def stream_outlet_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-outlet-snapshot")
    sj.start_outlet_snapshot_merge(
        stream_source(spark, root, "outlets_open_with_deals"), p["sink"], p["checkpoint"]
    ).awaitTermination()
    return read_keyed(spark, p["sink"])


def stream_daily_deal_ratings(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-daily-deal-ratings")
    sj.start_daily_deal_ratings(
        stream_source(spark, root, "ratings_and_reviews"),
        lambda: Sources(spark, root).order_header,
        p["sink"],
        p["store"],
        p["checkpoint"],
    ).awaitTermination()
    return read_table(spark, p["sink"], "daily_deal_ratings")


def stream_transaction_mart(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-transaction-mart")
    sj.start_transaction_mart(
        stream_source(spark, root, "order_line"),
        stream_source(spark, root, "payment_transaction"),
        lambda: Sources(spark, root).order_header,
        lambda: Sources(spark, root).order_bom,
        p["sink"],
        p["store"],
        p["checkpoint"],
    ).awaitTermination()
    return read_keyed(spark, p["sink"]).select(*tx.MART_COLUMNS)


def stream_gateway_health(spark: SparkSession, root: str) -> DataFrame:
    p = _stream_paths(spark, "stream-gateway-health")
    sj.start_gateway_health(
        stream_source(spark, root, "payment_attempt_log"), p["sink"], p["checkpoint"]
    ).awaitTermination()
    return read_keyed(spark, p["sink"])


# Incremental maintenance of the stored voucher table.


def incremental_day_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the date-partitioned voucher table, then refresh its latest local order date."""
    s = Sources(spark, root)
    path = f"{new_work_dir(spark, 'vouchers')}/order_line_revenue"
    inc.build_voucher_table(s.order_header, s.order_line, path)
    run_date = s.order_header.agg(F.max(C.local_date("createdat"))).first()[0]
    return inc.refresh_voucher_day(spark, s.order_header, s.order_line, run_date, path)


# Predictive jobs.


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return md.payment_failure_model(s.payment_transaction, s.order_header)


def voucher_refund_model(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return md.voucher_refund_model(_revenue_rows(s), s.order_header, s.deal)


def deal_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return md.deal_demand_forecast(_revenue(Sources(spark, root)))


def merchant_segments(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return md.merchant_segments(_revenue(s), s.ratings_and_reviews, s.outlets_open_with_deals)


def merchant_rating_forecast(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return md.merchant_rating_forecast(_revenue(s), s.ratings_and_reviews, s.order_header)
