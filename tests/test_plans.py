"""Physical plans keep their shape: one shuffle per source in the voucher chain, filters
pushed to the Parquet scan, and only the needed columns read."""

from __future__ import annotations

import re

import pytest

from dealmart.operators import quality
from dealmart.plans import run, steps
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("broadcast", [True, False])
def test_voucher_mart_shuffles_vouchers_once(spark, broadcast):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(run.transaction_mart(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # No shuffle keyed by voucher columns: the three distincts reuse the join's partitioning.
    assert not any("voucher_id" in e for e in exchanges)
    assert "SortMergeJoin [order_id" in plan


def test_outlet_snapshot_shuffled_once(no_broadcast):
    plan = _plan(run.outlet_daily_status(no_broadcast, data_dir("sf0.001")))
    snapshot = [
        line for line in plan.splitlines() if "Exchange" in line and "report_date" in line and "merchant_id" in line
    ]
    assert len(snapshot) == 2  # the snapshot side and the daily-means side of the sort-merge join


@pytest.mark.parametrize("report", [run.rating_coverage_daily, run.merchant_mart_fanout])
def test_status_rows_are_counted_in_tasks_of_their_own(no_broadcast, report):
    plan = _plan(report(no_broadcast, data_dir("sf0.001")))
    # The counts start from rows that were shuffled after the distinct of the status table.
    assert plan.count("REPARTITION_BY_COL") == 1


def _wide_distincts(plan: str) -> int:
    """Aggregates that hold whole voucher rows in a task's memory."""
    return len(re.findall(r"HashAggregate\(keys=\[[^]]*voucher_id", plan))


def test_cashback_rows_are_deduplicated_once(no_broadcast):
    plan = _plan(run.order_line_cashback(no_broadcast, data_dir("sf0.001")))
    assert _wide_distincts(plan) == 2  # the two halves of one distinct


def test_cash_attempts_join_rows_in_order(no_broadcast):
    plan = _plan(steps.attach_cash(no_broadcast, data_dir("sf0.001")))
    assert _wide_distincts(plan) == 2


def test_orphan_lines_are_found_once(no_broadcast):
    plan = _plan(run.orphan_order_lines(no_broadcast, data_dir("sf0.001")))
    assert plan.count("SortMergeJoin") == 1


def test_orphan_lines_count_repeats_and_missing_merchants(spark):
    # Made-up orders: 1 has a header, 2 and 3 have none.
    lines = [(1, 10, 5), (2, 20, 5), (2, 20, 5), (2, 21, None), (2, 22, 22), (3, 30, None), (None, 40, 5)]
    order_line = spark.createDataFrame(lines, "orderid bigint, orderlineid bigint, merchantid bigint")
    found = quality.orphan_order_lines(order_line, spark.createDataFrame([(1,)], "orderid bigint"))
    assert sorted(map(tuple, found.collect())) == [(2, 4, 3, 2), (3, 1, 1, 0)]


def test_filters_reach_the_scan(spark):
    plan = _plan(run.external_ratings(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(source, [TRIPADVISOR,ZOMATO])]" in plan
    plan = _plan(run.merchant_deal_catalog(spark, data_dir("sf0.001")))
    assert "EqualTo(type,deal)" in plan and "EqualTo(isPublished,true)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(run.order_cashback_totals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<orderid:bigint,cashbackamount:bigint>" in plan
    plan = _plan(run.external_ratings(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<toMemberId:bigint,source:string,rating:double>" in plan
    plan = _plan(run.orphan_order_lines(spark, data_dir("sf0.001")))
    scans = re.findall(r"(\w+)\.parquet.*?ReadSchema: struct<([^>]*)>", plan)
    needed = {"order_line": {"orderid", "orderlineid", "merchantid"}, "order_header": {"orderid"}}
    assert {name for name, _ in scans} == set(needed)
    for name, columns in scans:
        assert {c.split(":")[0] for c in columns.split(",")} <= needed[name]
