"""Stored-table replacement and the daily refreshes: results, atomicity, reruns, schema checks."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dealmart.operators import transactions as tx
from dealmart.plans import refresh as rf
from dealmart.plans import run
from dealmart.sources import stage
from dealmart.sources.schemas import ORDER_HEADER
from dealmart.sources.tables import SchemaMismatch, Sources, check_schema, read_source
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


def test_replace_keeps_previous_version_when_a_write_fails(spark):
    location = tempfile.mkdtemp(prefix="dealmart-stage-")
    first = spark.range(5).withColumnRenamed("id", "x")
    stage.replace_table(first, location, "t")
    broken = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        stage.replace_table(broken, location, "t")
    assert sorted(r.x for r in stage.read_table(spark, location, "t").collect()) == [0, 1, 2, 3, 4]
    stage.replace_table(spark.range(2).withColumnRenamed("id", "x"), location, "t")
    assert stage.read_table(spark, location, "t").count() == 2


def test_daily_run_counts_match_each_job(spark):
    root = data_dir("sf0.01")
    location = tempfile.mkdtemp(prefix="dealmart-run-")
    counts = {r.table_name: r.row_count for r in rf.daily_reporting_run(spark, root, location).collect()}
    assert len(counts) == 11
    expected = duck_for(root).execute(rf.DAILY_REPORTING_RUN_SQL).df()
    assert counts == dict(zip(expected.table_name, expected.row_count))
    for name in rf.MERCHANT_TABLES + rf.TRANSACTION_TABLES:
        assert stage.read_table(spark, location, name).count() == counts[name]
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == counts[name]


def test_rerun_gives_identical_tables(spark):
    root = data_dir("sf0.001")
    location = tempfile.mkdtemp(prefix="dealmart-rerun-")
    first = rf.transaction_reporting_refresh(spark, root, location)
    second = rf.transaction_reporting_refresh(spark, root, location)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert len(stage.committed_versions(spark, location, "transaction_final")) == 2


def test_refresh_returns_the_final_tables(spark):
    root = data_dir("sf0.01")
    con = duck_for(root)
    assert_same_rows(run.merchant_reporting_refresh(spark, root), con.execute(
        rf._reference_sql()["merchant_final"]).df())
    assert_same_rows(run.transaction_reporting_refresh(spark, root), con.execute(
        tx.TRANSACTION_MART_SQL).df())
    assert_same_rows(run.stage_table_replace(spark, root), con.execute(
        rf._reference_sql()["rating_source_zt"]).df())


def test_schema_check_rejects_missing_and_mistyped_columns(spark):
    wrong = spark.createDataFrame([(1, "x")], "orderid bigint, customerid string")
    with pytest.raises(SchemaMismatch):
        check_schema("order_header", ORDER_HEADER, wrong.schema)
    folder = tempfile.mkdtemp(prefix="dealmart-src-")
    wrong.write.parquet(f"{folder}/order_header.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, folder, "order_header")


def test_sources_read_with_declared_schemas(spark):
    s = Sources(spark, data_dir("sf0.001"))
    assert s.order_header.schema.simpleString() == ORDER_HEADER.simpleString().replace(
        "struct<", "struct<"
    )


def test_integral_columns_widen_to_declared_type(spark):
    folder = tempfile.mkdtemp(prefix="dealmart-src-")
    narrow = spark.createDataFrame([(1, 5)], "orderid int, cashbackamount int")
    narrow.write.parquet(f"{folder}/order_bom.parquet")
    df = read_source(spark, folder, "order_bom")
    assert df.dtypes == [("orderid", "bigint"), ("cashbackamount", "bigint")]
    assert df.collect()[0].cashbackamount == 5
    text = spark.createDataFrame([(1, "5")], "orderid bigint, cashbackamount string")
    text.write.parquet(f"{folder}/bad/order_bom.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, f"{folder}/bad", "order_bom")


def test_work_folders_are_new_under_the_checkpoint_root(spark):
    from dealmart.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
