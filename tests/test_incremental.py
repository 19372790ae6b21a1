"""Day refresh and order upsert keep the stored voucher table equal to a full rebuild."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import transactions as tx
from dealmart.plans import incremental as inc
from dealmart.sources.tables import Sources
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_refreshing_every_date_rebuilds_the_table(spark):
    s = Sources(spark, data_dir("sf0.001"))
    path = f"{tempfile.mkdtemp(prefix='dealmart-inc-')}/vouchers"
    # Orders of the first eight local dates, plus orders without a creation time.
    local = C.local_date("createdat")
    first_dates = s.order_header.select(local.alias("d")).where(F.col("d").isNotNull()).distinct()
    cutoff = sorted(r.d for r in first_dates.collect())[7]
    headers = s.order_header.where((local <= F.lit(cutoff)) | F.col("createdat").isNull())
    full = tx.order_line_revenue(headers, s.order_line)
    dates = [r[0] for r in full.select("order_date").where(F.col("order_date").isNotNull()).distinct().collect()]
    first = sorted(dates)[0]
    # Start from a table holding only the first date, then refresh every date in reverse.
    inc.refresh_voucher_day(spark, headers, s.order_line, first, path)
    for d in sorted(dates, reverse=True):
        got = inc.refresh_voucher_day(spark, headers, s.order_line, d, path)
        assert got.count() == full.where(F.col("order_date") == d).count()
    again = inc.refresh_voucher_day(spark, headers, s.order_line, first, path)
    assert again.count() == full.where(F.col("order_date") == first).count()
    expected = full.where(F.col("order_date").isNotNull()).toPandas()
    assert_same_rows(inc.read_voucher_table(spark, path), expected)


def test_day_refresh_leaves_other_dates_untouched(spark):
    s = Sources(spark, data_dir("sf0.001"))
    path = f"{tempfile.mkdtemp(prefix='dealmart-inc-')}/vouchers"
    inc.build_voucher_table(s.order_header, s.order_line, path)
    before = inc.read_voucher_table(spark, path).toPandas()
    day = s.order_header.agg(F.max(C.local_date("createdat"))).first()[0]
    inc.refresh_voucher_day(spark, s.order_header, s.order_line, day, path)
    assert_same_rows(inc.read_voucher_table(spark, path), before)


def test_upsert_any_split_and_reapply_equals_full(spark):
    s = Sources(spark, data_dir("odd"))
    path = f"{tempfile.mkdtemp(prefix='dealmart-ups-')}/vouchers"
    lines = s.order_line
    part = F.pmod(F.xxhash64("orderlineid", "status"), F.lit(3))
    for i in [1, 2, 0, 2]:
        inc.upsert_order_lines(spark, s.order_header, lines.where(part == i), path, order_id_range=1000)
    expected = tx.order_line_revenue(s.order_header, lines).toPandas()
    assert_same_rows(inc.read_upserted_vouchers(spark, path), expected)


def test_upsert_stores_each_batch_once(spark):
    s = Sources(spark, data_dir("sf0.001"))
    path = f"{tempfile.mkdtemp(prefix='dealmart-ups-')}/vouchers"
    part = F.pmod(F.xxhash64(*s.order_line.columns), F.lit(4))
    for i in range(4):
        inc.upsert_order_lines(spark, s.order_header, s.order_line.where(part == i), path)
    files = glob.glob(f"{path}/**/data-*/**/*.parquet", recursive=True)
    assert sum(pq.read_metadata(f).num_rows for f in files) <= s.order_line.count()


@pytest.mark.parametrize("kept", [0, 2, 16])
def test_upsert_takes_the_header_of_the_latest_batch(spark, monkeypatch, kept):
    monkeypatch.setattr(inc, "BATCHES_KEPT", kept)
    s = Sources(spark, data_dir("sf0.001"))
    path = f"{tempfile.mkdtemp(prefix='dealmart-ups-')}/vouchers"
    headers = lambda rows: spark.createDataFrame([(i, 7, "web", "1", p, p, None, 0) for i, p in rows], s.order_header.schema)
    lines = lambda *rows: spark.createDataFrame([(o, v, 100, 10, None, 14, 5, 6, 0) for o, v in rows], s.order_line.schema)
    # Order 3 has no header at first; order 2 is not delivered again when its header changes.
    inc.upsert_order_lines(spark, headers([(1, 100), (2, 100)]), lines((1, 11), (2, 21), (3, 31)), path, 2)
    later = headers([(1, 300), (2, 300), (3, 300)])
    for _ in range(2):
        inc.upsert_order_lines(spark, later, lines((1, 12), (3, 32)), path, 2)
    got = inc.read_upserted_vouchers(spark, path).select("order_id", "voucher_id", "total_price").collect()
    assert sorted(map(tuple, got)) == [(1, 11, 3.0), (1, 12, 3.0), (2, 21, 1.0), (3, 31, 3.0), (3, 32, 3.0)]
