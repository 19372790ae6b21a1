"""Incremental maintenance of the stored voucher table (the revenue rows of every voucher).

Two ways to avoid recomputing the whole history every day:

- ``refresh_voucher_day``: the table is partitioned by local order date; one date is
  recomputed from all inputs and replaces that partition alone, also where it is empty.
  The date becomes a range filter on the order creation time, which Parquet row-group
  statistics prune at the scan.
- ``upsert_order_lines``: a batch of new or re-delivered order lines is appended with the
  headers its orders have now, so a merge costs as much as its batch, however large the
  table is. Reading merges by order: every order's vouchers are those of all its lines so
  far, with the header that its latest batch found. Re-applying a batch changes nothing.
  After ``BATCHES_KEPT`` batches the merged rows are stored, by order-id range; ids rise with
  arrival, so only recent ranges and those of late orders are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealmart.functions import columns as C
from dealmart.operators import transactions as tx
from dealmart.sources import stage

PARTITION = "order_date"
# Batches that a table of merged order lines keeps as they came.
BATCHES_KEPT = 16
HEADER_COLUMNS = [
    "user_id",
    "platform",
    "is_paid",
    "total_price",
    "order_date",
    "promo_code",
    "promo_amount",
    "has_header",
]


def build_voucher_table(order_header: DataFrame, order_line: DataFrame, path: str) -> None:
    """Write the full voucher table, partitioned by local order date."""
    rows = tx.order_line_revenue(order_header, order_line)
    stage.replace_partitions(rows.sparkSession, path, rows, F.col(PARTITION))


def read_voucher_table(spark: SparkSession, path: str) -> DataFrame:
    return stage.read_keyed(spark, path).select(*tx.REVENUE_COLUMNS)


def orders_of_day(order_header: DataFrame, run_date: dt.date, offset_ms: int = C.LOCAL_OFFSET_MS) -> DataFrame:
    """Headers whose local order date is ``run_date``, as a pushed-down range on createdat."""
    day = (run_date - dt.date(1970, 1, 1)).days
    start = day * C.MS_PER_DAY - offset_ms
    return order_header.where(
        (F.col("createdat") >= F.lit(start)) & (F.col("createdat") < F.lit(start + C.MS_PER_DAY))
    )


def refresh_voucher_day(
    spark: SparkSession, order_header: DataFrame, order_line: DataFrame, run_date: dt.date, path: str
) -> DataFrame:
    """Recompute one local order date of the voucher table and replace only its partition.

    Lines of that date's orders are found wherever they sit in ``order_line`` (late
    rows included). Returns the stored rows of ``run_date``.
    """
    rows = tx.order_line_revenue(orders_of_day(order_header, run_date), order_line, sort_merge=False)
    day = rows.where(F.col(PARTITION) == F.lit(run_date))
    stage.replace_partitions(spark, path, day, F.col(PARTITION), [str(run_date)])
    return read_voucher_table(spark, path).where(F.col(PARTITION) == F.lit(run_date))


def upsert_order_lines(
    spark: SparkSession,
    order_header: DataFrame,
    batch: DataFrame,
    path: str,
    order_id_range: int = 1_000_000,
) -> None:
    """Merge a batch of order lines into the voucher table at ``path``, keyed by order."""
    lines = tx.voucher_lines(batch.where("orderid IS NOT NULL"))
    headers = tx.order_headers(order_header).withColumn("has_header", F.lit(True))
    rows = lines.join(headers, "order_id", "left").distinct()
    if stage.append_rows(spark, path, rows, "merge") > BATCHES_KEPT:
        by_order = stage.id_range("order_id", order_id_range)
        stage.fold_appended(spark, path, by_order, lambda stored: _merged(stored).distinct())


def _merged(rows: DataFrame) -> DataFrame:
    """All lines of each order with the header, or none, that the order's latest batch found."""
    order = Window.partitionBy("order_id")
    latest = F.when(F.col("merge") == F.col("latest"), F.struct(*HEADER_COLUMNS))
    return (
        rows.withColumn("latest", F.max("merge").over(order))
        .withColumn("headers", F.collect_set(latest).over(order))
        .drop("merge", *HEADER_COLUMNS)
        .withColumnRenamed("latest", "merge")
        .select("*", F.inline("headers"))
        .select(*rows.columns)
    )


def read_upserted_vouchers(spark: SparkSession, path: str) -> DataFrame:
    rows = _merged(stage.read_keyed(spark, path)).where("has_header")
    return tx.revenue_rows(rows).distinct()


# Reference SQL (DuckDB): the revenue rows of the latest local order date of the headers.
INCREMENTAL_DAY_REFRESH_SQL = f"""
WITH rev AS ({tx.ORDER_LINE_REVENUE_SQL})
SELECT * FROM rev WHERE order_date = (
  SELECT max(DATE '1970-01-01' + CAST(floor((createdat + 19800000) / 86400000) AS INTEGER))
  FROM order_header)
"""
