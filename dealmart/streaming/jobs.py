"""Structured Streaming versions of the incremental jobs.

Each ``start_*`` function takes streaming DataFrames, starts a streaming query with a
checkpoint location and returns it. Progress and operator state live in the checkpoint,
so a stopped or failed query restarts where it left off without losing or repeating rows.

Every micro-batch updates stored tables partitioned by date or order-id range, so new
rows touch few partitions. It replaces only the keys it touched, and applying it again
after a failure changes nothing. No state is evicted: late rows always update their keys.

Tables that a job joins, such as the order headers, are passed as functions that open
them, because every micro-batch must see the files of its own time. Rows whose order has
no header yet wait in a table of their own and join a later micro-batch.

State stores should use RocksDB on large inputs
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealmart.functions import columns as C
from dealmart.operators import payments as pm
from dealmart.operators import ratings as rt
from dealmart.operators import transactions as tx
from dealmart.sources import stage
from dealmart.sources.schemas import ORDER_LINE, PAYMENT_TRANSACTION

AVAILABLE_NOW = {"availableNow": True}
# Order ids per partition of order-keyed stores and sinks. Ids rise with arrival, so a
# micro-batch rewrites the few recent ranges plus the ranges its late rows belong to.
ORDER_ID_RANGE = 1_000_000


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str, foreach) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .foreachBatch(_persisted(foreach))
        .start()
    )


def _and_stored(rows: DataFrame, store: str, table: str) -> DataFrame:
    """``rows`` and those of a stored table, if there is one, without repeats."""
    if stage.current_version(rows.sparkSession, store, table):
        rows = rows.unionByName(stage.read_table(rows.sparkSession, store, table))
    return rows.distinct()


def _dated(rows: DataFrame, headers: DataFrame, order_id: str, store: str) -> tuple[DataFrame, DataFrame]:
    """New and waiting rows, split into those whose order has a header and the others.

    The caller stores the others as the table ``waiting`` once its results are written. The
    first may hold repeats. Orders without a header are looked for by their ids alone and
    stored; as they are few, the rows need no shuffle to be told apart.
    """
    spark, rows = rows.sparkSession, rows.where(F.col(order_id).isNotNull())
    if stage.current_version(spark, store, "waiting"):
        rows = rows.unionByName(stage.read_table(spark, store, "waiting"))
    orders = headers.select(F.col("orderid").alias(order_id))
    unknown = rows.select(order_id).distinct().join(orders, order_id, "left_anti")
    unknown = spark.read.parquet(stage.replace_table(unknown, store, "unknown_orders"))
    return rows.join(unknown, order_id, "left_anti"), rows.join(unknown, order_id, "left_semi").distinct()


def start_voucher_revenue(
    lines: DataFrame,
    order_header: Callable[[], DataFrame],
    sink: str,
    store: str,
    checkpoint: str,
    order_id_range: int = ORDER_ID_RANGE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Add voucher revenue rows to a table keyed by order as order lines stream in.

    A row equal to one already there is not added again, however late it arrives.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        headers = order_header()
        ready, waiting = _dated(batch, headers, "orderid", store)
        stage.merge_by_key(
            batch.sparkSession,
            sink,
            tx.order_line_revenue(headers, ready, sort_merge=False),
            ["order_id"],
            stage.id_range("order_id", order_id_range),
            stage.union_distinct,
        )
        stage.replace_table(waiting, store, "waiting")

    return _start(lines, checkpoint, trigger, "append", add)


def _persisted(fn):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def start_order_payment_state(
    attempts: DataFrame,
    sink: str,
    checkpoint: str,
    order_id_range: int = ORDER_ID_RANGE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a per-order payment summary current as attempts stream in.

    Distinct attempts are counted per order in a streaming aggregation; every micro-
    batch emits the orders it changed, which replace their rows in the keyed sink.
    """
    t, status = F.col("transactiontype"), F.col("status")
    state = (
        attempts.dropDuplicates()
        .groupBy(F.col("orderid").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(status == C.FAILED_STATUS, 1)).alias("failed"),
            F.count(F.when(status == C.SUCCESSFUL_STATUS, 1)).alias("successful"),
            F.max(F.coalesce(t == C.CREDIT_TYPE, F.lit(False))).alias("used_credit"),
            F.max(F.coalesce(t == C.CASH_TYPE, F.lit(False))).alias("used_cash"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "order_id",
            "attempts",
            "failed",
            "successful",
            ((F.col("failed") > 0) & (F.col("successful") > 0)).alias("recovered"),
            (F.col("successful") > 0).alias("paid"),
            "used_credit",
            "used_cash",
        )
        stage.merge_by_key(
            batch.sparkSession,
            sink,
            rows,
            ["order_id"],
            stage.id_range("order_id", order_id_range),
        )

    return _start(state, checkpoint, trigger, "update", upsert)


def start_gateway_health(
    attempts: DataFrame,
    sink: str,
    checkpoint: str,
    window_ms: int = 900_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep attempts and failure rate per gateway and time window current as attempts stream in.

    Windows stay open for good: a late attempt changes its window however old that is. The
    state holds three counters per window and gateway, so it grows with time and not with
    the attempts. The sink is laid out by day, and a micro-batch replaces the rows it changed.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.col("window_start") / F.lit(C.MS_PER_DAY)).cast("long")
        stage.merge_by_key(batch.sparkSession, sink, batch, ["window_start", "payment_gateway"], day)

    return _start(pm.gateway_health(attempts, window_ms), checkpoint, trigger, "update", upsert)


def start_daily_billing(
    lines: DataFrame,
    order_header: Callable[[], DataFrame],
    sink: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep billing totals per local date and merchant current as order lines stream in.

    A store partitioned by date keeps each voucher's largest billing and revenue. Every
    micro-batch merges its vouchers into it and recomputes the totals of the dates it
    touched. A voucher delivered several times counts once.
    """
    keys, by_date = ["order_date", "merchant_id"], F.col("order_date")

    def largest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.unionByName(new)
            .groupBy(*keys, "voucher_id")
            .agg(*(F.max(c).alias(c) for c in ("gross_billing", "gross_revenue")))
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark, headers = batch.sparkSession, order_header()
        ready, waiting = _dated(batch, headers, "orderid", store)
        rows = tx.order_line_revenue(headers, ready, deduplicate=False, sort_merge=False)
        rows = rows.select(*keys, "voucher_id", "gross_billing", "gross_revenue")
        vouchers = f"{store}/vouchers"
        dates = stage.merge_by_key(spark, vouchers, rows, keys, by_date, largest)
        totals = stage.read_partitions(spark, vouchers, dates).groupBy(*keys).agg(
            F.count("voucher_id").alias("vouchers"),
            F.count(
                F.when(F.col("voucher_id").isNotNull() & F.col("gross_billing").isNotNull(), 1)
            ).alias("paid_vouchers"),
            F.sum("gross_billing").alias("gross_billing"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
        stage.replace_partitions(spark, sink, totals, by_date, dates)
        stage.replace_table(waiting, store, "waiting")

    return _start(lines, checkpoint, trigger, "append", upsert)


def start_outlet_snapshot_merge(
    outlets: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge daily outlet snapshot rows into one status row per (date, deal, outlet).

    The live flag is 1 once any row of the key said 'Live Outlet'; the count of
    distinct statuses comes from a small per-key set kept in state. Changed keys are
    upserted into the sink, so arrival order does not matter.
    """
    status = F.col("Outlet_live_status")
    merged = outlets.groupBy(
        F.col("reporting_date").alias("report_date"),
        F.col("Deal_ID").alias("deal_id"),
        F.col("Merchant_ID").alias("merchant_id"),
    ).agg(
        F.max(C.live_flag(status)).alias("is_live"),
        F.size(F.collect_set(status)).cast("bigint").alias("status_values"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stage.merge_by_key(
            batch.sparkSession,
            sink,
            batch,
            ["report_date", "deal_id", "merchant_id"],
            F.col("report_date"),
        )

    return _start(merged, checkpoint, trigger, "update", upsert)


def start_daily_deal_ratings(
    reviews: DataFrame,
    order_header: Callable[[], DataFrame],
    location: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the daily first-party deal ratings current as reviews stream in.

    Every micro-batch merges its dated voucher ratings into a store partitioned by
    order date, recomputes the means of only the (date, merchant, deal, source) groups
    it touched, and upserts them into a table of means; external ratings have a
    table of their own. The result table ``daily_deal_ratings`` under ``location`` is
    then rewritten as a new committed version from the means, applying the external
    exclusion, which is global (a merchant rated externally late loses its earlier
    rows; a NULL external id empties the result).
    """
    keys = ["order_date", "merchant_id", "deal_id", "rating_source"]
    by_date = F.col("order_date")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark, headers = batch.sparkSession, order_header()
        ready, waiting = _dated(rt.order_ratings(batch), headers, "order_id", store)
        dated = rt.dated_ratings(headers, ready).persist()
        stage.merge_by_key(spark, f"{store}/ratings", dated, keys, by_date, stage.union_distinct)
        groups = stage.read_keys(spark, f"{store}/ratings", dated, keys, by_date)
        means = groups.groupBy(*keys).agg(F.round(F.avg("rating"), 2).alias("avg_rating"))
        stage.merge_by_key(spark, f"{store}/means", means, keys, by_date)
        external = _and_stored(rt.external_ratings(batch), store, "external_ratings")
        stage.replace_table(external, store, "external_ratings")
        external = stage.read_table(spark, store, "external_ratings")
        current = stage.read_keyed(spark, f"{store}/means").where(F.col("avg_rating").isNotNull())
        result = rt.exclude_merchants_not_in(current, external).select(*rt.DAILY_COLUMNS)
        stage.replace_table(result, location, "daily_deal_ratings")
        stage.replace_table(waiting, store, "waiting")
        dated.unpersist()

    return _start(reviews, checkpoint, trigger, "append", refresh)


_LINE_STRUCT = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in ORDER_LINE.fields) + ">"
_ATTEMPT_STRUCT = (
    "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in PAYMENT_TRANSACTION.fields) + ">"
)


def start_transaction_mart(
    lines: DataFrame,
    attempts: DataFrame,
    order_header: Callable[[], DataFrame],
    order_bom: Callable[[], DataFrame],
    sink: str,
    store: str,
    checkpoint: str,
    order_id_range: int = ORDER_ID_RANGE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the final voucher table current as order lines and payment attempts stream in.

    Both streams are merged into one stream of tagged events. Each micro-batch adds
    its lines and attempts to stores partitioned by order-id range (the join state of both
    sides, never evicted), recomputes the mart rows of the orders it touched from all
    their lines and attempts so far, and replaces those orders' rows in the sink. A
    voucher appears once it and a reportable attempt of its order have both arrived,
    in either order; a later attempt replaces the order's earlier outcome rows.
    """
    tagged = lines.select(
        F.col("orderid"),
        F.lit("line").alias("kind"),
        F.struct(*lines.columns).alias("line"),
        F.lit(None).cast(_ATTEMPT_STRUCT).alias("attempt"),
    ).unionByName(
        attempts.select(
            F.col("orderid"),
            F.lit("attempt").alias("kind"),
            F.lit(None).cast(_LINE_STRUCT).alias("line"),
            F.struct(*attempts.columns).alias("attempt"),
        )
    )
    lines_store, attempts_store = f"{store}/order_line", f"{store}/payment_transaction"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        by_order = stage.id_range("orderid", order_id_range)
        for kind, path in (("line", lines_store), ("attempt", attempts_store)):
            rows = batch.where(F.col("kind") == kind).select(f"{kind}.*")
            stage.merge_by_key(spark, path, rows, ["orderid"], by_order, stage.union_distinct)
        headers = order_header()
        touched, waiting = _dated(batch.select("orderid"), headers, "orderid", store)
        touched = touched.distinct().persist()
        order_lines = stage.read_keys(spark, lines_store, touched, ["orderid"], by_order)
        order_attempts = stage.read_keys(spark, attempts_store, touched, ["orderid"], by_order)
        bom = order_bom().join(touched, "orderid", "left_semi")
        revenue = tx.order_line_revenue(headers, order_lines, sort_merge=False)
        mart = tx.transaction_mart(
            tx.order_line_cashback(revenue, bom),
            tx.cash_payments(order_attempts),
            tx.credit_payments(order_attempts),
        )
        stage.merge_by_key(
            spark,
            sink,
            mart,
            ["order_id"],
            stage.id_range("order_id", order_id_range),
            keys=touched.withColumnRenamed("orderid", "order_id"),
        )
        stage.replace_table(waiting, store, "waiting")
        touched.unpersist()

    return _start(tagged, checkpoint, trigger, "append", apply)


# Reference SQL (DuckDB) of the merged outlet snapshot over the complete table.
OUTLET_SNAPSHOT_MERGE_SQL = """
SELECT reporting_date AS report_date, Deal_ID AS deal_id, Merchant_ID AS merchant_id,
  CAST(max(CASE WHEN Outlet_live_status = 'Live Outlet' THEN 1 ELSE 0 END) AS INTEGER) AS is_live,
  count(DISTINCT Outlet_live_status) AS status_values
FROM outlets_open_with_deals GROUP BY ALL
"""
