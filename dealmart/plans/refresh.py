"""Daily full refresh of the reporting tables.

The merchant refresh writes six tables and the transaction refresh five; each table
is replaced whole as a new committed version (see ``dealmart.sources.stage``), and
every later step reads the version its earlier step wrote in the same run. A failed
step raises, so the run fails and the tables it did not replace keep their previous
version; a rerun writes every table again. Neither refresh reads the other's output,
so the daily run submits both at once and Spark schedules their jobs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.operators import facts as fa
from dealmart.operators import merchants as mc
from dealmart.operators import ratings as rt
from dealmart.operators import transactions as tx
from dealmart.sources.stage import committed_versions, replace_and_read
from dealmart.sources.tables import Sources

# Stored table names, in the order each refresh writes them.
MERCHANT_TABLES = [
    "merchant_part1",
    "rating_source_zt",
    "rating_source_nb_without_avg",
    "rating_source_nb",
    "merchant_part2",
    "merchant_final",
]
TRANSACTION_TABLES = [
    "transaction_headerline",
    "transaction_headerlinebom",
    "transaction_credit",
    "transaction_cash",
    "transaction_final",
]


def refresh_change_report(
    spark: SparkSession, location: str, table: str = "transaction_headerline"
) -> DataFrame:
    """What the last refresh changed in the stored voucher revenue table, per order date.

    Compares the table's current version with the one before, both as read from storage.
    """
    versions = committed_versions(spark, location, table)[-2:]
    if len(versions) < 2:
        raise FileNotFoundError(f"table {table} under {location} has no earlier version to compare with")
    old, new = (spark.read.parquet(v) for v in versions)
    return fa.voucher_table_changes(old, new)


def refresh_merchant_tables(sources: Sources, location: str) -> dict[str, DataFrame]:
    """Write the six merchant tables under ``location``; return each as read back.

    The catalog, the external ratings and the voucher ratings do not depend on each
    other and are written together; the daily means, the outlet status and the mart
    follow as their inputs are stored.
    """
    s = sources
    with ThreadPoolExecutor(max_workers=3) as pool:
        part1 = pool.submit(
            replace_and_read,
            mc.merchant_deal_catalog(s.merchant, s.mapping, s.offer, s.deal),
            location,
            "merchant_part1",
        )
        zt = pool.submit(
            replace_and_read, rt.external_ratings(s.ratings_and_reviews), location, "rating_source_zt"
        )
        nb_raw = pool.submit(
            replace_and_read,
            rt.order_ratings(s.ratings_and_reviews),
            location,
            "rating_source_nb_without_avg",
        )
        out = {"rating_source_zt": zt.result(), "rating_source_nb_without_avg": nb_raw.result()}
        out["rating_source_nb"] = replace_and_read(
            rt.daily_deal_ratings(
                s.order_header, out["rating_source_nb_without_avg"], out["rating_source_zt"]
            ),
            location,
            "rating_source_nb",
        )
        out["merchant_part2"] = replace_and_read(
            mc.outlet_daily_status(
                s.outlets_open_with_deals, out["rating_source_nb"], out["rating_source_zt"]
            ),
            location,
            "merchant_part2",
        )
        out["merchant_part1"] = part1.result()
    out["merchant_final"] = replace_and_read(
        mc.merchant_daily_mart(out["merchant_part1"], out["merchant_part2"]),
        location,
        "merchant_final",
    )
    return {name: out[name] for name in MERCHANT_TABLES}


def refresh_transaction_tables(sources: Sources, location: str) -> dict[str, DataFrame]:
    """Write the five transaction tables under ``location``; return each as read back.

    The voucher revenue and the two payment tables are independent and written
    together; the cashback table and the final table follow.
    """
    s = sources
    with ThreadPoolExecutor(max_workers=3) as pool:
        credit = pool.submit(
            replace_and_read, tx.credit_payments(s.payment_transaction), location, "transaction_credit"
        )
        cash = pool.submit(
            replace_and_read, tx.cash_payments(s.payment_transaction), location, "transaction_cash"
        )
        out = {
            "transaction_headerline": replace_and_read(
                tx.order_line_revenue(s.order_header, s.order_line), location, "transaction_headerline"
            )
        }
        out["transaction_headerlinebom"] = replace_and_read(
            tx.order_line_cashback(out["transaction_headerline"], s.order_bom),
            location,
            "transaction_headerlinebom",
        )
        out["transaction_credit"] = credit.result()
        out["transaction_cash"] = cash.result()
    out["transaction_final"] = replace_and_read(
        tx.transaction_mart(
            out["transaction_headerlinebom"], out["transaction_cash"], out["transaction_credit"]
        ),
        location,
        "transaction_final",
    )
    return {name: out[name] for name in TRANSACTION_TABLES}


def merchant_reporting_refresh(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Refresh the merchant tables from the sources under ``root``; return the final table."""
    return refresh_merchant_tables(Sources(spark, root), location)["merchant_final"]


def transaction_reporting_refresh(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Refresh the transaction tables from the sources under ``root``; return the final table."""
    return refresh_transaction_tables(Sources(spark, root), location)["transaction_final"]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with the number of rows it holds (a lazy union of counts)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def daily_reporting_run(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Run both refreshes together and report the row count of every table written.

    Raises if any table fails to be replaced; tables not replaced keep their
    previous version.
    """
    sources = Sources(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        merchant = pool.submit(refresh_merchant_tables, sources, location)
        transaction = pool.submit(refresh_transaction_tables, sources, location)
        tables = {**merchant.result(), **transaction.result()}
    return table_row_counts({name: tables[name] for name in MERCHANT_TABLES + TRANSACTION_TABLES})


def stage_table_replace(df: DataFrame, location: str, table: str) -> DataFrame:
    """Replace a stored table with ``df`` and return what is read back."""
    return replace_and_read(df, location, table)


def _reference_sql():
    return {
        "merchant_part1": mc.MERCHANT_DEAL_CATALOG_SQL,
        "rating_source_zt": rt.EXTERNAL_RATINGS_SQL,
        "rating_source_nb_without_avg": rt.ORDER_RATINGS_SQL,
        "rating_source_nb": rt.DAILY_DEAL_RATINGS_SQL,
        "merchant_part2": mc.OUTLET_DAILY_STATUS_SQL,
        "merchant_final": mc.MERCHANT_DAILY_MART_SQL,
        "transaction_headerline": tx.ORDER_LINE_REVENUE_SQL,
        "transaction_headerlinebom": tx.ORDER_LINE_CASHBACK_SQL,
        "transaction_credit": tx.CREDIT_PAYMENTS_SQL,
        "transaction_cash": tx.CASH_PAYMENTS_SQL,
        "transaction_final": tx.TRANSACTION_MART_SQL,
    }


# Reference SQL (DuckDB): the row count each stored table must hold after a daily run.
DAILY_REPORTING_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _reference_sql().items()
)
