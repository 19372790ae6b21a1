"""Command line: run the daily reporting refresh or any single job.

    python -m dealmart daily --sources s3://bucket/raw --tables s3://bucket/reporting
    python -m dealmart job transaction_mart --sources /data/raw --out /data/out/transaction_mart
    python -m dealmart changes --tables s3://bucket/reporting --out /data/out/changes
    python -m dealmart list
    python -m dealmart stream transaction_mart --sources /data/raw --work /data/streams/mart \
        --every "1 minute"
    python -m dealmart refresh-day 2024-05-01 --sources /data/raw --table /data/vouchers_by_day
    python -m dealmart upsert /data/new_lines.parquet --sources /data/raw --table /data/vouchers

On a cluster, launch it with spark-submit so the master, executors and
``spark.checkpoint.dir`` come from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from dealmart.plans import incremental, refresh, run
from dealmart.session import build_session
from dealmart.sources.schemas import ORDER_LINE
from dealmart.sources.stage import replace_table
from dealmart.sources.tables import Sources
from dealmart.streaming import jobs as sj
from dealmart.streaming.sources import stream_source


def _start_stream(name: str):
    """A function (spark, sources, work, trigger) -> StreamingQuery for one streaming job."""

    def start(spark, root, work, trigger):
        paths = {"sink": f"{work}/sink", "store": f"{work}/store", "checkpoint": f"{work}/checkpoint"}

        def lines():
            return stream_source(spark, root, "order_line")

        def attempts():
            return stream_source(spark, root, "payment_transaction")

        def headers():
            return Sources(spark, root).order_header

        if name == "voucher_revenue":
            return sj.start_voucher_revenue(
                lines(), headers, paths["sink"], paths["store"], paths["checkpoint"], trigger=trigger
            )
        if name == "order_payment_state":
            return sj.start_order_payment_state(attempts(), paths["sink"], paths["checkpoint"], trigger=trigger)
        if name == "gateway_health":
            return sj.start_gateway_health(
                stream_source(spark, root, "payment_attempt_log"), paths["sink"], paths["checkpoint"], trigger=trigger
            )
        if name == "daily_billing":
            return sj.start_daily_billing(
                lines(), headers, paths["sink"], paths["store"], paths["checkpoint"], trigger
            )
        if name == "outlet_snapshot_merge":
            return sj.start_outlet_snapshot_merge(
                stream_source(spark, root, "outlets_open_with_deals"), paths["sink"], paths["checkpoint"], trigger
            )
        if name == "daily_deal_ratings":
            return sj.start_daily_deal_ratings(
                stream_source(spark, root, "ratings_and_reviews"), headers, paths["sink"],
                paths["store"], paths["checkpoint"], trigger,
            )
        return sj.start_transaction_mart(
            lines(), attempts(), headers, lambda: Sources(spark, root).order_bom, paths["sink"],
            paths["store"], paths["checkpoint"], trigger=trigger,
        )

    return start


STREAMS = {
    name: _start_stream(name)
    for name in (
        "voucher_revenue",
        "order_payment_state",
        "daily_billing",
        "outlet_snapshot_merge",
        "daily_deal_ratings",
        "gateway_health",
        "transaction_mart",
    )
}


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(run, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == run.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dealmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="refresh all eleven reporting tables")
    daily.add_argument("--sources", required=True, help="folder holding <table>.parquet sources")
    daily.add_argument("--tables", required=True, help="folder of the stored reporting tables")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--out", required=True, help="output folder; replaced as a new version")
    changes = sub.add_parser("changes", help="report what the last refresh changed in the voucher table")
    changes.add_argument("--tables", required=True, help="folder of the stored reporting tables")
    changes.add_argument("--out", required=True, help="output folder; replaced as a new version")
    sub.add_parser("list", help="list the jobs")
    stream = sub.add_parser("stream", help="run a streaming job until stopped (or once)")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--sources", required=True, help="folder whose <table>.parquet folders receive new files")
    stream.add_argument("--work", required=True, help="folder for the sink, stores and checkpoint")
    stream.add_argument("--every", default="1 minute", help="processing-time trigger interval")
    stream.add_argument("--once", action="store_true", help="consume what is available, then stop")
    day = sub.add_parser("refresh-day", help="recompute one local order date of a stored voucher table")
    day.add_argument("date", type=dt.date.fromisoformat)
    upsert = sub.add_parser("upsert", help="merge a file of order lines into a stored voucher table")
    upsert.add_argument("lines", help="Parquet file or folder of order lines")
    for command in (day, upsert):
        command.add_argument("--sources", required=True)
        command.add_argument("--table", required=True, help="folder of the table; made when missing")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = build_session()
    if args.command == "daily":
        for row in refresh.daily_reporting_run(spark, args.sources, args.tables).collect():
            print(f"{row.table_name}\t{row.row_count}")
        return 0
    if args.command == "stream":
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        STREAMS[args.name](spark, args.sources, args.work.rstrip("/"), trigger).awaitTermination()
        return 0
    if args.command in ("refresh-day", "upsert"):
        s = Sources(spark, args.sources)
        if args.command == "upsert":
            lines = spark.read.schema(ORDER_LINE).parquet(args.lines)
            incremental.upsert_order_lines(spark, s.order_header, lines, args.table.rstrip("/"))
        else:
            incremental.refresh_voucher_day(spark, s.order_header, s.order_line, args.date, args.table.rstrip("/"))
        return 0
    if args.command == "changes":
        result = refresh.refresh_change_report(spark, args.tables)
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name}; see `python -m dealmart list`")
        result = jobs[args.name](spark, args.sources)
    out = args.out.rstrip("/")
    location, table = out.rsplit("/", 1) if "/" in out else (".", out)
    print(replace_table(result, location, table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
