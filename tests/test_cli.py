"""The command line runs a job into a new table version and a streaming job once."""

from __future__ import annotations

import tempfile

from dealmart.__main__ import main
from dealmart.operators import transactions as tx
from dealmart.plans import incremental as inc
from dealmart.sources.stage import read_keyed, read_table
from dealmart.sources.tables import Sources
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_job_and_stream_commands(spark, capsys):
    work = tempfile.mkdtemp(prefix="dealmart-cli-")
    assert main(["list"]) == 0
    assert "transaction_mart" in capsys.readouterr().out.split()
    assert main(["job", "external_ratings", "--sources", data_dir("sf0.001"), "--out", f"{work}/ext"]) == 0
    assert read_table(spark, work, "ext").count() > 0
    assert main(["stream", "outlet_snapshot_merge", "--sources", data_dir("sf0.001"),
                 "--work", f"{work}/snap", "--once"]) == 0
    assert read_keyed(spark, f"{work}/snap/sink").count() > 0


def test_day_refresh_and_upsert_commands(spark):
    work, sources = tempfile.mkdtemp(prefix="dealmart-cli-"), data_dir("sf0.001")
    s = Sources(spark, sources)
    revenue = tx.order_line_revenue(s.order_header, s.order_line)
    day = revenue.agg({"order_date": "max"}).first()[0]
    assert main(["refresh-day", str(day), "--sources", sources, "--table", f"{work}/days"]) == 0
    assert_same_rows(inc.read_voucher_table(spark, f"{work}/days"), revenue.where(revenue.order_date == day).toPandas())
    lines = f"{sources}/order_line.parquet"
    assert main(["upsert", lines, "--sources", sources, "--table", f"{work}/vouchers"]) == 0
    assert_same_rows(inc.read_upserted_vouchers(spark, f"{work}/vouchers"), revenue.toPandas())
