"""The NOT IN exclusion follows SQL NULL rules, checked against Spark's own NOT IN subquery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealmart.operators.ratings import exclude_merchants_not_in

# Made-up merchant ids: keys to filter, and sets of ids to exclude.
KEYS = [(1,), (2,), (None,), (3,), (3,)]
EXCLUDED = {
    "empty": [],
    "plain": [(2,), (5,)],
    "with_null": [(2,), (None,)],
    "only_null": [(None,)],
    "repeated": [(3,), (3,), (1,)],
}


@pytest.mark.parametrize("case", sorted(EXCLUDED))
def test_matches_sql_not_in(spark, case):
    df = spark.createDataFrame(KEYS, "merchant_id bigint")
    excluded = spark.createDataFrame(EXCLUDED[case], "merchant_id bigint")
    got = sorted((r.merchant_id for r in exclude_merchants_not_in(df, excluded).collect()), key=str)
    expected = sorted(
        (r.merchant_id for r in df.where(~F.col("merchant_id").isin(excluded.select("merchant_id"))).collect()),
        key=str,
    )
    assert got == expected
    if case == "empty":
        assert None in got
    if case in ("with_null", "only_null"):
        assert got == []
