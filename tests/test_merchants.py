"""Merchant-side jobs against DuckDB reference SQL, on sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from dealmart.operators import merchants as mc
from dealmart.operators import ratings as rt
from dealmart.plans import run
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

REFERENCE = [
    ("deal_mapping_links", mc.DEAL_MAPPING_LINKS_SQL),
    ("deal_attributes", mc.DEAL_ATTRIBUTES_SQL),
    ("merchant_deal_catalog", mc.MERCHANT_DEAL_CATALOG_SQL),
    ("external_ratings", rt.EXTERNAL_RATINGS_SQL),
    ("order_ratings", rt.ORDER_RATINGS_SQL),
    ("daily_deal_ratings", rt.DAILY_DEAL_RATINGS_SQL),
    ("outlet_daily_status", mc.OUTLET_DAILY_STATUS_SQL),
    ("merchant_daily_mart", mc.MERCHANT_DAILY_MART_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", REFERENCE, ids=[n for n, _ in REFERENCE])
def test_matches_reference_sql(spark, scale, name, sql):
    root = data_dir(scale)
    expected = duck_for(root).execute(sql).df()
    assert_same_rows(getattr(run, name)(spark, root), expected)
