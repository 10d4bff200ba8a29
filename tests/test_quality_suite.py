"""The 24-check suite agrees with the individual checks and sets the overall verdict."""

from __future__ import annotations

import pytest

from feedworks.plans.quality_suite import quality_suite
from feedworks.queries import quality as q
from feedworks.queries.logs import warehouse_tables

from conftest import data_root

NAMES = {"wh_orders": "raw_ingest.vendor_a_orders",
         "wh_transactions": "raw_ingest.vendor_b_transactions",
         "wh_shipments": "raw_ingest.vendor_c_shipments",
         "wh_customers": "raw_ingest.customer_data"}
KEYS = {"wh_orders": "order_id", "wh_transactions": "transaction_id",
        "wh_shipments": "shipment_id"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", ["2024-03-31", "2024-02-15"])
def test_suite_matches_single_checks(spark, scale, as_of):
    root = data_root(scale)
    rows = quality_suite(warehouse_tables(spark, root), as_of, spark).collect()
    got = {r.check_name: r.status for r in rows}
    want = {"row_count:raw_ingest.vendor_a_inventory": "WARN",
            "row_count:raw_ingest.product_catalog": "WARN"}
    for r in q.check_row_count(spark, root, as_of).collect():
        want[f"row_count:{NAMES[r.table_name]}"] = r.status
    for r in q.check_null_rate(spark, root, as_of).collect():
        want[f"null_rate:{NAMES[r.table_name]}.{r.column_name}"] = r.status
    for r in q.check_duplicates(spark, root, as_of).collect():
        want[f"duplicates:{NAMES[r.table_name]}.{KEYS[r.table_name]}"] = r.status
    for r in q.check_freshness(spark, root, as_of).collect():
        want[f"freshness:{NAMES[r.table_name]}"] = r.status
    want["biz_rule:negative_amounts"] = q.check_negative_amounts(spark, root, as_of).collect()[0].status
    want["biz_rule:future_ship_dates"] = q.check_future_ship_dates(spark, root, as_of).collect()[0].status
    want["biz_rule:amount_outliers"] = q.check_amount_outliers(spark, root, as_of).collect()[0].status
    assert got == want and len(rows) == 24
    statuses = set(want.values())
    expected = 1 if "FAIL" in statuses else 2 if "WARN" in statuses else 0
    assert {r.verdict for r in rows} == {expected}
