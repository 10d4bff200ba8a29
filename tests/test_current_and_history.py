"""Customer versions and order fulfilment on small made-up loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedworks.operators.fulfilment import check_fulfilment
from feedworks.operators.history import add_loads, versions_of

DAYS = [dt.date(2024, 3, day) for day in range(1, 6)]


def test_versions_follow_from_loads_in_any_order(spark, tmp_dir):
    states = [("k1", "a", None), ("K1 ", "a", None), (" k1", "b", "x"), ("k1", "a", "x"), ("k1", "a", "x")]
    rows = [(*state, day, "f", f"B{n}") for n, (state, day) in enumerate(zip(states, DAYS))]
    rows += [("k1", "Z", None, DAYS[0], "f", "A"),  # an earlier batch of the same day does not count
             ("k2", None, "", DAYS[1], "f", "B1"), ("k2", "", "", DAYS[2], "f", "B2"),  # NULL differs from empty text
             (None, "a", "b", DAYS[0], "f", "B0"), (" n/a", "a", "b", DAYS[3], "f", "B3")]
    loads = spark.createDataFrame(rows, "id string, v string, w string, _load_date date, _source_file string, _batch_id string")
    want = {("K1", 1, DAYS[0], DAYS[2], None), ("K1", 2, DAYS[2], DAYS[3], "v,w"), ("K1", 3, DAYS[3], None, "v"),
            ("K2", 1, DAYS[1], DAYS[2], None), ("K2", 2, DAYS[2], None, "v")}
    for name, order in {"once": [DAYS], "late and twice": [DAYS[3:], DAYS[:2], DAYS[2:4], DAYS[:1]]}.items():
        for run, days in enumerate(order):
            kept = add_loads(loads.filter(F.col("_load_date").isin(days)), f"{tmp_dir}/{name}", "t", "id", str(run))
        found = versions_of(kept, "id").select("record_key", "version", "valid_from", "valid_to", "changed").collect()
        assert Counter(map(tuple, found)) == Counter(want)
        assert spark.read.parquet(f"{tmp_dir}/{name}/t_without_key").count() == 2
    assert versions_of(kept.filter("false"), "id").count() == 0


def test_findings_of_orders(spark):
    orders = [("A", " Shipped\t"), ("B", "delivered"), ("C", "CANCELLED"), ("D", "delivered"), ("E", "delivered"),
              ("F", None), ("G", "cancelled"), ("H", "pending")]
    shipments = [(" c ", "pending", "15-Mar-2024", "PENDING"), ("d", "in_transit", "2024-02-30", None),
                 ("D", None, "03/04/2024", "2024-03-09"), ("e", "returned", None, None), ("E", "Delivered ", None, "2024-03-08"),
                 ("f", "delivered", " 2024-03-01", ""), ("unknown", "delivered", None, None), (None, "delivered", None, None)]
    found = check_fulfilment(
        spark.createDataFrame(orders, "record_key string, status string"),
        spark.createDataFrame(shipments, "order_reference string, status string, ship_date string, delivery_date string"))
    day = dt.date(2024, 3, 15)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "A": (0, None, None, "NOT_SHIPPED"), "B": (0, None, None, "NOT_SHIPPED"), "C": (1, day, None, "CANCELLED_SHIPPED"),
        "D": (2, dt.date(2024, 3, 4), dt.date(2024, 3, 9), "NOT_DELIVERED"), "E": (2, None, dt.date(2024, 3, 8), "OK"),
        "F": (1, None, None, "OK"), "G": (0, None, None, "OK"), "H": (0, None, None, "OK")}
