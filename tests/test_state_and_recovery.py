"""Jobs that remember: current tables, quarantine, outages and alerts over several runs.

All rows, files and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.operators.current import merge_loads
from feedworks.plans import monitors
from feedworks.plans.quarantine import quarantined
from feedworks.plans.recovery import recovery_cycle
from feedworks.plans.retry import retry_quarantine
from feedworks.specs import ORDER_COLUMNS
from feedworks.state import read_state, versions, write_state


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_a_stopped_run_leaves_the_last_state(spark, tmp_dir):
    for k in (1, 2):
        write_state(spark.range(k), tmp_dir, f"run{k}")
    spark.range(9).write.parquet(f"{tmp_dir}/00000003-run3/part")  # no mark of completion
    assert versions(spark, tmp_dir) == [(1, "run1", True), (2, "run2", True), (3, "run3", False)]
    assert read_state(spark, tmp_dir).count() == 2 and read_state(spark, tmp_dir, "run2").count() == 1
    assert write_state(spark.range(5), tmp_dir, "run3").count() == 5
    with pytest.raises(ValueError):
        read_state(spark, tmp_dir, "run1")


def loads(spark):
    """Three loads with repeated rows, respelled keys, and rows without a key."""
    rng, rows = random.Random(1), []
    for day in (1, 2, 3):
        for _ in range(80):
            key = rng.choice([" k1", "K1\t", "k2", "n/a", "", None, "É1", f"k{rng.randrange(30)}"])
            rows.append((key, rng.choice([None, "", "a", "b"]), dt.date(2024, 3, day), f"f{rng.randrange(2)}", f"B{day}"))
    return spark.createDataFrame(rows, "id string, v string, _load_date date, _source_file string, _batch_id string")


def test_loads_merge_in_any_order_and_more_than_once(spark, tmp_dir):
    rows = loads(spark)
    whole = merge_loads(rows, f"{tmp_dir}/whole", "t", "id", "all").select("record_key", "n_rows", "v", "_batch_id")
    for name, order in {"forward": (1, 2, 3, 2), "backward": (3, 2, 3, 1)}.items():
        for k, day in enumerate(order):
            merged = merge_loads(rows.filter(F.col("_batch_id") == f"B{day}"), f"{tmp_dir}/{name}", "t", "id", str(k))
        assert rows_of(merged.select(whole.columns)) == rows_of(whole)
        unkeyed = spark.read.parquet(f"{tmp_dir}/{name}/t_without_key")
        assert unkeyed.count() == rows.filter("id IS NULL OR id IN ('', 'n/a')").count()
    found = {r.record_key: r for r in whole.collect()}
    assert {"K1", "K2", "É1"} < set(found) and "N/A" not in found
    assert sum(r.n_rows for r in found.values()) + unkeyed.count() == rows.count()


def waiting_files(spark):
    head, row = ",".join(ORDER_COLUMNS), ",".join(["x"] * 15)
    files = {"incoming/vendor-a_orders_1.csv": [head, row, row], "incoming/vendor-a_orders_2.csv": [head, row + ",,"],
             "incoming/vendor-a_orders_3.csv": [head, "x,y"], "incoming/vendor-a_orders_4.csv": [head],
             "incoming/unknown.csv": ["a", "1"], "errors/vendor-a_orders_5.csv": [head, row + ","],
             "errors/vendor-a_orders_6.csv": [head, "x"]}
    lines = [(path, k, line) for path, text in files.items() for k, line in enumerate(text, 1)]
    docs = [("incoming/vendor-b_transactions_7.json", '[{"transaction_id": 1}, {}]'), ("errors/vendor-b_transactions_8.json", "[")]
    return (spark.createDataFrame(lines, "file_path string, line_no long, line string"),
            spark.createDataFrame(docs, "file_path string, doc string"))


def test_every_file_ends_up_loaded_once_or_in_quarantine(spark, tmp_dir):
    lines, docs = waiting_files(spark)
    warehouse, work = f"{tmp_dir}/warehouse", f"{tmp_dir}/work"
    got = {r.source_file.split("_")[-1].split(".")[0]: tuple(r)[1:]
           for r in recovery_cycle(spark, lines, docs, warehouse, work, "2024-03-31").collect()}
    assert got == {"1": ("LOADED", 0, 2, False), "2": ("RAGGED", 1, 1, False), "3": ("RAGGED", 2, 0, True),
                   "4": ("EMPTY", 0, 0, False), "incoming/unknown": ("UNROUTED", 2, 0, True), "5": (None, 1, 1, False),
                   "6": (None, 2, 0, True), "7": ("LOADED", 0, 2, False), "8": (None, 2, 0, True)}
    assert spark.read.parquet(f"{warehouse}/raw_ingest.vendor_a_orders").count() == 4
    assert quarantined(spark, work).filter("n_retries = 2").count() == 4
    again = retry_quarantine(spark, warehouse, work, "2024-04-01", "RETRY_20240401")
    assert again.count() == 4 and again.filter("outcome = 'RELOADED'").count() == 0


def reading(minute, ok, check="db", host="h"):
    return dt.datetime(2024, 3, 1, 0, minute), host, check, ok, None


PROBES = "round_ts timestamp, host string, check_name string, ok boolean, value double"


def test_outages_are_the_same_in_one_run_and_in_many(spark, tmp_dir):
    rng = random.Random(2)
    rows = [reading(m, rng.random() < 0.6, c, h) for m in range(40) for c in "ab" for h in "xy" for _ in range(2)]
    whole = monitors.track_outages(spark.createDataFrame(rows, PROBES), f"{tmp_dir}/one", "1")
    rng.shuffle(rows)  # late readings in every run
    for k in range(4):
        part = spark.createDataFrame(rows[k::4], PROBES)
        found = monitors.track_outages(part, f"{tmp_dir}/many", str(k))
    assert rows_of(found) == rows_of(whole) and whole.filter("recovered_at IS NULL").count() > 0
    sent = spark.read.parquet(f"{tmp_dir}/one/outbox")
    assert sent.filter("channel = 'chat'").count() == whole.count()


def test_a_lasting_failure_gives_one_alert(spark, tmp_dir):
    for job in (monitors.track_outages, monitors.health_monitor_alerts):
        folder = f"{tmp_dir}/{job.__name__}"
        for k in (1, 2, 2, 3):  # the second run is repeated
            job(spark.createDataFrame([reading(k, False)], PROBES), folder, str(k))
        job(spark.createDataFrame([reading(4, True)], PROBES), folder, "4")
        job(spark.createDataFrame([reading(5, False)], PROBES), folder, "5")
        sent = spark.read.parquet(f"{folder}/outbox").filter("channel = 'chat'").collect()
        assert sorted((r.run_id, r.ts.minute) for r in sent) == [(1, 1), (5, 5)]
