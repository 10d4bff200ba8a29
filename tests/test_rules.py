"""Rule boundaries of checks, alerts and warehouse operations on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

from feedworks.operators import alerts, quality
from feedworks.operators.routing import quarantine

D = dt.date(2024, 3, 31)


def days_table(spark, counts: dict[int, int]):
    """Rows of a loaded table: ``counts[k]`` rows loaded k days before 2024-03-31."""
    rows = [(D - dt.timedelta(days=k), f"id{k}_{i}") for k, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "_load_date date, order_id string")


def test_row_count_boundaries(spark):
    base = {k: 1000 for k in range(1, 8)}
    for today, status, dev in [(1209, "PASS", 20), (1210, "WARN", 21), (0, "FAIL", 100),
                               (790, "WARN", 21), (800, "PASS", 20)]:
        r = quality.check_row_count(days_table(spark, {0: today, **base}), D).collect()[0]
        assert (r.today, r.baseline, r.deviation, r.status) == (today, 1000, dev, status)
    empty = quality.check_row_count(days_table(spark, {}), D).collect()[0]
    assert (empty.baseline, empty.deviation, empty.status) == (0, None, "WARN")
    first = quality.check_row_count(days_table(spark, {0: 5}), D).collect()[0]
    assert first.status == "PASS"
    # Days without rows are left out of the mean, and the mean is rounded half up.
    gaps = quality.check_row_count(days_table(spark, {0: 10, 1: 10, 3: 11, 9: 500}), D).collect()[0]
    assert gaps.baseline == 11


def test_null_rate_truncation_and_strict(spark):
    rows = [(D, None if i == 0 else "x") for i in range(101)] + [(D, "") for _ in range(0)]
    df = spark.createDataFrame(rows, "_load_date date, order_id string")
    loose = quality.check_null_rate(df, D, {"order_id": 0}).collect()[0]
    strict = quality.check_null_rate(df, D, {"order_id": 0}, strict=True).collect()[0]
    assert (loose.null_pct, loose.status, strict.status) == (0.99, "PASS", "FAIL")
    blank = spark.createDataFrame([(D, ""), (D, " "), (D, None), (D, "a")],
                                  "_load_date date, order_id string")
    assert quality.check_null_rate(blank, D, {"order_id": 5}).collect()[0].null_pct == 50.0
    none_today = quality.check_null_rate(blank, D - dt.timedelta(days=1), {"order_id": 0})
    r = none_today.collect()[0]
    assert (r.null_pct, r.status) == (None, "PASS")


def test_duplicates_count_keys_not_rows(spark):
    keys = ["a", "a", "a", "b", None, None, "c", "A", "a "]
    df = spark.createDataFrame([(D, k) for k in keys], "_load_date date, order_id string")
    r = quality.check_duplicates(df, D, "order_id").collect()[0]
    assert (r.dup_keys, r.status) == (2, "WARN")


def test_freshness(spark):
    df = days_table(spark, {2: 3})
    r = quality.check_freshness(df, D).collect()[0]
    assert (r.status, r.details) == ("WARN", "2024-03-29")
    e = quality.check_freshness(days_table(spark, {}), D).collect()[0]
    assert (e.status, e.last_load, e.details) == ("WARN", None, "never")


def test_business_rules_are_exact(spark):
    totals = ["-0.001", "0", "-0", "12.5", "abc", "", None, " -3 "]
    df = spark.createDataFrame([(D, v) for v in totals], "_load_date date, total_amount string")
    r = quality.check_negative_amounts(df, D).collect()[0]
    assert (r.n_negative, r.n_uncastable, r.status) == (2, 1, "WARN")
    amounts = ["1000000", "-1000000.01", "1000000.00", "999999.99", "€5"]
    df = spark.createDataFrame([(D, v) for v in amounts], "_load_date date, amount string")
    assert quality.check_amount_outliers(df, D).collect()[0].n_outliers == 1
    ships = ["2024-04-01", "2024-03-31", "PENDING", "4/2/2024", " 2024-05-01 ", "2024-02-30"]
    df = spark.createDataFrame([(D, v) for v in ships], "_load_date date, ship_date string")
    assert quality.check_future_dates(df, D).collect()[0].n_future == 2


def test_cooldown_keeps_emitted_chain(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    secs = [0, 600, 900, 1700, 1800, 1800]
    df = spark.createDataFrame([("k", t0 + dt.timedelta(seconds=s)) for s in secs] +
                               [("other", t0)], "alert_key string, ts timestamp")
    got = sorted((r.alert_key, int((r.ts - t0).total_seconds()))
                 for r in alerts.alert_cooldown(df, 900).collect())
    assert got == [("k", 0), ("k", 900), ("k", 1800), ("other", 0)]
    state = spark.createDataFrame([("k", t0 - dt.timedelta(seconds=100))],
                                  "alert_key string, last_ts timestamp")
    after = sorted(int((r.ts - t0).total_seconds())
                   for r in alerts.alert_cooldown(df, 900, state).collect() if r.alert_key == "k")
    assert after == [900, 1800]


def test_failure_set_changes_reset_on_all_clear(spark):
    t0 = dt.datetime(2024, 3, 1)
    sets = [{"a"}, {"a"}, {"a", "b"}, set(), {"a", "b"}]
    rows = []
    for i, s in enumerate(sets):
        for name in ("a", "b", "c"):
            rows.append((t0 + dt.timedelta(hours=i), "h1", name, name not in s, None, t0))
    rows.append(rows[0])  # a repeated reading counts once
    df = spark.createDataFrame(rows, "round_ts timestamp, host string, check_name string, "
                                     "ok boolean, value double, received_at timestamp")
    got = sorted((int((r.round_ts - t0).total_seconds() // 3600), r.failing, r.n_failing)
                 for r in alerts.failure_set_changes(df).collect())
    assert got == [(0, "a", 1), (2, "a,b", 2), (4, "a,b", 2)]


def test_thresholds_and_routing(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(t0, "h", "disk_pct", True, 96.0, t0), (t0, "h", "cpu_pct", True, 80.0, t0),
            (t0, "h", "memory_pct", True, 81.0, t0), (t0, "h", "memory_pct", True, 70.0, t0),
            (t0, "h", "database", False, 99.0, t0), (t0, "h", "disk_pct", True, None, t0)]
    df = spark.createDataFrame(rows, "round_ts timestamp, host string, check_name string, "
                                     "ok boolean, value double, received_at timestamp")
    th = alerts.threshold_alerts(df)
    assert sorted(r.alert_key for r in th.collect()) == [
        "h:disk_pct:CRITICAL", "h:disk_pct:WARNING", "h:memory_pct:WARNING"]
    routed = sorted((r.alert_key, r.channel) for r in alerts.route_alerts(th).collect())
    assert routed.count(("h:disk_pct:CRITICAL", "pager")) == 1
    assert len(routed) == 3 + 2 + 2


def test_scan_keeps_first_five_and_counts_all(spark):
    lines = [("p/pipeline_1.log", i, f"line {i} room" if i % 2 else f"line {i} Killed")
             for i in range(1, 21)]
    df = spark.createDataFrame(lines, "log_file string, line_no long, line string")
    got = alerts.scan_log_patterns(df).collect()
    oom = sorted(r.line_no for r in got if r.pattern == "OOM")
    killed = sorted(r.line_no for r in got if r.pattern == "killed")
    assert oom == [1, 3, 5, 7, 9] and killed == [2, 4, 6, 8, 10]
    assert {r.hits_total for r in got} == {10}


def test_quarantine_moves_whole_files(spark):
    lines = spark.createDataFrame([("f1", 1, "h"), ("f1", 2, "x"), ("f2", 1, "h"), ("f3", 1, "h")],
                                  "file_path string, line_no long, line string")
    verdicts = spark.createDataFrame([("f1", "OK"), ("f2", "RAGGED")], "file_path string, status string")
    out = {(r.file_path, r.line_no): (r.accepted, r.reason)
           for r in quarantine(lines, verdicts).collect()}
    assert out[("f1", 1)] == out[("f1", 2)] == (True, None)
    assert out[("f2", 1)] == (False, "RAGGED")
    assert out[("f3", 1)][0] is False
    assert len(out) == lines.count()
