"""Streams of made-up rows that arrive late, in any order and with restarts equal their batch forms."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from feedworks.operators.alerts import error_bursts, failure_set_changes, scan_log_patterns
from feedworks.sources.logs import parse_pipeline_log
from feedworks.streaming import logs, probes, sinks

START = dt.datetime(2024, 3, 1)


def rows_of(df, columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.fixture(params=[2, 50])
def merge_every(request, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", request.param)


def arrive(frame, folder, runs, run):
    """Land the rows in ``runs`` shuffled arrivals of one file each, and restart the stream after each."""
    for part in frame.randomSplit([1.0] * runs, seed=5):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        run(f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint")


def test_late_log_lines_correct_their_window(spark, tmp_dir, merge_every):
    rng = random.Random(4)
    texts = ["[ERROR] [a.sh:1] disk full on /data", "[ERROR] [a.sh:2] failed", "[WARN] [a.sh:3] slow", "[INFO] [a.sh:4] ok"]
    rows = [(f"n{k % 2}/pipeline_20240301.log", k,
             f"[{START + dt.timedelta(minutes=k * 7)}] {rng.choice(texts)}") for k in range(600)]  # three days
    lines = spark.createDataFrame(rows, logs.SEGMENT_SCHEMA)
    arrive(lines, f"{tmp_dir}/bursts", 5, lambda *folders: logs.run_error_bursts(spark, *folders))
    got, want = logs.error_bursts_result(spark, f"{tmp_dir}/bursts/out"), error_bursts(parse_pipeline_log(lines))
    assert rows_of(got, want.columns) == rows_of(want, want.columns) and want.count() > 100
    arrive(lines, f"{tmp_dir}/scan", 5, lambda *folders: logs.run_pattern_scan(spark, *folders))
    got, want = logs.pattern_scan_result(spark, f"{tmp_dir}/scan/out"), scan_log_patterns(lines)
    assert rows_of(got, want.columns) == rows_of(want, want.columns) and want.count() == 10


def test_late_readings_correct_the_changes(spark, tmp_dir, merge_every):
    rng = random.Random(6)
    rows = [(START + dt.timedelta(hours=k), host, check, rng.random() < 0.6, None, START)
            for k in range(100) for host in ("h1", "h2") for check in ("disk", "memory")]  # four days
    readings = spark.createDataFrame(rows, probes.PROBE_SCHEMA)
    arrive(readings, tmp_dir, 5, lambda *folders: probes.run_failure_sets(spark, *folders))
    got, want = probes.failure_sets_result(spark, f"{tmp_dir}/out"), failure_set_changes(readings)
    assert rows_of(got, want.columns) == rows_of(want, want.columns) and want.count() > 20


def test_a_repeated_batch_counts_once(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    write = sinks.merging_writer(tmp_dir, logs.BURST_ROWS, lambda batch: batch, logs.merge_counts)
    for epoch in (0, 1, 1, 2, 2, 3, 3):
        write(spark.createDataFrame([("a", START, 1, 0, epoch)], logs.BURST_ROWS), epoch)
    assert [tuple(r) for r in sinks.merged_rows(spark, tmp_dir, logs.BURST_ROWS, logs.merge_counts).collect()] == [
        ("a", START, 4, 0, 6)]
