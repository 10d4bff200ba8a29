"""Monitoring operators: alarm-phrase scans, error bursts, cool-down, failure sets,
metric thresholds and channel routing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.session import small_table
from feedworks.shipping import ship_by_value
from feedworks.specs import ALARM_PHRASES, METRIC_CHECKS, SEVERITY_CHANNELS, THRESHOLDS


def phrase_hits(line: Column | str, phrases: list[str] = ALARM_PHRASES) -> Column:
    """Array of the phrases the line contains, case ignored."""
    low = F.lower(F.col(line) if isinstance(line, str) else line)
    return F.filter(F.array(*[F.lit(p) for p in phrases]), lambda p: F.contains(low, F.lower(p)))


def scan_log_patterns(lines: DataFrame, phrases: list[str] = ALARM_PHRASES,
                      samples: int = 5) -> DataFrame:
    """Per (file, phrase): the ``samples`` smallest line numbers that hit, with all hits counted.

    The sample uses ``row_number() <= samples``, which Spark plans with a map-side group limit:
    every task forwards at most ``samples`` rows per group, so a phrase hitting most of a huge
    file shuffles a handful of rows.  Totals come from a partial aggregate.
    """
    hits = (lines.select("log_file", "line_no", "line",
                         F.explode(phrase_hits("line", phrases)).alias("pattern")))
    w = Window.partitionBy("log_file", "pattern").orderBy("line_no")
    first = hits.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= samples)
    totals = hits.groupBy("log_file", "pattern").agg(F.count("*").alias("hits_total"))
    return first.join(totals, ["log_file", "pattern"]).select(
        "log_file", "pattern", "line_no", "line", F.col("hits_total").cast("bigint"))


def burst_counts(events: DataFrame, window: str = "15 minutes",
                 phrases: list[str] = ALARM_PHRASES) -> DataFrame:
    """Per (file, aligned window): ERROR lines, WARN lines and lines hitting a phrase."""
    timed = events.filter(F.col("ts").isNotNull())
    return (timed.groupBy("log_file", F.window("ts", window).start.alias("window_start"))
                 .agg(F.count_if(F.col("level") == "ERROR").alias("n_errors"),
                      F.count_if(F.col("level") == "WARN").alias("n_warnings"),
                      F.count_if(F.size(phrase_hits("line", phrases)) > 0).alias("n_hits")))


def error_bursts(events: DataFrame, window: str = "15 minutes", max_errors: int = 10,
                 phrases: list[str] = ALARM_PHRASES) -> DataFrame:
    """The windows of ``burst_counts`` with any such line; they alert when a phrase hit or more
    than ``max_errors`` errors."""
    return burst_rows(burst_counts(events, window, phrases), max_errors)


def burst_rows(agg: DataFrame, max_errors: int = 10) -> DataFrame:
    kept = agg.filter((F.col("n_errors") > 0) | (F.col("n_warnings") > 0) | (F.col("n_hits") > 0))
    return kept.select("log_file", "window_start", F.col("n_errors").cast("bigint"),
                       F.col("n_warnings").cast("bigint"), F.col("n_hits").cast("bigint"),
                       ((F.col("n_hits") > 0) | (F.col("n_errors") > max_errors)).alias("alert"))


def cooldown_times(times: np.ndarray, seconds: float, last: float | None = None) -> np.ndarray:
    """Emitted times from sorted distinct candidate times: the first is emitted (or the first
    at least ``seconds`` after ``last``), then each next one at least ``seconds`` after the
    last emitted.  Jumps with a binary search, so the cost grows with the number emitted."""
    out = []
    i = 0 if last is None else int(np.searchsorted(times, last + seconds, side="left"))
    n = len(times)
    while i < n:
        t = times[i]
        out.append(t)
        i = int(np.searchsorted(times, t + seconds, side="left"))
    return np.asarray(out, dtype=times.dtype)


def alert_cooldown(candidates: DataFrame, seconds: int = 900,
                   state: DataFrame | None = None) -> DataFrame:
    """Per key, keep candidates at least ``seconds`` after the last kept one of that key.

    ``candidates`` holds ``alert_key, ts`` (extra columns are carried from the first candidate
    at each (key, ts)); ``state`` optionally holds ``alert_key, last_ts`` from earlier runs.
    Candidates are first reduced to distinct (key, ts) by a partial aggregate, so the per-key
    group handed to the fold is bounded by the distinct times of that key, not by volume.
    """
    extra = [c for c in candidates.columns if c not in ("alert_key", "ts")]
    if extra:
        distinct = candidates.groupBy("alert_key", "ts").agg(
            *[F.first(c).alias(c) for c in extra])
    else:
        distinct = candidates.select("alert_key", "ts").distinct()
    keyed = distinct.select("alert_key", F.unix_micros("ts").alias("t"), F.lit(False).alias("s"))
    if state is not None:
        keyed = keyed.unionByName(state.select(
            "alert_key", F.unix_micros("last_ts").alias("t"), F.lit(True).alias("s")))
    step = int(seconds * 1_000_000)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        cand = np.sort(pdf.loc[~pdf["s"], "t"].to_numpy(dtype=np.int64))
        prev = pdf.loc[pdf["s"], "t"]
        last = int(prev.max()) if len(prev) else None
        kept = cooldown_times(cand, step, last)
        return pd.DataFrame({"alert_key": pdf["alert_key"].iloc[0] if len(pdf) else None,
                             "t": kept})

    emitted = keyed.groupBy("alert_key").applyInPandas(fold, "alert_key string, t long")
    out = emitted.select("alert_key", F.timestamp_micros("t").alias("ts"))
    if extra:
        out = out.join(distinct, ["alert_key", "ts"])
    return out


def round_failures(probes: DataFrame) -> DataFrame:
    """Per (host, round): the sorted distinct failing checks (repeated rows count once)."""
    return (probes.groupBy("host", "round_ts")
                  .agg(F.array_sort(F.collect_set(F.when(~F.col("ok"), F.col("check_name"))))
                        .alias("failing")))


def failure_set_changes(probes: DataFrame) -> DataFrame:
    """Rounds whose non-empty failing set differs from the host's previous round (the empty set
    before the first); an all-clear round resets.

    Rounds are first reduced to one row each (bounded by the checks per round), then ``lag``
    runs over each host's rounds in time order.
    """
    rounds = round_failures(probes)
    return set_change_rows(rounds)


def set_change_rows(rounds: DataFrame) -> DataFrame:
    w = Window.partitionBy("host").orderBy("round_ts")
    prev = F.lag("failing", 1, None).over(w)
    tagged = rounds.withColumn("_prev", F.coalesce(prev, F.array().cast("array<string>")))
    changed = tagged.filter((F.size("failing") > 0) & (F.col("failing") != F.col("_prev")))
    return changed.select("host", "round_ts", F.array_join("failing", ",").alias("failing"),
                          F.size("failing").cast("int").alias("n_failing"))


def threshold_table(spark: SparkSession, thresholds=THRESHOLDS) -> DataFrame:
    return small_table(spark, thresholds, "severity string, limit double")


def threshold_alerts(probes: DataFrame, thresholds=THRESHOLDS,
                     checks: list[str] = METRIC_CHECKS) -> DataFrame:
    """One alert per reading and threshold strictly exceeded (both levels may fire)."""
    spark = probes.sparkSession
    readings = (probes.filter(F.col("check_name").isin(checks) & F.col("value").isNotNull())
                      .groupBy("host", "round_ts", "check_name")
                      .agg(F.max("value").alias("value")))
    limits = F.broadcast(threshold_table(spark, thresholds))
    hit = readings.join(limits, F.col("value") > F.col("limit"))
    return hit.select(F.concat_ws(":", "host", "check_name", "severity").alias("alert_key"),
                      "host", "round_ts", "check_name", "severity", "value")


def channel_table(spark: SparkSession, routes=SEVERITY_CHANNELS) -> DataFrame:
    return small_table(spark, [(s, c) for s, cs in routes.items() for c in cs],
                                 "severity string, channel string")


def route_alerts(alerts: DataFrame, routes=SEVERITY_CHANNELS) -> DataFrame:
    """One outbox row per alert and channel of its severity; other severities give none."""
    spark = alerts.sparkSession
    return alerts.join(F.broadcast(channel_table(spark, routes)), "severity")


ship_by_value(__name__)
