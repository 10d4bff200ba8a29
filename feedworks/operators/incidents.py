"""Incidents: unbroken stretches of failing health checks or of hours with many server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.specs import ERROR_SHARE_LIMITS

HOUR = 3600


def check_rounds(readings: DataFrame) -> DataFrame:
    """One row per host, check and round; a check is ok in a round if all its readings there are."""
    return readings.groupBy("host", "check_name", "round_ts").agg(F.min("ok").alias("ok"))


def outages(rounds: DataFrame) -> DataFrame:
    """Series of failing rounds of each host and check, closed by the next round that is ok.

    The window sorts the rounds of one check on one host, whose number depends on time only.
    """
    later = (Window.partitionBy("host", "check_name").orderBy("round_ts")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    recovered = rounds.withColumn("recovered_at", F.min(F.when(F.col("ok"), F.col("round_ts"))).over(later))
    series = (recovered.filter(~F.col("ok")).groupBy("host", "check_name", "recovered_at")
              .agg(F.min("round_ts").alias("started_at"), F.count("*").alias("n_rounds")))
    seconds = F.floor((F.unix_micros("recovered_at") - F.unix_micros("started_at")) / 1_000_000).cast("bigint")
    return series.select("host", "check_name", "started_at", "recovered_at", "n_rounds", seconds.alias("duration_s"))


def error_incidents(requests: DataFrame, limits: dict[str, int] = ERROR_SHARE_LIMITS) -> DataFrame:
    """Series of adjacent hours whose share of server errors is over the lowest of ``limits``.

    ``requests`` has ``ts`` and ``status``; rows without either are left out.  ``limits`` gives percentages by severity,
    gravest first; the gravest that any hour exceeds counts.  Requests are first reduced to hours.
    """
    hours = (requests.filter("ts IS NOT NULL AND status IS NOT NULL")
             .groupBy(F.floor(F.unix_seconds("ts") / HOUR).alias("hour"))
             .agg(F.count("*").alias("n_requests"), F.count_if(F.col("status") >= 500).alias("n_errors")))
    bad = hours.filter(F.col("n_errors") * 100 > F.col("n_requests") * min(limits.values()))
    series = bad.withColumn("series", F.col("hour") - F.row_number().over(Window.orderBy("hour")))
    severity = F.lit(None).cast("string")
    for name, percent in reversed(limits.items()):
        severity = F.when(F.max(F.col("n_errors") * 100 > F.col("n_requests") * percent), name).otherwise(severity)
    return series.groupBy("series").agg(
        F.timestamp_seconds(F.min("hour") * HOUR).alias("started_at"),
        F.timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended_at"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"),
        severity.alias("severity")).drop("series")
