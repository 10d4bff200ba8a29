"""Streaming failure-set changes over probe readings arriving in received order.

Readings of a round may arrive hours or days late.  The failing checks of every round are kept in a
result table by host and round, to which each micro-batch is merged; changes are read from
that table in the order of the rounds, so a late reading corrects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.alerts import round_failures, set_change_rows
from feedworks.streaming.sinks import merged_rows, merging_writer, run_available

PROBE_SCHEMA = ("round_ts timestamp, host string, check_name string, ok boolean, value double, "
                "received_at timestamp")
ROUNDS = "host string, round_ts timestamp, failing array<string>"


def merge_rounds(rows: DataFrame) -> DataFrame:
    """One row per host and round with all checks that failed in it."""
    failing = F.array_sort(F.array_distinct(F.flatten(F.collect_list("failing"))))
    return rows.groupBy("host", "round_ts").agg(failing.alias("failing"))


def run_failure_sets(spark: SparkSession, readings_dir: str, out_dir: str, checkpoint: str,
                     files_per_batch: int = 1):
    """Process all landed readings: the failing checks of every round."""
    readings = (spark.readStream.schema(PROBE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                     .parquet(readings_dir))
    builder = readings.writeStream.foreachBatch(merging_writer(out_dir, ROUNDS, round_failures, merge_rounds))
    return run_available(builder, checkpoint)


def failure_sets_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes of the failing set as the readings so far give them, in the batch form's columns."""
    return set_change_rows(merged_rows(spark, out_dir, ROUNDS, merge_rounds))
