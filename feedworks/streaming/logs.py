"""Streaming pipeline-log monitors: alarm-phrase samples and error-burst windows.

Log segments land as Parquet with ``(log_file, line_no, line)``; a log file may arrive in
several segments, in any order and however late.  Each micro-batch is reduced by the batch
operators and merged into a result table by key, so a late line corrects the row it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.alerts import burst_counts, burst_rows, scan_log_patterns
from feedworks.sources.logs import parse_pipeline_log, pipeline_lines
from feedworks.specs import ALARM_PHRASES
from feedworks.streaming.sinks import merged_rows, merging_writer, run_available

SEGMENT_SCHEMA = "log_file string, line_no bigint, line string"
SAMPLES = 5
SAMPLE_ROWS = ("log_file string, pattern string, hits_total bigint, "
               "samples array<struct<line_no: bigint, line: string>>")
BURST_ROWS = ("log_file string, window_start timestamp, n_errors bigint, n_warnings bigint, "
              "n_hits bigint")


def segments(spark: SparkSession, segments_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SEGMENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(segments_dir))


def merge_samples(rows: DataFrame) -> DataFrame:
    """One row per file and phrase with all hits counted and the first samples kept."""
    found = F.array_sort(F.flatten(F.collect_list("samples")))
    return rows.groupBy("log_file", "pattern").agg(F.sum("hits_total").alias("hits_total"),
                                                   F.slice(found, 1, SAMPLES).alias("samples"))


def run_pattern_scan(spark: SparkSession, segments_dir: str, out_dir: str, checkpoint: str,
                     phrases: list[str] = ALARM_PHRASES, files_per_batch: int = 1):
    """Process all landed segments: per (file, phrase) the five first hits and the total."""
    def summary(batch: DataFrame) -> DataFrame:
        return (scan_log_patterns(pipeline_lines(batch), phrases, SAMPLES).groupBy("log_file", "pattern")
                .agg(F.first("hits_total").alias("hits_total"),
                     F.collect_list(F.struct("line_no", "line")).alias("samples")))
    builder = segments(spark, segments_dir, files_per_batch).writeStream.foreachBatch(
        merging_writer(out_dir, SAMPLE_ROWS, summary, merge_samples))
    return run_available(builder, checkpoint)


def pattern_scan_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current samples per (file, phrase) as one row per sampled line."""
    return (merged_rows(spark, out_dir, SAMPLE_ROWS, merge_samples)
            .select("log_file", "pattern", F.explode("samples").alias("s"), "hits_total")
            .select("log_file", "pattern", "s.line_no", "s.line", "hits_total"))


def merge_counts(rows: DataFrame) -> DataFrame:
    """One row per file and window with the counts of all its rows."""
    return rows.groupBy("log_file", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("n_errors", "n_warnings", "n_hits")])


def run_error_bursts(spark: SparkSession, segments_dir: str, out_dir: str, checkpoint: str,
                     window: str = "15 minutes", phrases: list[str] = ALARM_PHRASES,
                     files_per_batch: int = 1):
    """Process all landed segments: counts of every window per log file."""
    def summary(batch: DataFrame) -> DataFrame:
        return burst_counts(parse_pipeline_log(pipeline_lines(batch)), window, phrases)
    builder = segments(spark, segments_dir, files_per_batch).writeStream.foreachBatch(
        merging_writer(out_dir, BURST_ROWS, summary, merge_counts))
    return run_available(builder, checkpoint)


def error_bursts_result(spark: SparkSession, out_dir: str, max_errors: int = 10) -> DataFrame:
    """Windows as the lines so far give them, in the batch form's columns."""
    return burst_rows(merged_rows(spark, out_dir, BURST_ROWS, merge_counts), max_errors)
