"""What past load runs recorded: histories per file, health per run, and comparison with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.text import base_name
from feedworks.specs import RUN_LIMITS

GOOD_STATUSES = ["LOADED", "RELOADED", "EMPTY"]


def final_records(audit: DataFrame) -> DataFrame:
    """One row per run and file: its last record, with ``failed``.  A repeated run records its files again."""
    last = F.max(F.struct("ended_at", "step", "table_name", "status", "n_rows", "started_at"))
    return (audit.groupBy("run_id", "source_file").agg(last.alias("r")).select("run_id", "source_file", "r.*")
            .withColumn("failed", ~F.col("status").isin(GOOD_STATUSES)))


def file_history(audit: DataFrame) -> DataFrame:
    """The final records with each file's place in its own history and how often it had failed before.

    A file is known by its base name, wherever it lies.  It has one row per run that saw it.
    """
    runs = Window.partitionBy(base_name("source_file")).orderBy("ended_at", "run_id", "source_file")
    failures = F.sum(F.col("failed").cast("bigint")).over(runs.rowsBetween(Window.unboundedPreceding, -1))
    return final_records(audit).withColumns({"attempt": F.row_number().over(runs).cast("bigint"),
                                             "failed_before": F.coalesce(failures, F.lit(0)).cast("bigint")})


def run_health(audit: DataFrame, runs: DataFrame, limits: dict[str, tuple[int, int]] = RUN_LIMITS) -> DataFrame:
    """Files, failures, rows, runtime and severity of every audited or logged run.

    ``runs`` has ``run_id`` and ``outcome``, once for each time that a run was logged.  ``limits`` gives, gravest first,
    the minutes and the percentage of failed files above which a run has a severity.
    """
    n_failed = F.count_if("failed")
    micros = F.unix_micros(F.max("ended_at")) - F.unix_micros(F.min("started_at"))
    severity = F.lit("INFO")
    for name, (minutes, percent) in reversed(limits.items()):
        beyond = (micros > minutes * 60_000_000) | (n_failed * 100 > F.count("*") * percent)
        severity = F.when(beyond, name).otherwise(severity)
    audited = final_records(audit).groupBy("run_id").agg(
        F.count("*").alias("n_files"), n_failed.alias("n_failed"), F.sum("n_rows").alias("n_rows"),
        F.floor(micros / 1_000_000).cast("bigint").alias("runtime_s"), severity.alias("severity"))
    gravity = F.array_position(F.array(F.lit("INFO"), *[F.lit(name) for name in reversed(limits)]), F.col("outcome"))
    logged = runs.groupBy("run_id").agg(F.max_by("outcome", gravity).alias("log_outcome"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_files", "n_failed", "n_rows")]
    return audited.join(logged, "run_id", "full").select("run_id", *counts, "runtime_s", "severity", "log_outcome")


def reconcile_audit(audit: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Recorded and stored rows per table, batch and file, from both sides, with a verdict.

    ``tables`` maps audited table names to their rows.  Rows of failed files count as none recorded.
    """
    recorded = (final_records(audit).filter(F.col("table_name").isin(list(tables)))
                .groupBy("table_name", F.col("run_id").alias("batch_id"), base_name("source_file").alias("file_name"))
                .agg(F.sum(F.when(F.col("failed"), 0).otherwise(F.col("n_rows"))).cast("bigint").alias("recorded")))
    held = None
    for name, rows in tables.items():
        own = (rows.groupBy(F.lit(name).alias("table_name"), F.col("_batch_id").alias("batch_id"),
                            F.col("_source_file").alias("file_name")).agg(F.count("*").alias("held")))
        held = own if held is None else held.unionByName(own)
    both = recorded.join(held, ["table_name", "batch_id", "file_name"], "full").withColumn(
        "held", F.coalesce("held", F.lit(0)))
    verdict = (F.when(F.col("recorded").isNull(), "UNAUDITED").when(F.col("recorded") == F.col("held"), "MATCH")
               .when(F.col("held") < F.col("recorded"), "MISSING").otherwise("SURPLUS"))
    return both.withColumn("verdict", verdict)
