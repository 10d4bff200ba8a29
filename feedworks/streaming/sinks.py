"""Idempotent per-epoch sinks and helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import small_table
from feedworks.state import versions

MERGE_EVERY = 50  # micro-batches

Change = Callable[[DataFrame], DataFrame]


def epoch_writer(out_dir: str):
    """foreachBatch function writing each micro-batch to ``out_dir/batch=<epoch>``."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={epoch}")
    return write


def read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Everything the sink has written, with its ``batch`` number; empty before the first."""
    try:
        return spark.read.schema(schema + ", batch long").parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return small_table(spark, [], schema + ", batch long")
        raise


def merging_writer(out_dir: str, schema: str, summary: Change, merge: Change):
    """foreachBatch function that keeps a result table which late rows can still correct.

    ``summary`` reduces a micro-batch to rows of ``schema`` that ``merge`` can combine with those of other batches.
    Each batch has its own folder, which a repeated batch replaces, so nothing counts twice.  Every
    ``MERGE_EVERY`` batches the rows so far are merged, so that a reader combines few folders.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        summary(batch).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={epoch}")
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            merged = merged_rows(batch.sparkSession, out_dir, schema, merge, epoch)
            merged.write.mode("overwrite").parquet(f"{out_dir}/merged/{epoch:08d}-merge")
    return write


def merged_rows(spark: SparkSession, out_dir: str, schema: str, merge: Change, epoch: int | None = None) -> DataFrame:
    """The result table that ``merging_writer`` keeps; for ``epoch``, what it merges at the end of that batch."""
    done = [n for n, _, complete in versions(spark, f"{out_dir}/merged") if complete and (epoch is None or n < epoch)]
    rows = read_epochs(spark, f"{out_dir}/rows", schema)
    if done:
        rows = rows.filter(F.col("batch") > done[-1])
    rows = rows.drop("batch")
    if done:
        rows = rows.unionByName(spark.read.parquet(f"{out_dir}/merged/{done[-1]:08d}-merge"))
    return merge(rows)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, wait for it, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
