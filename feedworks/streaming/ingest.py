"""Hourly incremental ingest over landed drop files.

Two landing folders receive segments: lines of delimited and fixed-width files
``(file_path, line_no, line)`` and whole JSON documents ``(file_path, doc)``.  One streaming
query reads both (file-source discovery is recorded in the checkpoint), and each micro-batch
runs the same per-file pipeline as the nightly load with the epoch as batch id.  A replayed
epoch rewrites exactly its own batch partitions, so every file is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.plans.loading import load_files, write_audit
from feedworks.session import small_batches
from feedworks.streaming.sinks import run_available

LINES_SCHEMA = "file_path string, line_no bigint, line string"
DOCS_SCHEMA = "file_path string, doc string"


def _arrivals(spark: SparkSession, lines_dir: str, docs_dir: str, files_per_batch: int):
    lines = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(lines_dir)
                  .select("file_path", "line_no", "line", F.lit(None).cast("string").alias("doc")))
    docs = (spark.readStream.schema(DOCS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(docs_dir)
                 .select("file_path", F.lit(None).cast("bigint").alias("line_no"),
                         F.lit(None).cast("string").alias("line"), "doc"))
    return lines.unionByName(docs)


def ingest_batch(spark: SparkSession, batch: DataFrame, warehouse: str, work: str,
                 load_date: str, batch_id: str) -> DataFrame:
    """Run the per-file load on one micro-batch of landed rows."""
    lines = batch.filter(F.col("doc").isNull()).select("file_path", "line_no", "line")
    docs = batch.filter(F.col("doc").isNotNull()).select("file_path", "doc")
    with small_batches(batch.sparkSession):  # a stream has a session of its own
        results = load_files(spark, lines, docs, warehouse, work, load_date, batch_id)
    write_audit(results, work, batch_id, step="hourly")
    return results


def run_incremental_ingest(spark: SparkSession, lines_dir: str, docs_dir: str, warehouse: str,
                           work: str, checkpoint: str, load_date: str, run_prefix: str = "HOURLY",
                           files_per_batch: int = 2):
    """Process every landed file not yet committed in ``checkpoint``, then stop."""
    def each(batch: DataFrame, epoch: int) -> None:
        ingest_batch(spark, batch.persist(), warehouse, work, load_date,
                     f"{run_prefix}_{epoch:06d}")
        batch.unpersist()

    builder = _arrivals(spark, lines_dir, docs_dir, files_per_batch).writeStream.foreachBatch(each)
    return run_available(builder, checkpoint)


def ingest_results(spark: SparkSession, work: str) -> DataFrame:
    """Per-file results of every committed micro-batch."""
    return spark.read.parquet(f"{work}/results").select("source_file", "table_name", "status",
                                                         "n_rows")
