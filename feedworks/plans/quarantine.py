"""The quarantine: files that failed to load, kept until a retry loads them.

The raw text of each batch's failed files is written once and stays where it is.  Which files are in the quarantine, why, and how
often they were retried is a small table that every run reads and writes as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import small_table
from feedworks.state import read_state, write_state

INDEX = "file_path string, status string, batch_id string, n_retries int, reloaded_by string"


def _folder(work: str) -> str:
    return f"{work}/quarantine/index"


def _index(spark: SparkSession, work: str, run_id: str | None = None) -> DataFrame:
    """All files that were ever quarantined, with the retry that loaded them, if any."""
    held = read_state(spark, _folder(work), run_id)
    return small_table(spark, [], INDEX) if held is None else held


def quarantined(spark: SparkSession, work: str, run_id: str | None = None) -> DataFrame:
    """The files in the quarantine: ``file_path, status, batch_id, n_retries``."""
    return _index(spark, work, run_id).filter("reloaded_by IS NULL").drop("reloaded_by")


def keep_text(lines: DataFrame, docs: DataFrame, failed: DataFrame, work: str, batch_id: str) -> list:
    """Actions that write the raw text of the files in ``failed`` (``file_path, status``) for a batch."""
    def write(name: str, df: DataFrame):
        (df.join(failed, "file_path").write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy("status").parquet(f"{work}/quarantine/{name}/_batch_id={batch_id}"))

    return [lambda: write("lines", lines), lambda: write("docs", docs)]


def admit(failed: DataFrame, work: str, batch_id: str) -> DataFrame:
    """List ``failed`` (``file_path, status``) as quarantined by a batch, instead of what it listed before.

    Files of the batch that a retry has loaded since stay out, so a repeated batch gets no file loaded twice.  A file that
    fails under the same name in a later batch takes the place of the older one.
    """
    held = _index(failed.sparkSession, work)
    reloaded = held.filter(F.col("reloaded_by").isNotNull())
    new = failed.join(reloaded.filter(F.col("batch_id") == batch_id), "file_path", "left_anti").select(
        "file_path", "status", F.lit(batch_id).alias("batch_id"), F.lit(0).alias("n_retries"),
        F.lit(None).cast("string").alias("reloaded_by"))
    waiting = held.filter(F.col("reloaded_by").isNull() & (F.col("batch_id") != batch_id))
    return write_state(reloaded.unionByName(new).unionByName(waiting.join(new, "file_path", "left_anti")),
                       _folder(work), batch_id)


def quarantined_text(spark: SparkSession, work: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines and documents of the files in the quarantine, as they came."""
    files = quarantined(spark, work, run_id).select("file_path", "batch_id")
    schemas = {"lines": "file_path string, line_no bigint, line string", "docs": "file_path string, doc string"}

    def text(name: str) -> DataFrame:
        rows = spark.read.schema(f"{schemas[name]}, _batch_id string").parquet(f"{work}/quarantine/{name}")
        return (rows.withColumnRenamed("_batch_id", "batch_id").join(files, ["file_path", "batch_id"], "left_semi")
                .drop("batch_id"))

    return text("lines"), text("docs")


def record_retry(outcomes: DataFrame, work: str, run_id: str) -> DataFrame:
    """Take reloaded files out of the quarantine and count the retry of the others.

    ``outcomes`` has ``source_file`` and ``outcome``.
    """
    seen = outcomes.select(F.col("source_file").alias("file_path"), "outcome")
    index = _index(outcomes.sparkSession, work, run_id).join(seen, "file_path", "left")
    tried = F.col("reloaded_by").isNull() & F.col("outcome").isNotNull()
    return write_state(index.select(
        "file_path", "status", "batch_id", (F.col("n_retries") + tried.cast("int")).alias("n_retries"),
        F.when(tried & (F.col("outcome") == "RELOADED"), run_id).otherwise(F.col("reloaded_by")).alias("reloaded_by")),
        _folder(work), run_id)
