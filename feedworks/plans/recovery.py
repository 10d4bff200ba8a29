"""The nightly load followed by retries of its quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.routing import zone_files
from feedworks.plans.nightly import nightly_run
from feedworks.plans.quarantine import admit, keep_text, quarantined
from feedworks.plans.retry import retry_quarantine


def recovery_cycle(spark: SparkSession, lines: DataFrame, docs: DataFrame, warehouse: str, work: str, as_of: str,
                   retries: int = 2) -> DataFrame:
    """Load the incoming files, retry the quarantine ``retries`` times, and tell where every file ended up.

    The quarantine starts with the files that lie in the errors zone already.  ``n_retries`` counts the retries that
    saw a file, and ``n_rows`` what the run that loaded it appended.
    """
    day = as_of.replace("-", "")
    waiting = [zone_files(df, "errors") for df in (lines, docs)]
    found = (reduce(DataFrame.union, [df.select("file_path") for df in waiting]).distinct()
             .withColumn("status", F.lit("WAITING")))
    for write in keep_text(*waiting, found, work, f"ERRORS_{day}"):
        write()
    admit(found, work, f"ERRORS_{day}")
    loaded = nightly_run(spark, lines, docs, warehouse, work, as_of, f"ETL_{day}_020000")
    rounds = [retry_quarantine(spark, warehouse, work, as_of, f"RETRY_{day}_{k + 3:02d}0000") for k in range(retries)]
    retried = (reduce(DataFrame.unionByName, rounds).groupBy("source_file")
               .agg(F.count("*").alias("n_retries"), F.sum("n_rows").alias("n_reloaded")))
    held = quarantined(spark, work).select(F.col("file_path").alias("source_file"), F.lit(True).alias("held"))
    return (loaded.select("source_file", F.col("status").alias("load_status"), "n_rows")
            .join(retried, "source_file", "full").join(held, "source_file", "left")
            .select("source_file", "load_status", F.coalesce("n_retries", F.lit(0)).cast("int").alias("n_retries"),
                    (F.coalesce("n_rows", F.lit(0)) + F.coalesce("n_reloaded", F.lit(0))).cast("bigint").alias("n_rows"),
                    F.coalesce("held", F.lit(False)).alias("in_quarantine")))
