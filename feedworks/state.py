"""State that jobs keep between runs: a table in numbered versions.

Every run writes a new version beside the old ones, named after the run.  A version counts once it is complete, so a
run that stops half-way leaves the last state as it was.  A run that is repeated starts from the version before its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Number, run id and completeness of every version under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = jvm.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = []
    for entry in files.listStatus(folder):
        number, _, run_id = entry.getPath().getName().partition("-")
        if number.isdigit():
            found.append((int(number), run_id, files.exists(jvm.Path(entry.getPath(), "_SUCCESS"))))
    return sorted(found)


def read_state(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame | None:
    """The state that run ``run_id`` starts from, or the newest one; None if there is none yet.

    Only the newest run can be repeated: an older one would undo what later runs added.
    """
    known = [(number, run) for number, run, complete in versions(spark, path) if complete]
    if run_id is not None and run_id in (run for _, run in known):
        if known[-1][1] != run_id:
            raise ValueError(f"run {run_id} has been followed by others and cannot be repeated")
        while known and known[-1][1] == run_id:
            known.pop()
    return spark.read.parquet(f"{path}/{known[-1][0]:08d}-{known[-1][1]}") if known else None


def write_state(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write the state that run ``run_id`` leaves and read it back.

    Two runs that start from one version at the same time write the same number; with equal ids the later one fails.
    """
    spark = df.sparkSession
    number = max((n for n, *_ in versions(spark, path)), default=0) + 1
    target = f"{path}/{number:08d}-{run_id}"
    df.write.parquet(target)
    return spark.read.parquet(target)
