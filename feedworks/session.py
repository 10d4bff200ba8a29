"""Session helpers: building a session and finding the shared folder for written output."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = "2m"


def build_session(app: str = "feedworks", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time and AQE on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (b.config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh temporary folder, which is then
    recorded in the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="feedworks-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    path = f"{shared_root(spark)}/feedworks/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table of a few given rows, or none.

    It is part of the query plan, so no executor starts Python workers to read it.
    """
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1).select(F.inline(values.cast(f"array<struct<{schema}>>")))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within hand rows to Python workers in small batches.

    By default a batch takes up to 64 MB, and each worker holds more than one.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)
