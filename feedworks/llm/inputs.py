"""Where the corpus jobs find their tables and vocabulary files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedworks.session import shared_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet in the session's shared folder and read back.

    Later steps then all see the same rows, also when an executor is lost.
    """
    path = f"{shared_root(df.sparkSession)}/feedworks-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's shared folder, for small intermediates."""
    shared_root(df.sparkSession)
    return df.checkpoint()
