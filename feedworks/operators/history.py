"""History of business keys: every state that the loads reported, and how long it held.

The state of a key on each load date is kept between runs.  It is the greatest row of that date, so loads can be added
late, in any order and more than once; versions follow from the kept states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.current import record_key, set_aside
from feedworks.specs import LINEAGE_COLUMNS
from feedworks.state import read_state, write_state


def add_loads(rows: DataFrame, root: str, table: str, key: str, run_id: str) -> DataFrame:
    """Add loads to the states of ``table`` under ``root``: ``record_key``, ``_load_date`` and ``state``, the newest row.

    Rows without a key go to ``<table>_without_key``, by load.
    """
    set_aside(rows, root, table, key)
    values = [c for c in rows.columns if c not in LINEAGE_COLUMNS]
    states = rows.select(record_key(key).alias("record_key"), "_load_date",
                         F.struct("_batch_id", "_source_file", *values).alias("state")).filter("record_key IS NOT NULL")
    held = read_state(rows.sparkSession, f"{root}/{table}", run_id)
    if held is not None:
        states = states.unionByName(held)
    newest = states.groupBy("record_key", "_load_date").agg(F.max("state").alias("state"))
    return write_state(newest, f"{root}/{table}", run_id)


def versions_of(states: DataFrame, key: str) -> DataFrame:
    """One row per version of each key: ``record_key``, ``version`` from 1, ``valid_from``, ``valid_to`` (exclusive, NULL
    for the last one), ``changed`` and the columns of the state.

    A version begins where a column but ``key`` differs from the load date before; ``changed`` lists these columns.
    """
    by_date = Window.partitionBy("record_key").orderBy("_load_date")
    compared = [c for c in states.schema["state"].dataType.names if c not in ("_batch_id", "_source_file", key)]
    differs = [F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]
    began = (states.withColumn("before", F.lag("state").over(by_date))
             .withColumn("changed", F.when(F.col("before").isNotNull(), F.concat_ws(",", *differs)))
             .filter("changed IS NULL OR changed <> ''"))
    return began.select("record_key", F.row_number().over(by_date).cast("bigint").alias("version"),
                        F.col("_load_date").alias("valid_from"), F.lead("_load_date").over(by_date).alias("valid_to"),
                        "changed", "state.*")
