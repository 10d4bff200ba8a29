"""Current tables: the newest row of every business key, kept up to date load by load.

Loads are first reduced to one row per key, then joined with the rows that the current table holds.  Every key also
keeps the number of rows that each load brought, so loads can be merged in any order and more than once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import nullify_tokens, trim_ws
from feedworks.specs import LINEAGE_COLUMNS
from feedworks.state import read_state, write_state

NEWEST_BY = ["_load_date", "_batch_id", "_source_file"]


def record_key(column: Column | str) -> Column:
    """The key without surrounding blanks and with capital letters; NULL if it is empty or a null token."""
    upper = F.translate(trim_ws(column), string.ascii_lowercase, string.ascii_uppercase)
    return nullify_tokens(F.nullif(upper, F.lit("")))


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: ``record_key``, ``newest`` (the row with the greatest load date, batch, file and values) and
    ``loads``, the number of its rows in each load."""
    values = [c for c in rows.columns if c not in LINEAGE_COLUMNS]
    load = F.concat_ws("/", "_load_date", "_batch_id").alias("load")
    per_load = (rows.select(record_key(key).alias("record_key"), load, F.struct(*NEWEST_BY, *values).alias("row"))
                .filter("record_key IS NOT NULL").groupBy("record_key", "load")
                .agg(F.max("row").alias("row"), F.count("*").alias("n")))
    return per_load.groupBy("record_key").agg(
        F.max("row").alias("newest"), F.map_from_entries(F.collect_list(F.struct("load", "n"))).alias("loads"))


def set_aside(rows: DataFrame, root: str, table: str, key: str) -> None:
    """Write rows without a key to ``<table>_without_key`` under ``root``; a repeated load replaces its rows."""
    unkeyed = rows.filter(record_key(key).isNull())
    (unkeyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_load_date", "_batch_id").parquet(f"{root}/{table}_without_key"))


def merge_loads(rows: DataFrame, root: str, table: str, key: str, run_id: str) -> DataFrame:
    """Merge whole loads into the current table ``table`` under ``root`` and return it.

    Rows without a key go to ``<table>_without_key``, by load, where a repeated load replaces its rows.
    """
    set_aside(rows, root, table, key)
    new = newest_rows(rows, key)
    held = read_state(rows.sparkSession, f"{root}/{table}", run_id)
    if held is not None:
        old = held.select("record_key", F.struct(*[F.col(f"`{f.name}`") for f in new.schema["newest"].dataType])
                          .alias("old"), F.col("loads").alias("old_loads"))
        none = F.create_map().cast("map<string,bigint>")
        new = new.join(old, "record_key", "full").select(
            "record_key", F.greatest("newest", "old").alias("newest"),
            F.map_zip_with(F.coalesce("loads", none), F.coalesce("old_loads", none),
                           lambda load, a, b: F.greatest(a, b)).alias("loads"))
    n_rows = F.aggregate(F.map_values("loads"), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return write_state(new.select("record_key", "newest.*", n_rows.alias("n_rows"), "loads"), f"{root}/{table}", run_id)
