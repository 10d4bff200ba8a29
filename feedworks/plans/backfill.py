"""Backfill: replace the loaded rows of a load-date range from archived inputs.

Each archived file carries its load date in its name (``<prefix>YYYYMMDD...``).  Its lines are
repaired, cleaned and staged first, then appended with each file's own date as ``_load_date``; only
then are the rows that the target dates held before dropped.  Dates without archived input are
never dropped, and a rerun stages and replaces the same rows again, so repeated runs leave the
same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import base_name
from feedworks.operators.clean import clean_fields, repair_feed
from feedworks.operators.warehouse import (append_load, drop_files, loaded_with_files, path_exists,
                                            table_path)
from feedworks.plans.loading import run_concurrently
from feedworks.specs import (AMOUNT_COLUMNS, BACKFILL_SOURCES, DATE_COLUMNS, PHONE_COLUMNS,
                             TABLE_COLUMNS, TABLE_WIDTHS)


def archived_files(lines: DataFrame, sources: dict[str, str] = BACKFILL_SOURCES) -> DataFrame:
    """Per archived delimited file: its target table and the date in its name."""
    name = base_name("file_path")
    table = F.lit(None).cast("string")
    date_txt = F.lit(None).cast("string")
    for prefix, t in reversed(list(sources.items())):
        hit = name.startswith(prefix)
        table = F.when(hit, F.lit(t)).otherwise(table)
        date_txt = F.when(hit, F.regexp_extract(name, "^" + prefix + r"(\d{8})", 1)) \
            .otherwise(date_txt)
    files = lines.filter(F.col("file_path").endswith(".csv")).select("file_path").distinct()
    return (files.select("file_path", table.alias("table_name"),
                         F.try_to_date(date_txt, "yyyyMMdd").alias("load_date"))
                 .filter(F.col("table_name").isNotNull() & F.col("load_date").isNotNull()))


def reload_rows(lines: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Repaired, then cleaned rows of a table's archived files, dated by file."""
    mine = files.filter(F.col("table_name") == table).select("file_path", "load_date")
    tl = lines.join(mine.select("file_path"), "file_path", "left_semi")
    cols = TABLE_COLUMNS[table]
    repaired = repair_feed(tl, cols, TABLE_WIDTHS.get(table),
                           amount_cols=AMOUNT_COLUMNS.get(table, []),
                           date_cols=DATE_COLUMNS.get(table, []))
    cleaned = clean_fields(repaired, cols, DATE_COLUMNS.get(table, []),
                           PHONE_COLUMNS.get(table, []))
    return (cleaned.join(mine, "file_path")
                   .withColumnRenamed("load_date", "_load_date")
                   .withColumn("_source_file", base_name("file_path")))


def backfill(spark: SparkSession, lines: DataFrame, warehouse: str, work: str, start: str,
             end: str, table_filter: str | None = None, names: dict[str, str] | None = None,
             sources: dict[str, str] = BACKFILL_SOURCES) -> DataFrame:
    """Replace ``[start, end]`` of the chosen tables from archived lines.

    ``table_filter`` picks tables whose name (or display name from ``names``) contains it.
    Returns one row per (table, load date) with archived input: rows held before and rows
    loaded.
    """
    names = names or {}
    batch_id = f"BACKFILL_{start.replace('-', '')}_{end.replace('-', '')}"
    files = archived_files(lines, sources).filter(
        F.col("load_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    tables = sorted(set(sources.values()))
    if table_filter:
        tables = [t for t in tables if table_filter in t or table_filter in names.get(t, t)]
    files = files.filter(F.col("table_name").isin(tables)).persist()
    reports: dict[str, DataFrame] = {}

    def replace_table(table: str) -> None:
        staged = f"{work}/staging/{table}"
        rows = reload_rows(lines, files, table).withColumn("_batch_id", F.lit(batch_id))
        (rows.select(*TABLE_COLUMNS[table], "_source_file", "_load_date", "_batch_id")
             .write.mode("overwrite").parquet(staged))
        dates = [r[0] for r in files.filter(F.col("table_name") == table)
                 .select("load_date").distinct().collect()]
        if not dates:
            return
        date_lits = [F.lit(str(d)).cast("date") for d in dates]
        existed = path_exists(spark, table_path(warehouse, table))
        held = f"{work}/deleted/{table}"
        if existed:
            (loaded_with_files(spark, warehouse, table).filter(F.col("_load_date").isin(date_lits))
             .groupBy("_load_date", "_file").agg(F.count("*").alias("n"))
             .write.mode("overwrite").parquet(held))
        staged_df = spark.read.parquet(staged)
        append_load(staged_df, warehouse, table)
        if existed:
            drop_files(spark.read.parquet(held), warehouse, table)
        loaded = staged_df.groupBy("_load_date").agg(F.count("*").alias("rows_loaded"))
        dates_df = files.filter(F.col("table_name") == table).select(
            F.col("load_date").alias("_load_date")).distinct()
        rep = dates_df.join(loaded, "_load_date", "left")
        if existed:
            before = spark.read.parquet(held).groupBy("_load_date").agg(F.sum("n").alias("rows_deleted"))
            rep = rep.join(before, "_load_date", "left")
        else:
            rep = rep.withColumn("rows_deleted", F.lit(0))
        reports[table] = rep.select(F.lit(names.get(table, table)).alias("table_name"),
                                    F.col("_load_date").alias("load_date"),
                                    F.coalesce("rows_deleted", F.lit(0)).cast("bigint")
                                    .alias("rows_deleted"),
                                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
                                    .alias("rows_loaded"))

    # Tables are independent: each is staged and replaced as its own concurrent job.
    run_concurrently([lambda t=t: replace_table(t) for t in tables])
    reports = [reports[t] for t in tables if t in reports]
    files.unpersist()
    if not reports:
        return spark.createDataFrame([], "table_name string, load_date date, rows_deleted bigint, "
                                         "rows_loaded bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    out.write.mode("overwrite").parquet(f"{work}/backfill_report")
    return spark.read.parquet(f"{work}/backfill_report")
