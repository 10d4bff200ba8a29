"""Retry of quarantined files: repair, revalidate, reload what now passes, keep the rest.

One call makes one attempt per file and records it in ``load_audit``.  Reloaded files are
archived and leave the quarantine; the others stay.  A dry run only lists the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.csv import trim_trailing_delimiters
from feedworks.functions.text import strip_bom_crlf
from feedworks.operators.clean import clean_fields, drop_repeated_headers, repair_fields
from feedworks.operators.routing import route_expr
from feedworks.operators.validate import declared_width, validate_csv_shape
from feedworks.operators.warehouse import append_load, archive_inputs
from feedworks.plans.loading import json_table_rows, write_audit
from feedworks.plans.quarantine import quarantined_text, record_retry
from feedworks.functions.text import base_name, is_blank_row
from feedworks.sources.delimited import bind_columns, records
from feedworks.sources.json_docs import split_documents
from feedworks.specs import (AMOUNT_COLUMNS, DATE_COLUMNS, DECLARED_WIDTHS,
                             PHONE_COLUMNS, TABLE_COLUMNS)


def _repaired_lines(lines: DataFrame) -> DataFrame:
    """Line repairs with each file's declared width; blank rows dropped."""
    width = declared_width("file_path", DECLARED_WIDTHS)
    with_w = lines.withColumn("_w", width)
    fixed = (with_w.withColumn("line", strip_bom_crlf("line", mode="repair"))
                   .withColumn("line", trim_trailing_delimiters("line", F.col("_w")))
                   .drop("_w"))
    out = drop_repeated_headers(fixed)
    return out.filter((F.col("line_no") == 1) | ~is_blank_row("line"))


def retry_quarantine(spark: SparkSession, warehouse: str, work: str, load_date: str, batch_id: str,
                     dry_run: bool = False) -> DataFrame:
    """Outcome per file in the quarantine of ``work``: LISTED (dry run), RELOADED or STILL_FAILED, with rows
    appended.  Reloaded files leave the quarantine, whichever run put them there."""
    lines, docs = quarantined_text(spark, work, batch_id)
    result = retry_files(spark, lines, docs, warehouse, work, load_date, batch_id, dry_run)
    if not dry_run:
        record_retry(result, work, batch_id)
    return result


def retry_files(spark: SparkSession, lines: DataFrame, docs: DataFrame, warehouse: str,
                work: str, load_date: str, batch_id: str, dry_run: bool = False) -> DataFrame:
    """One attempt to repair, check and load the given files."""
    paths = lines.select("file_path").union(docs.select("file_path")).distinct()
    if dry_run:
        return paths.select(F.col("file_path").alias("source_file"),
                            F.lit("LISTED").alias("outcome"), F.lit(0).cast("bigint")
                            .alias("n_rows"))
    fixed = _repaired_lines(lines).persist()
    shape = validate_csv_shape(fixed).select("file_path", F.col("status").alias("shape"))
    csv_ok = (shape.withColumn("table_name", route_expr("file_path"))
                   .filter((F.col("shape") == "OK") & F.col("table_name").isNotNull()
                           & F.col("file_path").endswith(".csv"))
                   .withColumn("source", F.lit("lines")))
    split = split_documents(docs).persist()
    json_ok = (split.withColumn("table_name", route_expr("file_path"))
                    .filter(F.col("valid") & F.col("table_name").isNotNull())
                    .select("file_path", "table_name", F.lit("docs").alias("source")))
    ok = csv_ok.select("file_path", "table_name", "source").unionByName(json_ok).persist()
    tables = sorted(r[0] for r in ok.select("table_name").distinct().collect())
    counts, cached = [], []
    for table in tables:
        mine = ok.filter(F.col("table_name") == table)
        cols = TABLE_COLUMNS[table]
        keep_cols = cols + ["file_path", "_load_date", "_source_file"]
        json_files = mine.filter(F.col("source") == "docs").select("file_path")
        recs = (split.join(json_files, "file_path", "left_semi")
                     .select("file_path", F.explode("records").alias("record")))
        documents = json_table_rows(recs, table, load_date)
        csv_files = mine.filter(F.col("source") == "lines").select("file_path")
        tl = fixed.join(csv_files, "file_path", "left_semi")
        lrecs = records(tl, keep=~is_blank_row("line"), prepared=True)
        wide = repair_fields(bind_columns(lrecs, cols), AMOUNT_COLUMNS.get(table, []),
                             DATE_COLUMNS.get(table, []))
        delimited = (clean_fields(wide, cols, DATE_COLUMNS.get(table, []),
                                  PHONE_COLUMNS.get(table, []))
                     .withColumn("_load_date", F.lit(load_date).cast("date"))
                     .withColumn("_source_file", base_name("file_path")))
        rows = delimited.select(*keep_cols).unionByName(documents.select(*keep_cols))
        rows = rows.withColumn("_batch_id", F.lit(batch_id)).persist()
        cached.append(rows)
        append_load(rows.drop("file_path", "line_no"), warehouse, table,
                    columns=cols + ["_source_file"])
        counts.append(rows.groupBy("file_path").agg(F.count("*").alias("n_loaded")))
    loaded = spark.createDataFrame([], "file_path string, n_loaded long")
    for c in counts:
        loaded = loaded.unionByName(c)
    result = (paths.join(ok.select("file_path", F.lit(True).alias("_ok")), "file_path", "left")
                   .join(loaded, "file_path", "left")
                   .select(F.col("file_path").alias("source_file"),
                           F.when(F.col("_ok"), "RELOADED").otherwise("STILL_FAILED")
                            .alias("outcome"),
                           F.when(F.col("_ok"), F.coalesce("n_loaded", F.lit(0)))
                            .otherwise(F.lit(0)).cast("bigint").alias("n_rows")))
    out = f"{work}/retry/batch={batch_id}"
    result.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    reloaded = result.filter(F.col("outcome") == "RELOADED").select(
        F.col("source_file").alias("file_path"))
    archive_inputs(lines.join(reloaded, "file_path", "left_semi"),
                   docs.join(reloaded, "file_path", "left_semi"), work,
                   f"{load_date} 00:00:00", load_date, batch_id)
    write_audit(result.select("source_file", route_expr("source_file").alias("table_name"),
                              F.col("outcome").alias("status"), "n_rows"), work, batch_id, "retry")
    for df in (fixed, split, ok, *cached):
        df.unpersist()
    return result
