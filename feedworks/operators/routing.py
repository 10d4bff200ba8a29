"""Routing of files to warehouse tables and quarantine of whole files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import base_name
from feedworks.specs import ROUTES


def route_expr(path_col: str | Column, routes: list[tuple[str, str]] = ROUTES,
               override: str | None = None) -> Column:
    """Target table of a path: ``override`` when given, else the first route whose prefix the
    base name starts with (case-sensitive), else NULL."""
    if override is not None:
        return F.lit(override)
    name = base_name(path_col)
    out = F.lit(None).cast("string")
    for prefix, table in reversed(routes):
        out = F.when(name.startswith(prefix), F.lit(table)).otherwise(out)
    return out


def route_by_filename(files: DataFrame, path_col: str = "path",
                      routes: list[tuple[str, str]] = ROUTES,
                      override: str | None = None) -> DataFrame:
    """One row per file with its target table and whether it is routed."""
    t = route_expr(path_col, routes, override)
    return files.select(F.col(path_col).alias("path"), t.alias("target_table"),
                        t.isNotNull().alias("routed"))


def quarantine(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Mark every line accepted or quarantined by its file's verdict.

    ``verdicts`` holds one row per file (``file_path, status``, status OK for a good file).
    Lines of a file move together; the reason is NULL for accepted lines, else the status.
    """
    v = verdicts.select("file_path", F.col("status").alias("_status"))
    out = lines.join(v, "file_path", "left")
    ok = F.coalesce(F.col("_status"), F.lit("MISSING")) == "OK"
    return out.withColumn("accepted", ok).withColumn(
        "reason", F.when(~ok, F.coalesce(F.col("_status"), F.lit("MISSING")))).drop("_status")


def csv_verdicts(shape: DataFrame, routes: list[tuple[str, str]] = ROUTES) -> DataFrame:
    """Per CSV file: UNROUTED when no route matches, else its shape status."""
    t = route_expr("file_path", routes)
    return shape.select("file_path",
                        F.when(t.isNull(), F.lit("UNROUTED")).otherwise(F.col("status"))
                        .alias("status"))


def zone_files(df: DataFrame, zone: str) -> DataFrame:
    """The rows of ``df`` whose file lies in a storage zone."""
    return df.filter(F.col("file_path").startswith(zone + "/"))
