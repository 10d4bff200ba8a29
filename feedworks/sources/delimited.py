"""Headed delimited files held as lines ``(file_path, line_no, line)``.

Each file's line 1 is its header; later lines are bound to the header's names, so files whose
columns come in different orders load alike.  Splitting is quote-aware and runs JVM-side.  The
header of every file is joined back to its lines on ``file_path``: one small row per file, which
Spark broadcasts when its measured size allows and otherwise sort-merges (AQE splits a hot file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.csv import split_fields
from feedworks.functions.text import is_blank, strip_bom_crlf


def csv_lines(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Lines of files whose name ends with ``suffix``."""
    return lines.filter(F.col("file_path").endswith(suffix))


def with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose base name starts with ``prefix``."""
    return lines.filter(F.substring_index("file_path", "/", -1).startswith(prefix))


def headers(lines: DataFrame, sep: str = ",") -> DataFrame:
    """One row per file: ``file_path`` and its header names (line 1, without BOM and CR)."""
    first = lines.filter(F.col("line_no") == 1)
    return first.select("file_path",
                        split_fields(strip_bom_crlf("line", "line_no"), sep).alias("header"))


def records(lines: DataFrame, sep: str = ",", keep: Column | None = None,
            prepared: bool = False) -> DataFrame:
    """Data lines with their file's header: ``file_path, line_no, header, values``.

    Every line after the first that is not blank is a record.  ``keep`` is an extra filter on
    the (cleaned) ``line``.  With ``prepared`` the lines are already free of BOM and CR.
    """
    cleaned = lines if prepared else lines.withColumn("line", strip_bom_crlf("line", "line_no"))
    data = cleaned.filter((F.col("line_no") > 1) & ~is_blank("line"))
    if keep is not None:
        data = data.filter(keep)
    data = data.select("file_path", "line_no", split_fields("line", sep).alias("values"))
    hdr = cleaned.filter(F.col("line_no") == 1).select(
        "file_path", split_fields("line", sep).alias("header"))
    return data.join(hdr, "file_path")


def long_form(recs: DataFrame) -> DataFrame:
    """One row per (file, line, header column): missing trailing fields are NULL, surplus ones
    are dropped."""
    return (recs.select("file_path", "line_no", "values",
                        F.posexplode("header").alias("pos", "column_name"))
                .select("file_path", "line_no", "column_name",
                        F.get("values", F.col("pos")).alias("value")))


def bind_columns(recs: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Wide form: one string column per name in ``columns``, taken from the header position of
    that name (first occurrence); names absent from the header are NULL."""
    keep = keep if keep is not None else ["file_path", "line_no"]
    cols = [F.get("values", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c)
            for c in columns]
    return recs.select(*keep, *cols)
