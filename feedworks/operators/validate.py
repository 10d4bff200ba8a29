"""File validation: profiles of waiting files, CSV shape, and whole-file verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.csv import field_count
from feedworks.functions.text import base_name, is_blank, strip_bom_crlf
from feedworks.specs import DECLARED_WIDTHS


def declared_width(path_col: str = "file_path", widths: dict[str, int] = DECLARED_WIDTHS):
    """Declared field count of a file from its name prefix, NULL when none is declared."""
    name = base_name(path_col)
    out = F.lit(None).cast("int")
    for prefix, width in reversed(list(widths.items())):
        out = F.when(name.startswith(prefix), F.lit(width)).otherwise(out)
    return out


def validate_csv_shape(lines: DataFrame, widths: dict[str, int] = DECLARED_WIDTHS,
                       sep: str = ",") -> DataFrame:
    """One row per file: header width, status (BAD_HEADER, RAGGED or OK), the number of rows
    whose field count differs from the header's and the first such line.

    Counting is quote-aware after BOM and CR removal; blank lines are not rows.  The lines are read
    once and aggregated per file and field count, so a large file is checked by many tasks; what
    is left is a few rows per file.
    """
    cleaned = lines.select("file_path", "line_no", strip_bom_crlf("line", "line_no").alias("line"))
    n = field_count("line", sep).cast("int")
    is_row = (F.col("line_no") > 1) & ~is_blank("line")
    widths_seen = (cleaned.groupBy("file_path", n.alias("n"))
                          .agg(F.count_if(F.col("line_no") == 1).alias("headers"), F.count_if(is_row).alias("rows"),
                               F.min(F.when(is_row, F.col("line_no"))).alias("first")))
    files = widths_seen.groupBy("file_path").agg(
        F.max(F.when(F.col("headers") > 0, F.col("n"))).alias("header_cols"),
        F.collect_list(F.struct("n", "rows", "first")).alias("seen"))
    bad = F.filter("seen", lambda s: s["n"] != F.col("header_cols"))
    declared = declared_width("file_path", widths)
    status = (F.when(declared != F.col("header_cols"), "BAD_HEADER")
               .when(F.col("n_bad_rows") > 0, "RAGGED").otherwise("OK"))
    return (files.withColumn("n_bad_rows", F.coalesce(
                     F.aggregate(bad, F.lit(0).cast("bigint"), lambda total, s: total + s["rows"]), F.lit(0)))
                 .withColumn("first_bad_line", F.array_min(F.transform(bad, lambda s: s["first"])))
                 .select("file_path", "header_cols", status.alias("status"), "n_bad_rows", "first_bad_line"))


def profile_files(lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """One row per waiting file: line count, data rows (minus the header of a .csv file),
    listed size and an empty flag (zero bytes or no data rows).

    ``listing`` holds ``path, size_bytes``; paths may appear on only one side.
    """
    counts = lines.groupBy(F.col("file_path").alias("path")).agg(F.count("*").alias("n_lines"))
    if listing is None:
        both = counts.withColumn("size_bytes", F.lit(None).cast("bigint"))
    else:
        both = counts.join(listing.select("path", "size_bytes"), "path", "full")
    n = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    data_rows = F.when(F.col("path").endswith(".csv") & (n > 0), n - 1).otherwise(n)
    return both.select("path", n.alias("n_lines"), data_rows.alias("n_data_rows"),
                       "size_bytes",
                       ((F.coalesce(F.col("size_bytes"), F.lit(-1)) == 0) | (data_rows == 0))
                       .alias("empty"))
