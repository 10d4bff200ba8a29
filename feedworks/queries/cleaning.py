"""Cleaning and repair steps over the waiting drop files and loaded text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions import amounts, dates, text
from feedworks.functions.csv import trim_trailing_delimiters as _trim_trailing
from feedworks.operators.clean import add_lineage as _add_lineage
from feedworks.operators.clean import clean_feed, drop_repeated_headers as _drop_headers
from feedworks.operators.clean import repair_feed
from feedworks.operators.validate import declared_width
from feedworks.sources.delimited import csv_lines, with_prefix
from feedworks.sources.tables import read_table
from feedworks.specs import DECLARED_WIDTHS, ORDER_COLUMNS


def _distinct_values(df: DataFrame, col: str, fn) -> DataFrame:
    vals = df.select(F.col(col).alias("value")).distinct()
    return vals.select("value", fn(F.col("value")).alias("_r"))


def _distinct_by_column(df: DataFrame, cols: list[str], fn, out: str) -> DataFrame:
    stack = "stack({n}, {items}) as (column_name, value)".format(
        n=len(cols), items=", ".join(f"'{c}', `{c}`" for c in cols))
    vals = df.selectExpr(stack).distinct()
    return vals.select("column_name", "value", fn(F.col("value")).alias(out))


def strip_bom_crlf(spark: SparkSession, root: str, mode: str = "clean") -> DataFrame:
    """Raw lines without one trailing CR and one leading BOM (line 1, or any line to repair)."""
    lines = read_table(spark, root, "drop_lines")
    return lines.select("file_path", "line_no",
                        text.strip_bom_crlf("line", "line_no", mode).alias("clean_line"))


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV lines that hold something besides white space and commas (CR removed first)."""
    lines = csv_lines(read_table(spark, root, "drop_lines"))
    no_cr = F.regexp_replace("line", r"\r\z", "")
    return (lines.filter(~text.is_blank_row(no_cr))
                 .select("file_path", "line_no", "line"))


def trim_fields(spark: SparkSession, root: str,
                columns: tuple[str, ...] = ("customer_id", "customer_name", "status")) -> DataFrame:
    """Distinct values of text columns with surrounding spaces, tabs, CR and LF removed."""
    return _distinct_by_column(read_table(spark, root, "wh_orders"), list(columns),
                               text.trim_ws, "trimmed")


def normalize_us_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order dates with whole-cell M/D/YYYY rewritten as ISO."""
    df = _distinct_values(read_table(spark, root, "wh_orders"), "order_date",
                          dates.normalize_us_date)
    return df.withColumnRenamed("_r", "normalized")


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Distinct phone values with US ten-digit numbers rewritten as +1 and ten digits."""
    df = _distinct_values(read_table(spark, root, "wh_orders"), "phone", text.normalize_phone)
    return df.withColumnRenamed("_r", "normalized")


def nullify_tokens(spark: SparkSession, root: str,
                   columns: tuple[str, ...] = ("customer_name", "order_date", "payment_method")
                   ) -> DataFrame:
    """Distinct values of text columns with whole-cell null tokens turned into NULL."""
    return _distinct_by_column(read_table(spark, root, "wh_orders"), list(columns),
                               text.nullify_tokens, "result")


def add_lineage(spark: SparkSession, root: str, load_date: str = "2024-03-31") -> DataFrame:
    """Every raw line with the load date and its file's base name attached."""
    lines = read_table(spark, root, "drop_lines").select("file_path", "line_no")
    return _add_lineage(lines, load_date)


def drop_repeated_headers(spark: SparkSession, root: str) -> DataFrame:
    """CSV lines without later repeats of their file's header; every line is compared without
    its trailing CR and a leading BOM."""
    lines = csv_lines(read_table(spark, root, "drop_lines"))
    cleaned = lines.withColumn("line", text.strip_bom_crlf("line", mode="repair"))
    return _drop_headers(cleaned).select("file_path", "line_no")


def strip_currency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transaction amounts without currency symbols."""
    df = _distinct_values(read_table(spark, root, "wh_transactions"), "amount",
                          amounts.strip_currency)
    return df.withColumnRenamed("_r", "result")


def accounting_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order totals with bracketed amounts rewritten as negatives."""
    df = _distinct_values(read_table(spark, root, "wh_orders"), "total_amount",
                          amounts.accounting_negative)
    return df.withColumnRenamed("_r", "result")


def strip_thousands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unit prices without thousands separators."""
    df = _distinct_values(read_table(spark, root, "wh_orders"), "unit_price",
                          amounts.strip_thousands)
    return df.withColumnRenamed("_r", "result")


def parse_dates_multi(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shipment dates converted from the first matching vendor format to ISO."""
    df = _distinct_values(read_table(spark, root, "wh_shipments"), "ship_date",
                          dates.parse_date_multi)
    return df.withColumnRenamed("_r", "result")


def transliterate_ascii(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer names folded to ASCII."""
    df = _distinct_values(read_table(spark, root, "wh_orders"), "customer_name",
                          text.transliterate_ascii)
    return df.withColumnRenamed("_r", "result")


def trim_trailing_delimiters(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files with a declared width, without surplus trailing commas."""
    lines = csv_lines(read_table(spark, root, "drop_lines"))
    width = declared_width("file_path", DECLARED_WIDTHS)
    no_cr = F.regexp_replace("line", r"\r\z", "")
    return (lines.withColumn("_w", width).filter(F.col("_w").isNotNull())
                 .select("file_path", "line_no",
                         _trim_trailing(no_cr, F.col("_w")).alias("fixed_line")))


ORDER_DATES = ["order_date", "ship_date"]


def order_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the waiting vendor-a order CSV files."""
    lines = read_table(spark, root, "drop_lines")
    return csv_lines(with_prefix(lines, "vendor-a_orders_"))


def clean_order_feed(spark: SparkSession, root: str, load_date: str = "2024-03-31") -> DataFrame:
    """Standard cleaning of the waiting order CSV files into the 15 order columns."""
    return clean_feed(order_feed_lines(spark, root), ORDER_COLUMNS, load_date,
                      date_cols=ORDER_DATES, phone_cols=["phone"])


def repair_vendor_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vendor repairs of the waiting order CSV files."""
    out = repair_feed(order_feed_lines(spark, root), ORDER_COLUMNS,
                      DECLARED_WIDTHS["vendor-a_orders_"],
                      amount_cols=["unit_price", "total_amount"], date_cols=ORDER_DATES)
    return out.select("file_path", "line_no", "order_id", "customer_id", "unit_price",
                      "total_amount", "order_date", "ship_date", "notes")
