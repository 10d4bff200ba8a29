"""Standard cleaning and vendor repairs of delimited feeds.

Both are chains of narrow projections and filters, so a feed is cleaned in the same stage that
reads it (no shuffle beyond the per-file header join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.amounts import accounting_negative, strip_currency, strip_thousands
from feedworks.functions.csv import trim_trailing_delimiters
from feedworks.functions.dates import normalize_us_date, parse_date_multi
from feedworks.functions.text import (base_name, is_blank_row, normalize_phone, nullify_tokens,
                                      strip_bom_crlf, transliterate_ascii, trim_ws)
from feedworks.sources.delimited import bind_columns, records


def add_lineage(df: DataFrame, load_date: str | dt.date, path_col: str = "file_path") -> DataFrame:
    """Append ``_load_date`` and the file's base name as ``_source_file``."""
    return df.withColumn("_load_date", F.lit(str(load_date)).cast("date")) \
             .withColumn("_source_file", base_name(path_col))


def _stage(df: DataFrame, fns: dict[str, object]) -> DataFrame:
    """One projection applying ``fns[column]`` to the named columns; others pass through."""
    return df.select(*[fns[c](F.col(c)).alias(c) if c in fns else F.col(c) for c in df.columns])


def clean_fields(wide: DataFrame, columns: list[str], date_cols: list[str] = (),
                 phone_cols: list[str] = ()) -> DataFrame:
    """Field-level standard cleaning: trimming, US dates, phones, then null tokens.

    Each step is one projection over all its columns.
    """
    out = _stage(wide, {c: trim_ws for c in columns})
    step: dict[str, object] = {c: normalize_us_date for c in date_cols}
    step.update({c: normalize_phone for c in phone_cols})
    if step:
        out = _stage(out, step)
    return _stage(out, {c: nullify_tokens for c in columns})


def clean_feed(lines: DataFrame, columns: list[str], load_date: str | dt.date,
               date_cols: list[str] = (), phone_cols: list[str] = (), sep: str = ",") -> DataFrame:
    """Standard cleaning of a headed delimited feed held as lines.

    BOM and CR, blank and separator-only rows, trimming of every field, US dates, phones,
    null tokens, lineage - in that order.  One row per kept data line with ``columns`` as text.
    """
    cleaned = lines.withColumn("line", strip_bom_crlf("line", "line_no"))
    recs = records(cleaned, sep, keep=~is_blank_row("line", sep), prepared=True)
    wide = bind_columns(recs, columns)
    return add_lineage(clean_fields(wide, columns, date_cols, phone_cols), load_date)


def repair_lines(lines: DataFrame, width: int | None) -> DataFrame:
    """Line-level vendor repairs: BOM on any line, CR, surplus trailing separators, and later
    lines repeating the header."""
    fixed = lines.withColumn("line", strip_bom_crlf("line", mode="repair"))
    if width is not None:
        fixed = fixed.withColumn("line", trim_trailing_delimiters("line", width))
    return drop_repeated_headers(fixed)


def drop_repeated_headers(lines: DataFrame) -> DataFrame:
    """Drop lines after the first that equal their file's first line exactly."""
    first = lines.filter(F.col("line_no") == 1).select("file_path", F.col("line").alias("_hdr"))
    return (lines.join(first, "file_path", "left")
                 .filter((F.col("line_no") == 1) | F.col("_hdr").isNull()
                         | (F.col("line") != F.col("_hdr")))
                 .drop("_hdr"))


def repair_fields(wide: DataFrame, amount_cols: list[str] = (), date_cols: list[str] = (),
                  transliterate: list[str] = ()) -> DataFrame:
    """Field-level vendor repairs: currency symbols, accounting negatives and thousands
    separators on amounts; several date formats; optional ASCII folding."""
    step: dict[str, object] = {
        c: (lambda v: strip_thousands(accounting_negative(strip_currency(v)))) for c in amount_cols}
    step.update({c: parse_date_multi for c in date_cols})
    out = _stage(wide, step) if step else wide
    return _stage(out, {c: transliterate_ascii for c in transliterate}) if transliterate else out


def repair_feed(lines: DataFrame, columns: list[str], width: int | None,
                amount_cols: list[str] = (), date_cols: list[str] = (),
                transliterate: list[str] = (), sep: str = ",") -> DataFrame:
    """Vendor repairs of a headed delimited feed held as lines.

    On lines: BOM and CR (any line), trailing separators beyond ``width``, repeated headers.
    On fields: currency symbols, accounting negatives and thousands separators on
    ``amount_cols``; several date formats on ``date_cols``; optional ASCII folding; then blank
    rows are dropped.  One row per kept data line with ``columns`` as text.
    """
    fixed = repair_lines(lines, width)
    recs = records(fixed, sep, keep=~is_blank_row("line", sep), prepared=True)
    return repair_fields(bind_columns(recs, columns), amount_cols, date_cols, transliterate)
