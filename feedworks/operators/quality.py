"""Data-quality checks over loaded tables.

Every check takes the as-of date and answers even for an empty table.  Checks that compare days
(row counts, null rates, freshness) work from one small *daily profile* per table - one row per
``_load_date`` with its row count and missing counts - built by a single partial/final
aggregate, so a table is scanned once however many of those checks run, and a 90-day history
costs the same scan as one day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.amounts import (abs_above, is_negative, is_uncastable, numeric_text,
                                         rounded_ratio)
from feedworks.functions.dates import iso_date


def _date(d: str | dt.date) -> Column:
    return F.lit(str(d)).cast("date")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def daily_profile(df: DataFrame, null_cols: list[str] = ()) -> DataFrame:
    """One row per load date: ``_load_date, n_rows`` and ``miss_<col>`` for ``null_cols``."""
    aggs = [F.count("*").alias("n_rows")]
    aggs += [F.count_if(_missing(c)).alias(f"miss_{c}") for c in null_cols]
    return df.groupBy("_load_date").agg(*aggs)


def row_count_verdict(today: Column, baseline: Column, max_dev: int) -> tuple[Column, Column]:
    """(deviation, status) of the row-count rule."""
    deviation = F.when(baseline > 0,
                       F.floor(F.abs(today - baseline) * 100 / baseline)).cast("bigint")
    status = (F.when((baseline == 0) & (today == 0), "WARN")
               .when(baseline == 0, "PASS")
               .when(deviation <= max_dev, "PASS")
               .when(today == 0, "FAIL").otherwise("WARN"))
    return deviation, status


def check_row_count(df: DataFrame, as_of: str | dt.date, days: int = 7,
                    max_dev: int = 20, table_name: str = "") -> DataFrame:
    """Today's row count against the rounded mean of the previous ``days`` days that have rows.

    Deviation is abs(today - baseline) * 100 divided by baseline, truncated.
    """
    a = _date(as_of)
    window = df.filter(F.col("_load_date").between(F.date_sub(a, days), a))
    prof = daily_profile(window)
    agg = prof.agg(
        F.coalesce(F.sum(F.when(F.col("_load_date") == a, F.col("n_rows"))), F.lit(0))
         .alias("today"),
        F.sum(F.when(F.col("_load_date") < a, F.col("n_rows"))).alias("_sum"),
        F.count_if(F.col("_load_date") < a).alias("_days"))
    baseline = F.coalesce(rounded_ratio(F.col("_sum"), F.col("_days"), 0), F.lit(0)) \
        .cast("bigint")
    out = agg.select(F.lit(table_name).alias("table_name"),
                     F.col("today").cast("bigint").alias("today"), baseline.alias("baseline"))
    deviation, status = row_count_verdict(F.col("today"), F.col("baseline"), max_dev)
    return out.select("table_name", "today", "baseline", deviation.alias("deviation"),
                      status.alias("status"))


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per date in [start, end]."""
    return spark.range(1).select(F.explode(F.sequence(_date(start), _date(end))).alias("day"))


def row_count_history(df: DataFrame, start: str | dt.date, end: str | dt.date, days: int = 7,
                      max_dev: int = 20, table_name: str = "") -> DataFrame:
    """The row-count verdict for every date in [start, end], from one daily profile.

    The trailing mean uses a rows frame over a gap-free date spine, so each date sees exactly
    the ``days`` previous dates; dates without rows are left out of the mean.
    """
    spark = df.sparkSession
    first = F.date_sub(_date(start), days)
    prof = daily_profile(df.filter(F.col("_load_date").between(first, _date(end))))
    spine = date_spine(spark, (dt.date.fromisoformat(str(start)) - dt.timedelta(days=days)), end)
    s = spine.join(prof, spine.day == prof._load_date, "left").select(
        "day", F.coalesce("n_rows", F.lit(0)).alias("n"))
    w = Window.orderBy("day").rowsBetween(-days, -1)
    hist = s.select("day", "n",
                    F.sum(F.when(F.col("n") > 0, F.col("n"))).over(w).alias("_sum"),
                    F.count(F.when(F.col("n") > 0, 1)).over(w).alias("_days"))
    baseline = F.coalesce(rounded_ratio(F.col("_sum"), F.col("_days"), 0), F.lit(0)) \
        .cast("bigint")
    out = hist.filter(F.col("day") >= _date(start)).select(
        F.lit(table_name).alias("table_name"), F.col("day").alias("check_date"),
        F.col("n").cast("bigint").alias("today"), baseline.alias("baseline"))
    deviation, status = row_count_verdict(F.col("today"), F.col("baseline"), max_dev)
    return out.select("table_name", "check_date", "today", "baseline",
                      deviation.alias("deviation"), status.alias("status"))


def null_rate_verdict(null_pct: Column, rows: Column, limit: Column, strict: bool) -> Column:
    measured = null_pct if strict else F.floor(null_pct)
    return F.when((rows == 0) | rows.isNull(), "PASS").when(measured > limit, "FAIL") \
        .otherwise("PASS")


def check_null_rate(df: DataFrame, as_of: str | dt.date, limits: dict[str, int],
                    strict: bool = False, table_name: str = "") -> DataFrame:
    """Per column: percentage of today's rows that are NULL or empty (two places, half up),
    FAIL when it exceeds the limit - truncated first unless ``strict``; no rows passes."""
    cols = list(limits)
    today = df.filter(F.col("_load_date") == _date(as_of))
    agg = today.agg(F.count("*").alias("n_rows"),
                    *[F.count_if(_missing(c)).alias(f"miss_{c}") for c in cols])
    return _null_rate_rows(agg, limits, strict, table_name)


def _null_rate_rows(agg: DataFrame, limits: dict[str, int], strict: bool, table_name: str,
                    keep: list[str] = ()) -> DataFrame:
    cols = list(limits)
    stack = "stack({n}, {items}) as (column_name, missing, limit_pct)".format(
        n=len(cols), items=", ".join(f"'{c}', miss_{c}, {int(limits[c])}" for c in cols))
    long = agg.selectExpr(*keep, "n_rows", stack)
    pct = rounded_ratio(F.col("missing") * 100, F.col("n_rows"), 2)
    return long.select(F.lit(table_name).alias("table_name"), "column_name", *keep,
                       pct.cast("double").alias("null_pct"),
                       F.col("limit_pct").cast("int").alias("limit_pct"),
                       null_rate_verdict(pct, F.col("n_rows"), F.col("limit_pct"), strict)
                       .alias("status"))


def null_rate_history(df: DataFrame, start: str | dt.date, end: str | dt.date,
                      limits: dict[str, int], strict: bool = False,
                      table_name: str = "") -> DataFrame:
    """The null-rate verdict of every rule for every date in [start, end], from one profile."""
    spark = df.sparkSession
    cols = list(limits)
    prof = daily_profile(df.filter(F.col("_load_date").between(_date(start), _date(end))), cols)
    spine = date_spine(spark, start, end)
    filled = spine.join(prof, spine.day == prof._load_date, "left").select(
        F.col("day").alias("check_date"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        *[F.coalesce(f"miss_{c}", F.lit(0)).alias(f"miss_{c}") for c in cols])
    return _null_rate_rows(filled, limits, strict, table_name, keep=["check_date"]).select(
        "table_name", "column_name", "check_date", "null_pct", "limit_pct", "status")


def check_duplicates(df: DataFrame, as_of: str | dt.date, key: str,
                     table_name: str = "") -> DataFrame:
    """Number of distinct key values (NULL is one value) seen in more than one of today's rows;
    WARN when any.  The count per key is combined map-side, so a hot key costs one row per
    task in the shuffle."""
    today = df.filter(F.col("_load_date") == _date(as_of))
    dups = today.groupBy(key).count().filter(F.col("count") > 1)
    agg = dups.agg(F.count("*").alias("dup_keys"))
    return agg.select(F.lit(table_name).alias("table_name"),
                      F.col("dup_keys").cast("bigint"),
                      F.when(F.col("dup_keys") > 0, "WARN").otherwise("PASS").alias("status"))


def check_freshness(df: DataFrame, as_of: str | dt.date, table_name: str = "") -> DataFrame:
    """PASS when today has rows; else WARN with the latest load date, or 'never'."""
    a = _date(as_of)
    agg = df.agg(F.count_if(F.col("_load_date") == a).alias("_today"),
                 F.max("_load_date").alias("last_load"))
    status = F.when(F.col("_today") > 0, "PASS").otherwise("WARN")
    details = (F.when(F.col("_today") > 0, F.lit(None).cast("string"))
                .when(F.col("last_load").isNull(), "never")
                .otherwise(F.col("last_load").cast("string")))
    return agg.select(F.lit(table_name).alias("table_name"), status.alias("status"),
                      "last_load", details.alias("details"))


def check_negative_amounts(df: DataFrame, as_of: str | dt.date,
                           col: str = "total_amount") -> DataFrame:
    """Count of today's numeric amounts below zero (exact) and of uncastable ones."""
    today = df.filter(F.col("_load_date") == _date(as_of))
    num = numeric_text(col)
    agg = today.agg(F.count_if(num.isNotNull() & is_negative(num)).alias("n_negative"),
                    F.count_if(is_uncastable(col)).alias("n_uncastable"))
    return agg.select(F.col("n_negative").cast("bigint"), F.col("n_uncastable").cast("bigint"),
                      F.when(F.col("n_negative") > 0, "WARN").otherwise("PASS").alias("status"))


def check_future_dates(df: DataFrame, as_of: str | dt.date, col: str = "ship_date") -> DataFrame:
    """Count of today's rows whose ISO date is after ``as_of``."""
    a = _date(as_of)
    today = df.filter(F.col("_load_date") == a)
    agg = today.agg(F.count_if(iso_date(col) > a).alias("n_future"))
    return agg.select(F.col("n_future").cast("bigint"),
                      F.when(F.col("n_future") > 0, "WARN").otherwise("PASS").alias("status"))


def check_amount_outliers(df: DataFrame, as_of: str | dt.date, col: str = "amount",
                          limit: int = 1_000_000) -> DataFrame:
    """Count of today's numeric amounts whose absolute value is strictly above ``limit``."""
    today = df.filter(F.col("_load_date") == _date(as_of))
    num = numeric_text(col)
    agg = today.agg(F.count_if(num.isNotNull() & abs_above(num, limit)).alias("n_outliers"))
    return agg.select(F.col("n_outliers").cast("bigint"),
                      F.when(F.col("n_outliers") > 0, "WARN").otherwise("PASS").alias("status"))
