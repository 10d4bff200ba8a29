"""The quality suite for many dates at once, for trend review and for testing its alerts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.amounts import abs_above, is_negative, numeric_text, rounded_ratio
from feedworks.functions.dates import iso_date
from feedworks.operators import quality as q
from feedworks.plans.monitors import send
from feedworks.specs import (AMOUNT_OUTLIER_LIMIT, BUSINESS_RULES, KEY_COLUMNS, NULL_RATE_RULES, SUITE_CHANNELS,
                             WAREHOUSE_TABLES)


def _breaks(rule: str, column: str) -> Column:
    """Whether a row breaks a business rule on its own load date."""
    number = numeric_text(column)
    tests = {"negative_amounts": lambda: number.isNotNull() & is_negative(number),
             "future_ship_dates": lambda: iso_date(column) > F.col("_load_date"),
             "amount_outliers": lambda: number.isNotNull() & abs_above(number, AMOUNT_OUTLIER_LIMIT)}
    return tests[rule]()


def daily_counts(df: DataFrame | None, table: str, spark: SparkSession) -> DataFrame:
    """Rows, missing values, repeated keys and broken rules of a table per load date, from one pass over it.

    Rows are first counted per date and key, which also tells the keys that repeat.
    """
    if df is None:
        return spark.createDataFrame([], "_load_date date, n bigint")
    counts = {"n": F.count("*")}
    for _, column, _ in (r for r in NULL_RATE_RULES if r[0] == table):
        counts[f"missing_{column}"] = F.count_if(F.col(column).isNull() | (F.col(column) == ""))
    for rule, _, column in (r for r in BUSINESS_RULES if r[1] == table):
        counts[rule] = F.count_if(_breaks(rule, column))
    if table not in KEY_COLUMNS:
        return df.groupBy("_load_date").agg(*[c.alias(name) for name, c in counts.items()])
    keys = df.groupBy("_load_date", F.col(KEY_COLUMNS[table]).alias("key")).agg(
        *[c.alias(name) for name, c in counts.items()])
    return keys.groupBy("_load_date").agg(*[F.sum(name).alias(name) for name in counts],
                                          F.count_if(F.col("n") > 1).alias("repeated"))


def table_checks(df: DataFrame | None, table: str, start: str, end: str, spark: SparkSession, days: int = 7,
                 max_dev: int = 20) -> DataFrame:
    """``check_date, check_name, status`` of all checks of one table for every date from ``start`` to ``end``."""
    first, last = (F.lit(d).cast("date") for d in (start, end))
    spine = spark.range(1).select(F.explode(F.sequence(F.date_sub(first, days), last)).alias("_load_date"))
    counts = daily_counts(df, table, spark)
    daily = spine.join(counts, "_load_date", "left").fillna(0)
    before = Window.orderBy("_load_date").rowsBetween(-days, -1)  # one row per date
    mean = rounded_ratio(F.sum(F.when(F.col("n") > 0, F.col("n"))).over(before),
                         F.count(F.when(F.col("n") > 0, 1)).over(before), 0)
    daily = daily.withColumn("baseline", F.coalesce(mean, F.lit(0)).cast("bigint")).filter(F.col("_load_date") >= first)

    def warn_if(bad: Column) -> Column:
        return F.when(bad, "WARN").otherwise("PASS")

    checks = {f"row_count:{table}": q.row_count_verdict(F.col("n"), F.col("baseline"), max_dev)[1]}
    for _, column, limit in (r for r in NULL_RATE_RULES if r[0] == table):
        known = F.col(f"missing_{column}") if df is not None else F.lit(0)
        checks[f"null_rate:{table}.{column}"] = q.null_rate_verdict(
            rounded_ratio(known * 100, F.col("n"), 2), F.col("n"), F.lit(limit), False)
    if table in KEY_COLUMNS:
        checks[f"duplicates:{table}.{KEY_COLUMNS[table]}"] = warn_if(F.col("repeated") > 0 if df is not None else F.lit(False))
        checks[f"freshness:{table}"] = warn_if(F.col("n") == 0)
    for rule, *_ in (r for r in BUSINESS_RULES if r[1] == table):
        checks[f"biz_rule:{rule}"] = warn_if(F.col(rule) > 0 if df is not None else F.lit(False))
    return daily.select(F.col("_load_date").alias("check_date"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), status.alias("status")) for name, status in checks.items()])))


def quality_backtest(tables: dict[str, DataFrame | None], start: str, end: str, folder: str,
                     spark: SparkSession) -> DataFrame:
    """Counts, verdict and notification of the suite for every date from ``start`` to ``end``.

    The results of all checks go to ``check_results`` under ``folder``, by date, and one notification per date to
    ``outbox``.  Both hold what the last run found, so running a period again sends nothing twice.
    """
    found = reduce(DataFrame.unionByName, [table_checks(tables.get(t), t, start, end, spark) for t in WAREHOUSE_TABLES])
    path = f"{folder}/check_results/{start}_{end}"
    found.write.mode("overwrite").parquet(path)
    status = F.col("status")
    days = spark.read.parquet(path).groupBy("check_date").agg(
        *[F.count_if(status == s).alias(f"n_{s.lower()}") for s in ("PASS", "WARN", "FAIL")])
    verdict = F.when(F.col("n_fail") > 0, 1).when(F.col("n_warn") > 0, 2).otherwise(0)
    days = days.withColumn("verdict", verdict.cast("int")).withColumn(
        "severity", F.when(F.col("verdict") == 1, "CRITICAL").when(F.col("verdict") == 2, "WARNING"))
    send(days.filter("severity IS NOT NULL").select(F.concat(F.lit("dq_"), F.col("check_date").cast("string"))
                                                   .alias("alert_key"), F.col("check_date").cast("timestamp").alias("ts"),
                                                   "severity"), f"{folder}/outbox", f"{start}_{end}", SUITE_CHANNELS)
    channels = F.create_map(*[F.lit(x) for name, to in SUITE_CHANNELS.items() for x in (name, ",".join(to))])
    return days.withColumn("channels", F.try_element_at(channels, F.col("severity")))
