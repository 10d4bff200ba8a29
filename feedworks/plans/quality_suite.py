"""The default quality suite: 24 checks over the six warehouse tables for one load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.amounts import rounded_ratio
from feedworks.operators import quality as q
from feedworks.plans.monitors import send
from feedworks.session import small_table
from feedworks.specs import (AMOUNT_OUTLIER_LIMIT, BUSINESS_RULES, KEY_COLUMNS,
                             NULL_RATE_RULES, SUITE_CHANNELS, WAREHOUSE_TABLES)

RESULT_COLUMNS = ["check_name", "status", "observed", "threshold", "details"]


def _empty_table(spark: SparkSession) -> DataFrame:
    return small_table(spark, [], "_load_date date")


def _result(df: DataFrame, name, status="status", observed=None, threshold=None, details=None):
    def lit_or(c):
        if c is None:
            return F.lit(None).cast("string")
        return c.cast("string") if not isinstance(c, str) else F.col(c).cast("string")
    name_col = F.lit(name) if isinstance(name, str) else name
    return df.select(name_col.alias("check_name"), F.col(status).alias("status"),
                     lit_or(observed).alias("observed"), lit_or(threshold).alias("threshold"),
                     lit_or(details).alias("details"))


def _rule_counts(rule: str, col: str, as_of: str) -> list:
    """Conditional counts a business rule needs, evaluated inside the daily profile."""
    from feedworks.functions.amounts import abs_above, is_negative, is_uncastable, numeric_text
    from feedworks.functions.dates import iso_date
    if rule == "negative_amounts":
        num = numeric_text(col)
        return [F.count_if(num.isNotNull() & is_negative(num)).alias("r_negative"),
                F.count_if(is_uncastable(col)).alias("r_uncastable")]
    if rule == "future_ship_dates":
        return [F.count_if(iso_date(col) > F.lit(as_of).cast("date")).alias("r_future")]
    if rule == "amount_outliers":
        num = numeric_text(col)
        return [F.count_if(num.isNotNull() & abs_above(num, AMOUNT_OUTLIER_LIMIT))
                .alias("r_outliers")]
    raise ValueError(f"unknown rule {rule!r}")


def quality_suite(tables: dict[str, DataFrame | None], as_of: str, spark: SparkSession,
                  null_rules=NULL_RATE_RULES, keys=KEY_COLUMNS, rules=BUSINESS_RULES,
                  table_order=WAREHOUSE_TABLES, days: int = 7, max_dev: int = 20,
                  cached: list | None = None) -> DataFrame:
    """All checks with verdict columns: one row per check, then ``verdict`` on every row
    (1 if any FAIL, else 2 if any WARN, else 0).  A table given as None has no rows.

    Each table is read by one partition-pruned aggregate over the load dates of the row-count
    window, which yields the row counts, missing counts and business-rule counts together;
    duplicates and freshness add one aggregate each.  The profiles are cached; pass a list as
    ``cached`` to receive them for ``unpersist`` once the results are stored.
    """
    a = F.lit(as_of).cast("date")

    def t(name: str) -> DataFrame:
        df = tables.get(name)
        return df if df is not None else _empty_table(spark)

    profiles: dict[str, DataFrame] = {}
    for name in table_order:
        df = t(name)
        aggs = [F.count("*").alias("n_rows")]
        for table, col, _ in null_rules:
            if table == name and col in df.columns:
                aggs.append(F.count_if(F.col(col).isNull() | (F.col(col) == "")).alias(f"m_{col}"))
        for rule, table, col in rules:
            if table == name and col in df.columns:
                aggs += _rule_counts(rule, col, as_of)
        # At most days + 1 rows: cached so the checks below share one scan of the table.
        profiles[name] = (df.filter(F.col("_load_date").between(F.date_sub(a, days), a))
                            .groupBy("_load_date").agg(*aggs).persist())
        if cached is not None:
            cached.append(profiles[name])

    def today(name: str) -> DataFrame:
        return profiles[name].filter(F.col("_load_date") == a)

    parts: list[DataFrame] = []
    for name in table_order:
        prof = profiles[name]
        agg = prof.agg(
            F.coalesce(F.sum(F.when(F.col("_load_date") == a, F.col("n_rows"))), F.lit(0))
             .cast("bigint").alias("today"),
            F.coalesce(F.round(F.try_divide(
                F.sum(F.when(F.col("_load_date") < a, F.col("n_rows"))).cast("decimal(38,6)"),
                F.count_if(F.col("_load_date") < a).cast("decimal(38,6)")), 0), F.lit(0))
             .cast("bigint").alias("baseline"))
        deviation, status = q.row_count_verdict(F.col("today"), F.col("baseline"), max_dev)
        rc = agg.select("today", "baseline", deviation.alias("deviation"), status.alias("status"))
        parts.append(_result(rc, f"row_count:{name}", observed=F.col("today"),
                             threshold=F.col("baseline"), details=F.col("deviation")))
    for name, col, limit in null_rules:
        df = tables.get(name)
        if df is None or col not in df.columns:
            empty = small_table(spark, [("PASS",)], "status string")
            parts.append(_result(empty, f"null_rate:{name}.{col}", threshold=F.lit(limit)))
            continue
        agg = today(name).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"),
                              F.coalesce(F.sum(f"m_{col}"), F.lit(0)).alias("m"))
        pct = rounded_ratio(F.col("m") * 100, F.col("n"), 2)
        nr = agg.select(pct.cast("double").alias("null_pct"),
                        q.null_rate_verdict(pct, F.col("n"), F.lit(limit), False).alias("status"))
        parts.append(_result(nr, f"null_rate:{name}.{col}", observed=F.col("null_pct"),
                             threshold=F.lit(limit)))
    for name, key in keys.items():
        df = t(name)
        if key not in df.columns:
            df = df.withColumn(key, F.lit(None).cast("string"))
        d = q.check_duplicates(df, as_of, key, name)
        parts.append(_result(d, f"duplicates:{name}.{key}", observed=F.col("dup_keys")))
    for name in keys:
        fr = q.check_freshness(t(name).select("_load_date"), as_of, name)
        parts.append(_result(fr, f"freshness:{name}", observed=F.col("last_load"),
                             details=F.col("details")))
    for rule, name, col in rules:
        cols = {"negative_amounts": ["r_negative", "r_uncastable"],
                "future_ship_dates": ["r_future"], "amount_outliers": ["r_outliers"]}[rule]
        if col in t(name).columns:
            agg = today(name).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols])
        else:
            agg = small_table(spark, [tuple(0 for _ in cols)], ", ".join(f"{c} long" for c in cols))
        hit = F.col(cols[0]) > 0
        r = agg.select(*cols, F.when(hit, "WARN").otherwise("PASS").alias("status"))
        details = (F.concat(F.lit("uncastable="), F.col("r_uncastable"))
                   if rule == "negative_amounts" else None)
        threshold = F.lit(AMOUNT_OUTLIER_LIMIT) if rule == "amount_outliers" else None
        parts.append(_result(r, f"biz_rule:{rule}", observed=F.col(cols[0]),
                             threshold=threshold, details=details))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    whole = Window.partitionBy()
    verdict = (F.when(F.max((F.col("status") == "FAIL").cast("int")).over(whole) == 1, 1)
                .when(F.max((F.col("status") == "WARN").cast("int")).over(whole) == 1, 2)
                .otherwise(0))
    return out.withColumn("verdict", verdict.cast("int"))


def run_quality_suite(tables: dict[str, DataFrame | None], as_of: str, run_id: str,
                      out_root: str, spark: SparkSession) -> DataFrame:
    """Run the suite, write ``check_results`` (with run id and date) and send one notification unless all
    checks pass; a rerun replaces both.  Returns the stored results."""
    cached: list = []
    results = quality_suite(tables, as_of, spark, cached=cached) \
        .withColumn("run_id", F.lit(run_id)).withColumn("check_date", F.lit(as_of).cast("date"))
    path = f"{out_root.rstrip('/')}/check_results"
    (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("check_date", "run_id").parquet(path))
    for df in cached:
        df.unpersist()
    stored = spark.read.parquet(path).filter(
        (F.col("run_id") == run_id) & (F.col("check_date") == F.lit(as_of).cast("date")))
    severity = F.when(F.col("verdict") == 1, "CRITICAL").when(F.col("verdict") == 2, "WARNING")
    alert = (stored.filter("verdict > 0").limit(1)
                   .select(F.concat(F.lit("dq_"), F.col("run_id")).alias("alert_key"),
                           F.lit(as_of).cast("timestamp").alias("ts"), severity.alias("severity")))
    send(alert, f"{out_root.rstrip('/')}/alerts", run_id, SUITE_CHANNELS)
    return stored
