"""Quality checks over the loaded warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import quality as q
from feedworks.sources.tables import read_table
from feedworks.specs import AMOUNT_OUTLIER_LIMIT, KEY_COLUMNS, NULL_RATE_RULES

# Loaded tables of a data folder and the warehouse table each one holds.
LOADED_TABLES: dict[str, str] = {
    "wh_orders": "raw_ingest.vendor_a_orders",
    "wh_transactions": "raw_ingest.vendor_b_transactions",
    "wh_shipments": "raw_ingest.vendor_c_shipments",
    "wh_customers": "raw_ingest.customer_data",
}
WAREHOUSE_NAMES = {v: k for k, v in LOADED_TABLES.items()}
HISTORY_START, HISTORY_END = "2024-01-01", "2024-03-31"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _limits_by_table() -> dict[str, dict[str, int]]:
    out: dict[str, dict[str, int]] = {}
    for table, col, limit in NULL_RATE_RULES:
        out.setdefault(WAREHOUSE_NAMES[table], {})[col] = limit
    return out


def check_row_count(spark: SparkSession, root: str, as_of: str = "2024-03-31", days: int = 7,
                    max_dev: int = 20) -> DataFrame:
    """Today's row count of each loaded table against its trailing daily mean."""
    return _union([q.check_row_count(read_table(spark, root, t), as_of, days, max_dev, t)
                   for t in LOADED_TABLES])


def check_null_rate(spark: SparkSession, root: str, as_of: str = "2024-03-31",
                    strict: bool = False) -> DataFrame:
    """Null-or-empty percentage of the default rule columns against their limits."""
    return _union([q.check_null_rate(read_table(spark, root, t), as_of, lim, strict, t)
                   for t, lim in _limits_by_table().items()])


def check_duplicates(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    """Key values seen more than once among today's rows of orders, transactions, shipments."""
    return _union([q.check_duplicates(read_table(spark, root, WAREHOUSE_NAMES[t]), as_of, key,
                                      WAREHOUSE_NAMES[t])
                   for t, key in KEY_COLUMNS.items()])


def check_freshness(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    """Whether orders, transactions and shipments received rows today."""
    return _union([q.check_freshness(read_table(spark, root, WAREHOUSE_NAMES[t]), as_of,
                                     WAREHOUSE_NAMES[t])
                   for t in KEY_COLUMNS])


def check_negative_amounts(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    """Order totals loaded today that are below zero."""
    return q.check_negative_amounts(read_table(spark, root, "wh_orders"), as_of, "total_amount")


def check_future_ship_dates(spark: SparkSession, root: str,
                            as_of: str = "2024-03-31") -> DataFrame:
    """Shipments loaded today whose ship date lies after today."""
    return q.check_future_dates(read_table(spark, root, "wh_shipments"), as_of, "ship_date")


def check_amount_outliers(spark: SparkSession, root: str, as_of: str = "2024-03-31",
                          limit: int = AMOUNT_OUTLIER_LIMIT) -> DataFrame:
    """Transaction amounts loaded today whose absolute value exceeds the limit."""
    return q.check_amount_outliers(read_table(spark, root, "wh_transactions"), as_of, "amount",
                                   limit)


def row_count_history(spark: SparkSession, root: str, start: str = HISTORY_START,
                      end: str = HISTORY_END) -> DataFrame:
    """Row-count verdict of every table for every date of the range."""
    return _union([q.row_count_history(read_table(spark, root, t), start, end, table_name=t)
                   for t in LOADED_TABLES])


def null_rate_history(spark: SparkSession, root: str, start: str = HISTORY_START,
                      end: str = HISTORY_END) -> DataFrame:
    """Null-rate verdict of every default rule for every date of the range."""
    return _union([q.null_rate_history(read_table(spark, root, t), start, end, lim,
                                       table_name=t).drop("limit_pct")
                   for t, lim in _limits_by_table().items()])


def duplicate_keys_across_loads(spark: SparkSession, root: str) -> DataFrame:
    """Order ids loaded on more than one row over the whole history."""
    o = read_table(spark, root, "wh_orders").filter(F.col("order_id").isNotNull())
    return (o.groupBy("order_id")
             .agg(F.count("*").alias("n_rows"),
                  F.countDistinct("_load_date").alias("n_load_dates"),
                  F.min("_load_date").alias("first_load"), F.max("_load_date").alias("last_load"))
             .filter(F.col("n_rows") >= 2)
             .select("order_id", F.col("n_rows").cast("bigint"),
                     F.col("n_load_dates").cast("bigint"), "first_load", "last_load"))


TIMESTAMP_FORMATS = ["yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
                     "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def typed_transaction_view(spark: SparkSession, root: str) -> DataFrame:
    """Loaded transactions with business types: the amount as decimal(18,2) after currency
    signs are removed (NULL when not a plain number), the timestamp parsed from its ISO styles
    as UTC (NULL when none fits)."""
    from feedworks.functions.amounts import numeric_text, strip_currency
    from feedworks.functions.text import strip_white_space
    t = read_table(spark, root, "wh_transactions")
    amount = numeric_text(strip_currency("amount"))
    ts = strip_white_space("timestamp")
    parsed = F.coalesce(*[F.try_to_timestamp(ts, F.lit(f)) for f in TIMESTAMP_FORMATS])
    return t.select("transaction_id", "account_id", "transaction_type",
                    F.when(amount.rlike(r"^-?\d+(?:\.\d{1,2})?\z"),
                           amount.try_cast("decimal(18,2)")).alias("amount"),
                    strip_white_space("currency").alias("currency"), parsed.alias("ts"),
                    "status", "_load_date")


def orphan_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: shipments whose order reference names no loaded order, and all shipments.

    The anti join runs on the distinct order ids (one row per order, so a hot customer adds no
    skew); Spark broadcasts that side only when its measured size allows.
    """
    ships = read_table(spark, root, "wh_shipments")
    orders = (read_table(spark, root, "wh_orders").filter(F.col("order_id").isNotNull())
              .select(F.col("order_id").alias("order_reference")).distinct())
    orphans = ships.filter(F.col("order_reference").isNotNull()).join(
        orders, "order_reference", "left_anti")
    per_day = orphans.groupBy("_load_date").agg(F.count("*").alias("n_orphans"))
    totals = ships.groupBy("_load_date").agg(F.count("*").alias("n_shipments"))
    return (totals.join(per_day, "_load_date", "left")
                  .select("_load_date", "n_shipments",
                          F.coalesce("n_orphans", F.lit(0)).alias("n_orphans")))
