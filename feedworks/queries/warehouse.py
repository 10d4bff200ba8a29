"""Warehouse maintenance: reconciliation, snapshots, restore choice, retention, ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import audit
from feedworks.operators import warehouse as wh
from feedworks.operators.current import merge_loads
from feedworks.operators.fulfilment import check_fulfilment
from feedworks.operators.history import add_loads, versions_of
from feedworks.plans.recovery import recovery_cycle
from feedworks.queries.quality import LOADED_TABLES
from feedworks.session import run_folder
from feedworks.sources.tables import read_table
from feedworks.specs import CURRENT_KEYS


def reconcile_load(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Rows before, loaded and after for the latest batch of the orders table."""
    orders = read_table(spark, root, "wh_orders")
    if batch_id is None:
        batch_id = orders.agg(F.max("_batch_id")).collect()[0][0]
    return wh.reconcile_load(orders, batch_id, "wh_orders")


def snapshot_warehouse(spark: SparkSession, root: str, mode: str = "full",
                       as_of: str = "2024-03-31") -> DataFrame:
    """Compressed copies of the loaded tables with a manifest of counts and checksums."""
    out = run_folder(spark, "snapshot_warehouse")
    tables = {name: read_table(spark, root, name) for name in LOADED_TABLES}
    wh.snapshot_tables(tables, out, mode, as_of)
    return spark.read.parquet(f"{out}/{mode}_{as_of}/_manifest")


def restore_latest_snapshot(spark: SparkSession, root: str, which: str | None = None,
                            keep: int = 20) -> DataFrame:
    """The newest snapshots of each kind, ranked, with the one to restore marked."""
    return wh.snapshot_ranking(read_table(spark, root, "file_listing"), keep, which)


def retention_plan(spark: SparkSession, root: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """keep, compress or expire for every stored file under the zone retention policy."""
    return wh.retention_plan(read_table(spark, root, "file_listing"), as_of)


DEFAULT_SQL = """
SELECT table_name, count(*) AS n_rows, count(DISTINCT _load_date) AS n_load_dates,
       min(_load_date) AS first_load, max(_load_date) AS last_load,
       count(DISTINCT _batch_id) AS n_batches
FROM (
  SELECT 'wh_orders' AS table_name, _load_date, _batch_id FROM wh_orders
  UNION ALL SELECT 'wh_transactions', _load_date, _batch_id FROM wh_transactions
  UNION ALL SELECT 'wh_shipments', _load_date, _batch_id FROM wh_shipments
  UNION ALL SELECT 'wh_customers', _load_date, _batch_id FROM wh_customers
)
GROUP BY table_name
"""


def query_warehouse(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                    args: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Run caller SQL over the tables registered as temporary views under their names.

    Returns the result and the row count of every table.  Named parameters in ``args`` are
    bound by Spark (``:name`` markers), never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args or {})
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"),
                                                       "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return result, counts


def warehouse_sql_query(spark: SparkSession, root: str, sql: str = DEFAULT_SQL,
                        args: dict | None = None) -> DataFrame:
    """Caller SQL over the loaded tables, each result row tagged with the total row count of
    every table (as a map from table name to rows)."""
    tables = {name: read_table(spark, root, name) for name in LOADED_TABLES}
    result, counts = query_warehouse(spark, tables, sql, args)
    # One count per table: a handful of numbers, attached to the result as a literal map.
    pairs = [x for r in counts.collect() for x in (F.lit(r["table_name"]), F.lit(r["n_rows"]))]
    return result.withColumn("table_rows", F.create_map(*pairs))


def merge_current_tables(spark: SparkSession, root: str, last_load: str = "2024-03-31") -> DataFrame:
    """The current row of every business key: all loads before ``last_load`` merged at once, then the rest on top."""
    folder, parts = run_folder(spark, "merge_current_tables"), []
    for name, table in LOADED_TABLES.items():
        key, state = CURRENT_KEYS[table]
        rows, later = read_table(spark, root, name), F.col("_load_date") >= F.lit(last_load).cast("date")
        merge_loads(rows.filter(~later), folder, name, key, "history")
        current = merge_loads(rows.filter(later), folder, name, key, last_load)
        parts.append(current.select(F.lit(name).alias("table_name"), "record_key", "n_rows",
                                    F.col("_load_date").alias("load_date"), F.col("_batch_id").alias("batch_id"),
                                    F.col("_source_file").alias("source_file"), F.col(state).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def order_fulfilment_check(spark: SparkSession, root: str) -> DataFrame:
    """Shipments of every current order, and orders whose status they contradict."""
    folder = run_folder(spark, "order_fulfilment_check")
    orders, shipments = (merge_loads(read_table(spark, root, name), folder, name, CURRENT_KEYS[LOADED_TABLES[name]][0], "all")
                         for name in ("wh_orders", "wh_shipments"))
    return check_fulfilment(orders, shipments)


def customer_history(spark: SparkSession, root: str, last_load: str = "2024-03-31") -> DataFrame:
    """Every version of every customer: the loads before ``last_load`` at once, then the rest on top.

    The versions are written with all customer columns; the result tells when each held and what changed.
    """
    folder = run_folder(spark, "customer_history")
    rows, later = read_table(spark, root, "wh_customers"), F.col("_load_date") >= F.lit(last_load).cast("date")
    add_loads(rows.filter(~later), folder, "customers", "customer_id", "history")
    states = add_loads(rows.filter(later), folder, "customers", "customer_id", last_load)
    versions_of(states, "customer_id").write.parquet(f"{folder}/versions")
    return spark.read.parquet(f"{folder}/versions").select(
        F.col("record_key").alias("customer_key"), "version", "valid_from", "valid_to", "changed")


def load_audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Last record of every file in every load and retry run, with its earlier failures."""
    return audit.file_history(read_table(spark, root, "load_audit")).select(
        "run_id", "source_file", "table_name", "status", "n_rows", "ended_at", "failed", "attempt", "failed_before")


def audit_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows recorded by past runs against rows held, per table, batch and file."""
    tables = {table: read_table(spark, root, name) for name, table in LOADED_TABLES.items()}
    return audit.reconcile_audit(read_table(spark, root, "load_audit"), tables)


def nightly_recovery_cycle(spark: SparkSession, root: str, as_of: str = "2024-03-31") -> DataFrame:
    """Where each waiting file ends up after the nightly load and two retries, starting from an empty warehouse."""
    folder = run_folder(spark, "nightly_recovery_cycle")
    return recovery_cycle(spark, read_table(spark, root, "drop_lines"), read_table(spark, root, "json_drops"),
                          f"{folder}/warehouse", f"{folder}/work", as_of)
