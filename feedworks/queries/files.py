"""Reading, validating, routing and archiving the files waiting in the drop zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.dates import iso_date
from feedworks.functions.text import base_name, trim_ws
from feedworks.operators.routing import csv_verdicts, quarantine, route_by_filename as _route
from feedworks.operators.schema_drift import schema_drift
from feedworks.operators.validate import profile_files, validate_csv_shape as _shape
from feedworks.operators.warehouse import archive_inputs, archive_name, write_csv
from feedworks.plans.loading import run_concurrently
from feedworks.session import run_folder
from feedworks.sources import api, delimited, fixed_width, json_docs, listing
from feedworks.sources.tables import read_table
from feedworks.specs import SHIPMENT_COLUMNS


def read_delimited_feed(spark: SparkSession, root: str) -> DataFrame:
    """Waiting order CSV files as (file, line, column, value), bound by each file's header."""
    lines = delimited.csv_lines(delimited.with_prefix(read_table(spark, root, "drop_lines"),
                                                      "vendor-a_orders_"))
    return delimited.long_form(delimited.records(lines))


def _legacy_lines(spark: SparkSession, root: str) -> DataFrame:
    return delimited.with_prefix(read_table(spark, root, "drop_lines"), "legacy_orders_")


def legacy_fixed_width_load(spark: SparkSession, root: str) -> DataFrame:
    """Legacy fixed-width order files as seven trimmed text fields with the source file."""
    return fixed_width.read_fixed_width(_legacy_lines(spark, root)).drop("file_path")


def read_fixed_width(spark: SparkSession, root: str, replace_commas: bool = False) -> DataFrame:
    """Legacy fixed-width records, optionally with commas in notes replaced by ';'."""
    return (fixed_width.read_fixed_width(_legacy_lines(spark, root), replace_commas=replace_commas)
            .select("file_path", "line_no", "order_id", "amount", "notes"))


def validate_json_docs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each JSON drop file is exactly one JSON value, with its record count."""
    return json_docs.validate_json_docs(read_table(spark, root, "json_drops"))


def read_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the JSON drop files that parse whole, as compact JSON text."""
    return json_docs.read_json_records(read_table(spark, root, "json_drops"))


def flatten_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Product catalog records as (file, record, column position, column, value)."""
    docs = read_table(spark, root, "json_drops").filter(
        base_name("file_path").startswith("product_catalog_"))
    return json_docs.flatten_json(json_docs.read_json_records(docs))


def json_feed_load(spark: SparkSession, root: str, load_date: str = "2024-03-31") -> DataFrame:
    """Load incoming JSON drop files by key: quarantine the ones that do not parse, append the
    key/value rows with lineage, and return them."""
    out = run_folder(spark, "json_feed_load")
    docs = read_table(spark, root, "json_drops").filter(F.col("file_path").startswith("incoming/"))
    split = json_docs.split_documents(docs)
    (split.filter(~F.col("valid")).select("file_path", F.lit("BAD_JSON").alias("reason"))
          .join(docs, "file_path").write.mode("overwrite").parquet(f"{out}/errors"))
    recs = (split.filter("valid").select("file_path", F.posexplode("records")
                                         .alias("pos", "record"))
                 .select("file_path", (F.col("pos") + 1).cast("int").alias("record_no"),
                         "record"))
    kv = json_docs.record_key_values(recs).select(
        base_name("file_path").alias("_source_file"), "record_no", "key_name", "value",
        F.lit(load_date).cast("date").alias("_load_date"))
    kv.write.mode("overwrite").partitionBy("_load_date").parquet(f"{out}/json_records")
    loaded = spark.read.parquet(f"{out}/json_records")
    return loaded.select("_source_file", "record_no", "key_name", "value")


def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Records of every successful API page under its first usable envelope key."""
    return api.unwrap_envelope(read_table(spark, root, "api_pages"))


def api_feed_collect(spark: SparkSession, root: str) -> DataFrame:
    """Records read by following each request's paging, retry and envelope rules.

    Writes one JSON array per request into an incoming zone and a report of the requests that
    ended at a failed page; returns the record rows.  Pages are parsed once and cached; the
    outputs are written concurrently.
    """
    out = run_folder(spark, "api_feed_collect")
    pages = read_table(spark, root, "api_pages")
    found = api.successful_pages(pages).persist()
    read = api.pages_read(pages, found)
    path = F.concat(F.lit("incoming/"), F.concat_ws("_", "vendor", "endpoint", "scope",
                                                    F.date_format("req_date", "yyyyMMdd")), F.lit(".json"))
    arrays = api.request_documents(read).select(path.alias("file_path"), "doc")
    run_concurrently([
        lambda: arrays.write.mode("overwrite").parquet(f"{out}/incoming"),
        lambda: api.request_failures(read).write.mode("overwrite").parquet(f"{out}/failed_requests"),
        lambda: api.request_records(read).write.mode("overwrite").parquet(f"{out}/records"),
    ])
    found.unpersist()
    return spark.read.parquet(f"{out}/records")


def typed_order_view(spark: SparkSession, root: str) -> DataFrame:
    """Loaded orders with business types; values that do not cast are NULL."""
    o = read_table(spark, root, "wh_orders")
    t = {c: trim_ws(c) for c in ("order_id", "customer_id", "quantity", "unit_price",
                                 "total_amount", "order_date", "ship_date", "status")}
    money = r"^-?\d+(?:\.\d{1,2})?\z"
    return o.select(
        t["order_id"].alias("order_id"), t["customer_id"].alias("customer_id"),
        F.when(t["quantity"].rlike(r"^[+-]?\d+\z"), t["quantity"].try_cast("int"))
         .alias("quantity"),
        F.when(t["unit_price"].rlike(money), t["unit_price"].try_cast("decimal(18,2)"))
         .alias("unit_price"),
        F.when(t["total_amount"].rlike(money), t["total_amount"].try_cast("decimal(18,2)"))
         .alias("total_amount"),
        iso_date(t["order_date"]).alias("order_date"), iso_date(t["ship_date"]).alias("ship_date"),
        t["status"].alias("status"), "_load_date")


def profile_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Line count, data rows, size and empty flag of every waiting file.

    A file waits if it has lines or is listed as a .csv or .txt file of the incoming zone.
    """
    profiles = profile_files(read_table(spark, root, "drop_lines"), read_table(spark, root, "file_listing"))
    waiting = F.col("path").startswith("incoming/") & F.col("path").rlike(r"\.(csv|txt)\z")
    return profiles.filter(waiting | (F.col("n_lines") > 0))


def validate_csv_shape(spark: SparkSession, root: str) -> DataFrame:
    """Header width and row field counts of every waiting CSV file."""
    return _shape(delimited.csv_lines(read_table(spark, root, "drop_lines")))


def route_by_filename(spark: SparkSession, root: str, override: str | None = None) -> DataFrame:
    """Target table of every listed file by its name prefix."""
    return _route(read_table(spark, root, "file_listing"), override=override)


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or quarantined flag of every CSV line by its file's verdict; the rejected
    files are written to an errors zone with their reason."""
    out = run_folder(spark, "quarantine_bad_files")
    lines = delimited.csv_lines(read_table(spark, root, "drop_lines"))
    verdicts = csv_verdicts(_shape(lines))
    quarantine(lines, verdicts).write.mode("overwrite").parquet(f"{out}/marked")
    marked = spark.read.parquet(f"{out}/marked")
    (marked.filter(~F.col("accepted")).select("file_path", "line_no", "line", "reason")
           .write.mode("overwrite").partitionBy("reason").parquet(f"{out}/errors"))
    return marked.select("file_path", "line_no", "accepted", "reason")


def read_dated_drops(spark: SparkSession, root: str, start: str = "2024-03-25",
                     end: str = "2024-03-31", zone: str = "incoming") -> DataFrame:
    """Files of the zone in YYYY/MM/DD folders within the range, plus undated ones."""
    return listing.read_dated_drops(read_table(spark, root, "file_listing"), start, end, zone)


def read_new_files(spark: SparkSession, root: str, since: str = "2024-03-30 00:00:00",
                   zone: str = "incoming") -> DataFrame:
    """Files of the zone modified strictly after ``since``."""
    return listing.read_new_files(read_table(spark, root, "file_listing"), since, zone)


def archive_dated(spark: SparkSession, root: str, run_ts: str = "2024-03-31 02:05:00") -> DataFrame:
    """Archive names of the incoming inputs; their raw text is kept under those names."""
    out = run_folder(spark, "archive_dated")
    lines = read_table(spark, root, "drop_lines").filter(F.col("file_path").startswith("incoming/"))
    docs = read_table(spark, root, "json_drops").filter(F.col("file_path").startswith("incoming/"))
    archive_inputs(lines, docs, out, run_ts, run_ts[:10])
    paths = lines.select("file_path").union(docs.select("file_path")).distinct()
    return paths.select(F.col("file_path").alias("source_path"),
                        archive_name("file_path", run_ts).alias("archive_path"))


def write_feed_csv(spark: SparkSession, root: str, load_date: str = "2024-03-30") -> DataFrame:
    """Shipments of one load date written as one headed CSV file, returned as its lines."""
    out = run_folder(spark, "write_feed_csv")
    ships = read_table(spark, root, "wh_shipments").filter(
        F.col("_load_date") == F.lit(load_date).cast("date"))
    cols = SHIPMENT_COLUMNS + ["_load_date", "_source_file", "_batch_id"]
    write_csv(ships, f"{out}/shipments_csv", cols)
    return spark.read.text(f"{out}/shipments_csv").select(F.col("value").alias("line"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of waiting files that are missing, new or moved against those of their feed."""
    return schema_drift(read_table(spark, root, "drop_lines"), read_table(spark, root, "json_drops"))
