"""Declarations shared by every job: routes, feed layouts, rule lists and policies.

The values here define the behaviour of the warehouse (which file goes to which table, which
columns a feed has, which limits a check applies).  They are plain data so that callers can pass
their own variants to the operators.
"""

from __future__ import annotations

# File-name prefix -> warehouse table; the first matching prefix wins.
ROUTES: list[tuple[str, str]] = [
    ("vendor-a_orders", "raw_ingest.vendor_a_orders"),
    ("vendor-a_inventory", "raw_ingest.vendor_a_inventory"),
    ("vendor-b_transactions", "raw_ingest.vendor_b_transactions"),
    ("vendor-c_shipments", "raw_ingest.vendor_c_shipments"),
    ("customer_", "raw_ingest.customer_data"),
    ("product_", "raw_ingest.product_catalog"),
]

# The six warehouse tables, in report order.
WAREHOUSE_TABLES: list[str] = [t for _, t in ROUTES]

# Declared field counts of the delimited feeds, by file-name prefix.
DECLARED_WIDTHS: dict[str, int] = {
    "vendor-a_orders_": 15,
    "customer_update_": 16,
    "vendor-c_shipments_": 12,
}

ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_name", "email", "phone", "product_code", "quantity",
    "unit_price", "total_amount", "order_date", "ship_date", "status", "payment_method",
    "shipping_address", "notes",
]
TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "transaction_type", "amount", "currency", "timestamp",
    "merchant_name", "category", "status", "reference_number",
]
SHIPMENT_COLUMNS = [
    "shipment_id", "order_reference", "tracking_number", "carrier", "ship_date", "delivery_date",
    "origin_warehouse", "destination_address", "weight_lbs", "dimensions", "status",
    "special_instructions",
]
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "company", "address", "city",
    "state", "zip", "country", "created_date", "last_order_date", "total_orders",
    "lifetime_value", "segment",
]

LINEAGE_COLUMNS = ["_load_date", "_source_file", "_batch_id"]

# Columns of each warehouse table that has a fixed layout.
TABLE_COLUMNS: dict[str, list[str]] = {
    "raw_ingest.vendor_a_orders": ORDER_COLUMNS,
    "raw_ingest.vendor_b_transactions": TRANSACTION_COLUMNS,
    "raw_ingest.vendor_c_shipments": SHIPMENT_COLUMNS,
    "raw_ingest.customer_data": CUSTOMER_COLUMNS,
}

# Columns the standard cleaning rewrites, per delimited feed.
DATE_COLUMNS: dict[str, list[str]] = {
    "raw_ingest.vendor_a_orders": ["order_date", "ship_date"],
    "raw_ingest.vendor_c_shipments": ["ship_date", "delivery_date"],
    "raw_ingest.customer_data": ["created_date", "last_order_date"],
}
PHONE_COLUMNS: dict[str, list[str]] = {
    "raw_ingest.vendor_a_orders": ["phone"],
    "raw_ingest.customer_data": ["phone"],
}
AMOUNT_COLUMNS: dict[str, list[str]] = {
    "raw_ingest.vendor_a_orders": ["unit_price", "total_amount"],
    "raw_ingest.vendor_b_transactions": ["amount"],
    "raw_ingest.customer_data": ["lifetime_value"],
}

# Whole-cell tokens that mean "no value" (compared case-insensitively).
NULL_TOKENS = ["null", "n/a", "none", "nil"]

# Currency symbols removed from amounts.
CURRENCY_SYMBOLS = "$€£¥"

# Alarm phrases searched in pipeline logs, case-insensitively, as substrings.
ALARM_PHRASES = [
    "FATAL", "CRITICAL", "OOM", "out of memory", "disk full", "connection refused",
    "permission denied", "segmentation fault", "killed", "no space left on device",
]

# Null-rate limits in percent: (table, column, limit).
NULL_RATE_RULES: list[tuple[str, str, int]] = [
    ("raw_ingest.vendor_a_orders", "order_id", 0),
    ("raw_ingest.vendor_a_orders", "customer_id", 0),
    ("raw_ingest.vendor_a_orders", "order_date", 0),
    ("raw_ingest.vendor_a_orders", "total_amount", 5),
    ("raw_ingest.vendor_b_transactions", "transaction_id", 0),
    ("raw_ingest.vendor_b_transactions", "amount", 0),
    ("raw_ingest.vendor_c_shipments", "shipment_id", 0),
    ("raw_ingest.vendor_c_shipments", "tracking_number", 10),
    ("raw_ingest.customer_data", "email", 5),
]

# Logical keys checked for duplicates, and tables checked for freshness.
KEY_COLUMNS: dict[str, str] = {
    "raw_ingest.vendor_a_orders": "order_id",
    "raw_ingest.vendor_b_transactions": "transaction_id",
    "raw_ingest.vendor_c_shipments": "shipment_id",
}

# Business rules: (rule name, table, column).
BUSINESS_RULES: list[tuple[str, str, str]] = [
    ("negative_amounts", "raw_ingest.vendor_a_orders", "total_amount"),
    ("future_ship_dates", "raw_ingest.vendor_c_shipments", "ship_date"),
    ("amount_outliers", "raw_ingest.vendor_b_transactions", "amount"),
]
AMOUNT_OUTLIER_LIMIT = 1_000_000

# Page sizes of the vendor APIs: a shorter page is the last one.
PAGE_SIZES: dict[tuple[str, str], int] = {
    ("vendor-a", "orders"): 500,
    ("vendor-a", "inventory"): 1000,
    ("vendor-b", "transactions"): 200,
    ("vendor-c", "shipments"): 500,
}
MAX_PAGES = 100
ENVELOPE_KEYS = ["data", "results", "records"]

# Legacy fixed-width order layout: (field, 1-based start, length).
FIXED_WIDTH_LAYOUT: list[tuple[str, int, int]] = [
    ("order_id", 1, 10),
    ("customer_name", 11, 20),
    ("product_code", 31, 15),
    ("order_date", 46, 10),
    ("amount", 56, 15),
    ("status", 71, 10),
    ("notes", 81, 100),
]

# Retention policy: (zone, name test, test argument, action, age limit in days).
# An item gets the first matching rule whose age limit it exceeds; age_limit None means any age.
RETENTION_RULES: list[tuple[str, str, str, str, int | None]] = [
    ("processed", "any", "", "expire", 7),
    ("errors", "any", "", "expire", 30),
    ("archive", "any", "", "expire", 60),
    ("staging", "suffix", ".csv", "expire", None),
    ("staging", "suffix", ".json", "expire", None),
    ("staging", "suffix", ".tmp", "expire", None),
    ("logs", "suffix", ".log.gz", "expire", 90),
    ("logs", "suffix", ".log", "compress", 3),
    ("snapshots", "prefix", "incremental_", "expire", 30),
    ("snapshots", "prefix", "full_", "expire", 90),
]

# Metric thresholds: severity -> strict lower limit.
METRIC_CHECKS = ["disk_pct", "memory_pct", "cpu_pct"]
THRESHOLDS: list[tuple[str, float]] = [("WARNING", 80.0), ("CRITICAL", 95.0)]

# Delivery channels per alert severity.
SEVERITY_CHANNELS: dict[str, list[str]] = {
    "INFO": ["chat"],
    "WARNING": ["chat", "email"],
    "CRITICAL": ["chat", "email", "pager"],
}
COOLDOWN_SECONDS = 900

PRODUCT_COLUMNS = [
    "product_code", "name", "category", "subcategory", "unit_price", "cost", "weight_lbs",
    "dimensions", "supplier", "sku", "active", "min_order_qty", "lead_time_days", "last_updated",
]
# The inventory feed publishes no schema; these are the keys its records carry.
INVENTORY_COLUMNS = ["sku", "warehouse", "on_hand", "reserved", "as_of"]

TABLE_COLUMNS["raw_ingest.product_catalog"] = PRODUCT_COLUMNS
TABLE_COLUMNS["raw_ingest.vendor_a_inventory"] = INVENTORY_COLUMNS

# Storage format of each table's feed files.
FEED_FORMATS: dict[str, str] = {
    "raw_ingest.vendor_a_orders": "csv",
    "raw_ingest.customer_data": "csv",
    "raw_ingest.vendor_c_shipments": "csv",
    "raw_ingest.vendor_b_transactions": "json",
    "raw_ingest.product_catalog": "json",
    "raw_ingest.vendor_a_inventory": "json",
}

# Declared width of each delimited table.
TABLE_WIDTHS: dict[str, int] = {
    "raw_ingest.vendor_a_orders": 15,
    "raw_ingest.customer_data": 16,
    "raw_ingest.vendor_c_shipments": 12,
}

# Archived delimited inputs a backfill can replay: file-name prefix -> warehouse table.
BACKFILL_SOURCES: dict[str, str] = {
    "vendor-a_orders_": "raw_ingest.vendor_a_orders",
    "customer_update_": "raw_ingest.customer_data",
    "vendor-c_shipments_": "raw_ingest.vendor_c_shipments",
}

# Business key of each table that has a current version, and the column that tells a row's state.
CURRENT_KEYS: dict[str, tuple[str, str]] = {
    "raw_ingest.vendor_a_orders": ("order_id", "status"),
    "raw_ingest.vendor_b_transactions": ("transaction_id", "status"),
    "raw_ingest.vendor_c_shipments": ("shipment_id", "status"),
    "raw_ingest.customer_data": ("customer_id", "segment"),
}

# Load runs: severity -> minutes and percentage of failed files above which it applies, gravest first.
RUN_LIMITS: dict[str, tuple[int, int]] = {"CRITICAL": (120, 15), "WARNING": (60, 5)}
# Access log: severity -> percentage of server errors within an hour above which it applies, gravest first.
ERROR_SHARE_LIMITS: dict[str, int] = {"CRITICAL": 15, "WARNING": 5}
# Where the quality suite reports: a chat message is enough while nothing fails.
SUITE_CHANNELS: dict[str, list[str]] = {"CRITICAL": SEVERITY_CHANNELS["CRITICAL"], "WARNING": ["chat"]}

# Feeds whose columns are declared: file-name prefix -> table.
DECLARED_FEEDS: dict[str, str] = {**BACKFILL_SOURCES, "vendor-b_transactions_": "raw_ingest.vendor_b_transactions"}
