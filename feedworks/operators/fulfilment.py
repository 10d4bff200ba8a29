"""Orders whose status does not fit their shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import ISO_DATE_PATTERN, parse_date_multi
from feedworks.functions.text import lower_ascii, trim_ws
from feedworks.operators.current import record_key


def written_date(column: str) -> Column:
    """The date that a text states in one of the known formats; NULL for any other text."""
    text = parse_date_multi(column)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def check_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order with its shipments summed up and what contradicts its status.

    Both tables hold current rows; orders are known by ``record_key``.  Shipments are first reduced to one row
    per order they refer to.  An order without a status, or with one that says nothing about shipping, is OK.
    """
    state = lower_ascii(trim_ws("status"))
    sent = (shipments.select(record_key("order_reference").alias("order_key"), state.alias("state"),
                             written_date("ship_date").alias("shipped"), written_date("delivery_date").alias("delivered"))
            .filter("order_key IS NOT NULL").groupBy("order_key")
            .agg(F.count("*").alias("n"), F.min("shipped").alias("first_shipped"),
                 F.max("delivered").alias("last_delivered"), F.count_if(F.col("state") == "delivered").alias("n_delivered")))
    rows = orders.select(F.col("record_key").alias("order_key"), state.alias("state")).join(sent, "order_key", "left")
    none = F.col("n").isNull()
    finding = (F.when(F.col("state").isin("shipped", "delivered") & none, "NOT_SHIPPED")
                .when((F.col("state") == "cancelled") & ~none, "CANCELLED_SHIPPED")
                .when((F.col("state") == "delivered") & (F.col("n_delivered") == 0), "NOT_DELIVERED").otherwise("OK"))
    return rows.select("order_key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_shipments"), "first_shipped",
                       "last_delivered", finding.alias("finding"))
