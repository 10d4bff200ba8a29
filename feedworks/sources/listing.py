"""File listings of the storage zones: dated folders, new files, listing real folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATED = r"(?:^|/)(\d{4}/\d{2}/\d{2})/"


def zone_of_path(path) -> F.Column:
    return F.substring_index(path, "/", 1)


def read_dated_drops(files: DataFrame, start: str, end: str, zone: str = "incoming") -> DataFrame:
    """Files under ``<zone>/``, at any depth, in a valid ``YYYY/MM/DD`` folder within [start, end], with that
    date, plus files directly in the zone with a NULL date; ``.tmp`` files are left out."""
    p = F.col("path")
    in_zone = p.startswith(zone + "/") & ~p.endswith(".tmp")
    rest = F.expr(f"substring(path, {len(zone) + 2})")
    drop_date = F.try_to_date(F.regexp_extract(rest, DATED, 1), "yyyy/MM/dd")
    direct = ~rest.contains("/")
    return (files.filter(in_zone)
                 .select("path", drop_date.alias("drop_date"), direct.alias("direct"))
                 .filter(F.col("direct") | F.col("drop_date").between(F.to_date(F.lit(start)),
                                                                       F.to_date(F.lit(end))))
                 .select("path", "drop_date"))


def read_new_files(files: DataFrame, since: str, zone: str = "incoming") -> DataFrame:
    """Files under ``<zone>/`` modified strictly after ``since``; ``.tmp`` files excluded."""
    p = F.col("path")
    return (files.filter(p.startswith(zone + "/") & ~p.endswith(".tmp")
                         & (F.col("modified_at") > F.to_timestamp(F.lit(since))))
                 .select("path", "modified_at", "size_bytes"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a real folder tree: path relative to ``root``, zone (first folder), size and
    modification time.  Only metadata is read, never file contents."""
    root = root.rstrip("/")
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .load(root).select("path", "length", "modificationTime"))
    rel = F.regexp_replace("path", r"^[\s\S]*?" + root.split(":", 1)[-1] + "/", "")
    return df.select(rel.alias("path"), zone_of_path(rel).alias("zone"),
                     F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at"))
