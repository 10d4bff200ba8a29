"""Paged vendor API responses held as rows of ``api_pages``.

A request is (vendor, endpoint, scope, req_date).  Pages are numbered from 1; a page may have
been attempted more than once, and only its lowest successful attempt counts.  Reading stops
after a short or empty page, after the last allowed page, or at a page with no successful
attempt (which fails the request, keeping earlier pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.jsontext import envelope_udf
from feedworks.specs import ENVELOPE_KEYS, MAX_PAGES, PAGE_SIZES

REQUEST = ["vendor", "endpoint", "scope", "req_date"]


def page_records(pages: DataFrame, keys: list[str] = ENVELOPE_KEYS) -> DataFrame:
    """Successful pages with their record arrays (first usable envelope key)."""
    return (pages.filter(F.col("http_status") == 200)
                 .withColumn("records", envelope_udf(keys)("body")))


def unwrap_envelope(pages: DataFrame, keys: list[str] = ENVELOPE_KEYS) -> DataFrame:
    """One row per record of every successful page, position from 1, as compact JSON."""
    return (page_records(pages, keys)
            .select(*REQUEST, "page", "attempt", F.posexplode("records").alias("pos", "record"))
            .select(*REQUEST, "page", "attempt",
                    (F.col("pos") + 1).cast("int").alias("position"), "record"))


def page_size_table(spark: SparkSession, sizes: dict[tuple[str, str], int] = PAGE_SIZES):
    return spark.createDataFrame([(v, e, n) for (v, e), n in sizes.items()],
                                 "vendor string, endpoint string, page_size int")


def successful_pages(pages: DataFrame, max_pages: int = MAX_PAGES,
                     keys: list[str] = ENVELOPE_KEYS) -> DataFrame:
    """One row per page with a successful attempt: the request, ``page``, and the ``records`` of
    the first such attempt."""
    tried = pages.filter((F.col("http_status") == 200) & F.col("page").between(1, max_pages))
    return (tried.groupBy(*REQUEST, "page").agg(F.min_by("body", "attempt").alias("body"))
                 .select(*REQUEST, "page", envelope_udf(keys)("body").alias("records")))


def pages_read(requests: DataFrame, found: DataFrame,
               sizes: dict[tuple[str, str], int] = PAGE_SIZES,
               max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per page that each of ``requests`` reads: the request, ``page`` and ``records``.

    ``found`` comes from ``successful_pages``.  Pages are read from 1 while they are full.  A page
    that is not in ``found`` ends its request with an error, whether its attempts failed or it was
    never recorded; its records are NULL.  How far to read is decided from page numbers and record
    counts alone, then the records are joined.
    """
    size = page_size_table(requests.sparkSession, sizes)
    n = F.size("records")
    full = (found.select(*REQUEST, "page", n.alias("n")).join(F.broadcast(size), ["vendor", "endpoint"], "left")
                 .filter((F.col("n") > 0) & (F.col("n") >= F.coalesce("page_size", F.lit(1)))
                         & (F.col("page") < max_pages))
                 .groupBy(*REQUEST).agg(F.sort_array(F.collect_list("page")).alias("full")))
    unbroken = F.size(F.filter("full", lambda page, i: page == i + 1))
    last = F.coalesce(F.when(F.col("full").isNotNull(), unbroken), F.lit(0)) + 1
    return (requests.select(*REQUEST).distinct().join(full, REQUEST, "left")
                    .select(*REQUEST, F.explode(F.sequence(F.lit(1), last)).alias("page"))
                    .join(found, [*REQUEST, "page"], "left"))


def request_records(read: DataFrame) -> DataFrame:
    """One row per record of ``pages_read``: request, page, position from 1, compact JSON record."""
    return (read.select(*REQUEST, "page", F.posexplode("records").alias("pos", "record"))
                .select(*REQUEST, "page", (F.col("pos") + 1).cast("int").alias("position"), "record"))


def request_failures(read: DataFrame) -> DataFrame:
    """Requests of ``pages_read`` that ended at a page without a successful attempt."""
    return read.filter(F.col("records").isNull()).select(*REQUEST, F.col("page").alias("failed_page"))


def request_documents(read: DataFrame) -> DataFrame:
    """One JSON array per request of ``pages_read`` with all its records, ``[]`` if it has none."""
    pages = F.sort_array(F.collect_list(F.struct("page", F.coalesce("records", F.array()).alias("records"))))
    records = F.array_join(F.flatten(F.transform(pages, lambda x: x.records)), ",")
    return read.groupBy(*REQUEST).agg(F.concat(F.lit("["), records, F.lit("]")).alias("doc"))


def collect_api_records(pages: DataFrame, **rules) -> DataFrame:
    """One row per record read: request, page, position from 1, compact JSON record."""
    return request_records(pages_read(pages, successful_pages(pages), **rules))


def failed_requests(pages: DataFrame, **rules) -> DataFrame:
    """Requests that ended at a page without a successful attempt."""
    return request_failures(pages_read(pages, successful_pages(pages), **rules))


PAGES_SCHEMA = ("vendor string, endpoint string, scope string, req_date date, page int, "
                "attempt int, http_status int, fetched_at timestamp, body string")


def fetch_pages(requests: DataFrame, fetch_page, sizes: dict[tuple[str, str], int] = PAGE_SIZES,
                max_pages: int = MAX_PAGES, keys: list[str] = ENVELOPE_KEYS,
                retry_wait: float = 10.0, pause: float = 0.5, partitions: int | None = None
                ) -> DataFrame:
    """Fetch every request's pages on the executors and return them as ``api_pages`` rows.

    ``requests`` holds ``vendor, endpoint, scope, req_date``; ``fetch_page(vendor, endpoint,
    scope, req_date, page)`` returns ``(http_status, body)``.  Requests are spread over tasks
    by hash; each task walks its requests' pages from 1, retries a failed page once after
    ``retry_wait`` seconds, waits ``pause`` seconds between pages, and stops after a short or
    empty page, a page failing twice, or ``max_pages``.  Every attempt becomes a row, so the
    result feeds ``successful_pages`` and ``unwrap_envelope`` unchanged.
    """
    import datetime as dt
    import time

    import pandas as pd

    from feedworks.functions.jsontext import envelope_records

    def walk(batches):
        for pdf in batches:
            out = []
            for vendor, endpoint, scope, req_date in pdf[REQUEST].itertuples(index=False):
                size = sizes.get((vendor, endpoint))
                for page in range(1, max_pages + 1):
                    body, ok = None, False
                    for attempt in (1, 2):
                        if attempt == 2 and retry_wait:
                            time.sleep(retry_wait)
                        status, body = fetch_page(vendor, endpoint, scope, req_date, page)
                        out.append((vendor, endpoint, scope, req_date, page, attempt, int(status),
                                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body))
                        if int(status) == 200:
                            ok = True
                            break
                    if not ok:
                        break
                    n = len(envelope_records(body, keys))
                    if n == 0 or (size is not None and n < size):
                        break
                    if pause:
                        time.sleep(pause)
            yield pd.DataFrame(out, columns=["vendor", "endpoint", "scope", "req_date", "page",
                                             "attempt", "http_status", "fetched_at", "body"])

    reqs = requests.select(*REQUEST).distinct()
    if partitions:
        reqs = reqs.repartition(partitions, *REQUEST)
    return reqs.mapInPandas(walk, PAGES_SCHEMA)
