"""Access-log analytics and pipeline-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators import reports
from feedworks.sources import logs
from feedworks.sources.tables import read_table
from feedworks.specs import WAREHOUSE_TABLES
from feedworks.queries.quality import WAREHOUSE_NAMES


def parsed_access(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_access_log(read_table(spark, root, "access_lines"))


def pipeline_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of the pipeline logs."""
    return logs.parse_pipeline_log(logs.pipeline_lines(read_table(spark, root, "etl_log_lines")))


def check_results(spark: SparkSession, root: str) -> DataFrame:
    """Parsed check-result lines of the quality reports."""
    return logs.parse_check_report(logs.report_lines(read_table(spark, root, "etl_log_lines")))


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Every access line split into client, time, request, status, bytes and response time."""
    return parsed_access(spark, root)


def normalize_url_path(spark: SparkSession, root: str) -> DataFrame:
    """Distinct request paths with query strings dropped and numeric segments as :id."""
    paths = parsed_access(spark, root).filter(F.col("path").isNotNull()).select("path").distinct()
    return paths.select("path", logs.normalize_url_path("path").alias("endpoint"))


def filter_log_day(spark: SparkSession, root: str, day: str = "2024-03-15") -> DataFrame:
    """Access lines logged on one local day, whatever file holds them."""
    return logs.filter_log_day(parsed_access(spark, root), day).select("log_file", "line_no")


def endpoint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, mean response time and errors per endpoint and method."""
    return reports.endpoint_summary(parsed_access(spark, root))


def client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and bytes per client address."""
    return reports.client_summary(parsed_access(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each status among all access lines."""
    return reports.status_distribution(parsed_access(spark, root))


def endpoint_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p95 and p99 response time per endpoint."""
    return reports.latency_quantiles(parsed_access(spark, root))


def distinct_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines and approximate distinct clients per logged day."""
    return reports.distinct_clients_per_day(parsed_access(spark, root))


def parse_etl_log(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline log lines split into time, level, caller and message."""
    return pipeline_events(spark, root).drop("line")


def parse_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Check-result lines of the quality reports."""
    return check_results(spark, root)


def run_success_stats(spark: SparkSession, root: str, month: str = "2024-02") -> DataFrame:
    """Runs started, failed and succeeded in the month with the success percentage."""
    return reports.run_success_stats(pipeline_events(spark, root), month)


def top_errors(spark: SparkSession, root: str, month: str = "2024-02", k: int = 20) -> DataFrame:
    """The k most frequent ERROR messages of the month."""
    return reports.top_errors(pipeline_events(spark, root), month, k)


def quality_tally(spark: SparkSession, root: str, month: str = "2024-02") -> DataFrame:
    """PASS, WARN and FAIL totals reported in the month."""
    return reports.quality_tally(check_results(spark, root), month)


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The six warehouse tables; those without loaded data map to None."""
    return {t: (read_table(spark, root, WAREHOUSE_NAMES[t]) if t in WAREHOUSE_NAMES else None)
            for t in WAREHOUSE_TABLES}


def monthly_volume(spark: SparkSession, root: str, month: str = "2024-02") -> DataFrame:
    """Rows loaded per warehouse table in the month."""
    return reports.monthly_volume(warehouse_tables(spark, root), month)


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """File count and bytes per storage zone."""
    return reports.storage_usage(read_table(spark, root, "file_listing"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, duration, error and warning lines and outcome of every pipeline run."""
    return reports.run_summary(pipeline_events(spark, root))
