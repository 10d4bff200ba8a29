"""Alarm scans, error bursts, cool-down, health-check failure sets and metric thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import folder_name
from feedworks.operators import alerts, reports
from feedworks.plans import monitors
from feedworks.queries.logs import parsed_access, pipeline_events
from feedworks.sources import logs
from feedworks.session import run_folder
from feedworks.sources.tables import read_table


def scan_log_patterns(spark: SparkSession, root: str) -> DataFrame:
    """First five hits per pipeline log file and alarm phrase, with all hits counted."""
    lines = logs.pipeline_lines(read_table(spark, root, "etl_log_lines"))
    return alerts.scan_log_patterns(lines)


def error_burst_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Errors, warnings and phrase hits per pipeline log file and 15-minute window."""
    return alerts.error_bursts(pipeline_events(spark, root))


def alert_cooldown(spark: SparkSession, root: str, seconds: int = 900) -> DataFrame:
    """ERROR lines as alerts keyed by log folder, thinned by the cool-down."""
    ev = pipeline_events(spark, root).filter((F.col("level") == "ERROR") & F.col("ts").isNotNull())
    cands = ev.select(folder_name("log_file").alias("alert_key"), "ts")
    return alerts.alert_cooldown(cands, seconds)


def failure_set_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rounds whose set of failing health checks changed to a new non-empty set."""
    return alerts.failure_set_changes(read_table(spark, root, "probe_readings"))


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Metric readings above the WARNING and CRITICAL thresholds."""
    return alerts.threshold_alerts(read_table(spark, root, "probe_readings"))


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Threshold alerts fanned out to delivery channels by severity."""
    th = alerts.threshold_alerts(read_table(spark, root, "probe_readings"))
    return alerts.route_alerts(th).select("alert_key", "round_ts", "severity", "channel")


def log_monitor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Routed pipeline-log alerts after the per-file cool-down, from an empty state."""
    return monitors.log_monitor_alerts(pipeline_events(spark, root), run_folder(spark, "log_monitor_alerts"), "1")


def health_monitor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Routed health alerts: failure-set changes and cooled-down metric thresholds."""
    folder = run_folder(spark, "health_monitor_alerts")
    return monitors.health_monitor_alerts(read_table(spark, root, "probe_readings"), folder, "1")


def health_outage_log(spark: SparkSession, root: str) -> DataFrame:
    """Begin, recovery and length of every outage of a health check, from an empty state."""
    folder = run_folder(spark, "health_outage_log")
    return monitors.track_outages(read_table(spark, root, "probe_readings"), folder, "1")


def server_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of hours with a raised share of server errors in the access log."""
    folder = run_folder(spark, "server_error_incidents")
    return monitors.report_error_incidents(parsed_access(spark, root), folder, "1")


def run_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Files, failures, rows and runtime of every run beside its logged outcome, with a severity."""
    runs = reports.run_summary(pipeline_events(spark, root))
    folder = run_folder(spark, "run_health_report")
    return monitors.report_run_health(read_table(spark, root, "load_audit"), runs, folder, "1")
