"""Monitoring jobs: alerts from pipeline logs, health probes, access logs and load audits.

Every run has an id.  Its routed alerts make one partition of the outbox, and what it has to remember is a version
of the job's state, so a repeated run replaces its alerts instead of sending them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import base_name
from feedworks.operators import alerts, audit, incidents
from feedworks.session import shared_root
from feedworks.specs import COOLDOWN_SECONDS, SEVERITY_CHANNELS
from feedworks.state import read_state, write_state


def send(found: DataFrame, outbox: str, run_id: str, routes: dict[str, list[str]] = SEVERITY_CHANNELS) -> DataFrame:
    """Route ``alert_key, ts, severity`` to channels and write them as the outbox rows of the run."""
    routed = alerts.route_alerts(found, routes).select("alert_key", "ts", "severity", "channel")
    path = f"{outbox}/run_id={run_id}"
    routed.write.mode("overwrite").parquet(path)
    return found.sparkSession.read.parquet(path)


def cooled_down(candidates: DataFrame, folder: str, run_id: str, seconds: int) -> DataFrame:
    """Candidates that the cool-down lets through, with the last alert of every key remembered in ``folder``."""
    shared_root(candidates.sparkSession)
    state = read_state(candidates.sparkSession, folder, run_id)
    kept = alerts.alert_cooldown(candidates, seconds, state).checkpoint()
    latest = kept.groupBy("alert_key").agg(F.max("ts").alias("last_ts"))
    if state is not None:
        latest = latest.unionByName(state).groupBy("alert_key").agg(F.max("last_ts").alias("last_ts"))
    write_state(latest, folder, run_id)
    return kept


def log_monitor_alerts(events: DataFrame, folder: str, run_id: str, window: str = "15 minutes",
                       seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Alert windows of the pipeline logs, thinned per file name by the cool-down and routed.

    Candidates are windows with a phrase hit or an error burst, timed at the window end.
    """
    bursts = alerts.error_bursts(events, window).filter("alert")
    found = bursts.select(F.concat(F.lit("logmon_"), base_name("log_file")).alias("alert_key"),
                          (F.col("window_start") + F.expr(f"INTERVAL {window}")).alias("ts"))
    kept = cooled_down(found, f"{folder}/cooldown", run_id, seconds)
    return send(kept.withColumn("severity", F.lit("WARNING")), f"{folder}/outbox", run_id)


def changed_failures(probes: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Rounds whose set of failing checks is new, compared with the host's last round of earlier runs too.

    Only rounds after that one count, so readings that come again or late raise no alert.
    """
    spark = probes.sparkSession
    rounds, last = alerts.round_failures(probes), read_state(spark, folder, run_id)
    if last is None:
        last = rounds.filter("false")
    known = last.select("host", F.col("round_ts").alias("known_until"))
    new = (rounds.join(known, "host", "left").filter("known_until IS NULL OR round_ts > known_until")
           .select(rounds.columns))
    together = new.unionByName(last)
    newest = F.max_by(F.struct("round_ts", "failing"), "round_ts").alias("r")
    write_state(together.groupBy("host").agg(newest).select("host", "r.*"), folder, run_id)
    return alerts.set_change_rows(together).join(last.select("host", "round_ts"), ["host", "round_ts"], "left_anti")


def health_monitor_alerts(probes: DataFrame, folder: str, run_id: str, seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Changed sets of failing checks (no cool-down) and metric threshold alerts (cool-down per key), routed."""
    sets = changed_failures(probes, f"{folder}/failures", run_id).select(
        F.concat(F.lit("health:"), F.col("host")).alias("alert_key"), F.col("round_ts").alias("ts"),
        F.lit("WARNING").alias("severity"))
    metrics = alerts.threshold_alerts(probes).select("alert_key", F.col("round_ts").alias("ts"), "severity")
    kept = cooled_down(metrics, f"{folder}/cooldown", run_id, seconds)
    found = sets.dropDuplicates(["alert_key", "ts"]).unionByName(kept.select("alert_key", "ts", "severity"))
    return send(found, f"{folder}/outbox", run_id)


def track_outages(readings: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Outages of all health checks, brought up to date with new readings, with one alert for each new outage.

    The rounds seen so far are kept, so late readings close, split or join outages as if they had come in
    time.  An outage is new if no alert was sent for any time within it; one that late readings join from two has
    had two alerts by then.
    """
    spark = readings.sparkSession
    rounds, held = incidents.check_rounds(readings), read_state(spark, f"{folder}/rounds", run_id)
    if held is not None:
        rounds = incidents.check_rounds(rounds.unionByName(held.select(rounds.columns)))
    found = incidents.outages(write_state(rounds, f"{folder}/rounds", run_id))
    sent = read_state(spark, f"{folder}/alerted", run_id)
    sent = found.select("host", "check_name", F.col("started_at").alias("sent_at")).filter("false") if sent is None else sent
    within = ((F.col("o.host") == F.col("s.host")) & (F.col("o.check_name") == F.col("s.check_name"))
              & (F.col("sent_at") >= F.col("started_at"))
              & (F.col("recovered_at").isNull() | (F.col("sent_at") < F.col("recovered_at"))))
    new = (found.alias("o").join(sent.alias("s"), within, "left_anti")
           .select("host", "check_name", F.col("started_at").alias("sent_at")))
    new = write_state(new.withColumn("new", F.lit(True)).unionByName(
        sent.select("host", "check_name", "sent_at", F.lit(False).alias("new"))), f"{folder}/alerted", run_id).filter("new")
    send(new.select(F.concat_ws(":", F.lit("outage"), "host", "check_name").alias("alert_key"),
                    F.col("sent_at").alias("ts"), F.lit("WARNING").alias("severity")), f"{folder}/outbox", run_id)
    return found


def _report(rows: DataFrame, key: Column, ts: Column, folder: str, run_id: str) -> DataFrame:
    """Store a small report and send an alert for each of its rows with a grave severity."""
    path = f"{folder}/report/run_id={run_id}"
    rows.write.mode("overwrite").parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    grave = rows.filter(F.col("severity").isin("WARNING", "CRITICAL"))
    send(grave.select(key.alias("alert_key"), ts.alias("ts"), "severity"), f"{folder}/outbox", run_id)
    return rows


def report_error_incidents(requests: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Incidents of the access log, with one alert for each."""
    started = F.col("started_at")
    return _report(incidents.error_incidents(requests), F.concat(F.lit("errors_"), started.cast("string")), started,
                   folder, run_id)


def report_run_health(records: DataFrame, runs: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Health of every load run, with one alert for each run beyond its limits."""
    return _report(audit.run_health(records, runs), F.concat(F.lit("run_"), F.col("run_id")),
                   F.lit(None).cast("timestamp"), folder, run_id)
