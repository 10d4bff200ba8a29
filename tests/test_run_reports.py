"""Incidents, audits, schema drift and encodings on small made-up rows."""

from __future__ import annotations

import datetime as dt

from feedworks.operators import audit
from feedworks.operators.incidents import error_incidents
from feedworks.plans import monitors
from feedworks.sources.encodings import decode_files


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_incident_goes_on_across_midnight_and_limits_are_strict(spark, tmp_dir):
    hours = {at(1, 22): (1, 20), at(1, 23): (2, 20), at(2, 0): (4, 20), at(2, 2): (3, 20), at(2, 3): (1, 21)}
    rows = [(ts + dt.timedelta(minutes=k), 500 if k < bad else 499) for ts, (bad, n) in hours.items() for k in range(n)]
    rows += [(at(2, 1), None), (None, 500)]
    got = monitors.report_error_incidents(spark.createDataFrame(rows, "ts timestamp, status int"), tmp_dir, "1")
    assert sorted((r.n_requests, r.n_errors, r.severity, (r.ended_at - r.started_at).seconds) for r in got.collect()) == [
        (20, 3, "WARNING", 3600), (40, 6, "CRITICAL", 7200)]
    sent = spark.read.parquet(f"{tmp_dir}/outbox").groupBy("severity").count()
    assert {tuple(r) for r in sent.collect()} == {("WARNING", 2), ("CRITICAL", 3)}
    assert error_incidents(spark.createDataFrame([], "ts timestamp, status int")).count() == 0


AUDIT = ("run_id string, step string, source_file string, table_name string, status string, n_rows long, "
         "started_at timestamp, ended_at timestamp")


def test_a_file_is_followed_through_its_runs(spark):
    rows = [("R1", "load", "incoming/a.csv", "t", "LOADED", 9, at(1, 1), at(1, 2)),
            ("R1", "load", "incoming/a.csv", "t", "RAGGED", 0, at(1, 1), at(1, 3)),  # the run was repeated
            ("R2", "retry", "errors/a.csv", "t", "STILL_FAILED", 0, at(2, 1), at(2, 2)),
            ("R3", "retry", "errors/a.csv", "t", "RELOADED", 8, at(3, 1), at(3, 2))]
    got = audit.file_history(spark.createDataFrame(rows, AUDIT)).orderBy("attempt").collect()
    assert [(r.run_id, r.failed, r.attempt, r.failed_before) for r in got] == [
        ("R1", True, 1, 0), ("R2", True, 2, 1), ("R3", False, 3, 2)]


def test_lost_doubled_and_unaudited_loads(spark):
    rows = [(f"R{k}", "load", f"in/{k}.csv", "t", "LOADED" if k < 4 else "RAGGED", 2, at(1, 1), at(1, 2)) for k in range(1, 5)]
    held = [("R1", "1.csv")] * 2 + [("R2", "2.csv")] + [("R3", "3.csv")] * 4 + [("R4", "4.csv"), ("R9", "9.csv")]
    table = spark.createDataFrame(held, "_batch_id string, _source_file string")
    got = audit.reconcile_audit(spark.createDataFrame(rows, AUDIT), {"t": table}).collect()
    assert {r.batch_id: (r.recorded, r.held, r.verdict) for r in got} == {
        "R1": (2, 2, "MATCH"), "R2": (2, 1, "MISSING"), "R3": (2, 4, "SURPLUS"), "R4": (0, 1, "SURPLUS"),
        "R9": (None, 1, "UNAUDITED")}


def test_runs_from_both_sides_and_on_their_limits(spark, tmp_dir):
    def run(name, files, failed, end):
        return [(name, "load", f"{k}.csv", "t", "RAGGED" if k < failed else "LOADED", 1, at(1, 1), end) for k in range(files)]

    rows = (run("on", 20, 1, at(1, 2)) + run("slow", 1, 0, at(1, 2, 1)) + run("bad", 20, 4, at(1, 1)) + run("two", 1, 0, at(1, 3)))
    runs = spark.createDataFrame([("on", "INFO"), ("on", "CRITICAL"), ("on", "WARNING"), ("logged", "INFO")],
                                 "run_id string, outcome string")
    got = monitors.report_run_health(spark.createDataFrame(rows, AUDIT), runs, tmp_dir, "1").collect()
    assert {r.run_id: (r.n_files, r.n_failed, r.runtime_s, r.severity, r.log_outcome) for r in got} == {
        "on": (20, 1, 3600, "INFO", "CRITICAL"), "slow": (1, 0, 3660, "WARNING", None), "bad": (20, 4, 0, "CRITICAL", None),
        "two": (1, 0, 7200, "WARNING", None), "logged": (0, 0, None, None, "INFO")}
    keys = {r.alert_key for r in spark.read.parquet(f"{tmp_dir}/outbox").collect()}
    assert keys == {"run_slow", "run_bad", "run_two"}


def test_files_decode_to_text_that_encodes_to_the_same_bytes(spark):
    files = {"utf": ["é".encode(), b"plain", b""], "latin": [b"plain \x85\xe9", "é".encode(), b"\xef\xbb\xbf\r\x00"],
             "ascii": [b"a"], "cut": [b"\xe6\xbc"]}
    rows = [(name, k, bytearray(data)) for name, lines in files.items() for k, data in enumerate(lines)]
    got = decode_files(spark.createDataFrame(rows, "file_path string, line_no long, data binary")).collect()
    assert len(got) == len(rows)
    assert all(r.text.encode(r.encoding) == files[r.file_path][r.line_no] for r in got)
    assert {r.file_path: r.encoding for r in got} == {"utf": "UTF-8", "latin": "ISO-8859-1", "ascii": "UTF-8", "cut": "ISO-8859-1"}
