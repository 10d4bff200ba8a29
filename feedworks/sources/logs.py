"""Parsing of access-log lines, pipeline-log lines and quality-report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined log format plus a response time:
# client ident user [dd/Mon/yyyy:HH:mm:ss zone] "METHOD path protocol" status bytes
# ["referer" "agent"] [time]
_TIME = r"(\d{2}/[A-Za-z]{3}/\d{4}):(\d{2}:\d{2}:\d{2}) ([+-]\d{4})"
ACCESS_PATTERN = (r"^(\S+) \S+ \S+ \[" + _TIME + r"\] "
                  r'"([^" ]+) ([^" ]+) ([^" ]+)" (\d{3}) (\d+|-)'
                  r'(?: "[^"]*" "[^"]*")?(?: (\d+(?:\.\d+)?))?[ \t]*\z')
_TIME_PART = r"^\S+ \S+ \S+ \[" + _TIME + r"\]"
# What follows the request: bytes and response time are well formed on their own.
_END_PART = r'" \d{3} (\d+|-)(?: "[^"]*" "[^"]*")?(?: (\d+(?:\.\d+)?))?[ \t]*\z'
_REQUEST_PART = r'^\S+ \S+ \S+ \[[^\]]*\] "([^" ]+) ([^" ]+) ([^" ]+)"'


def _opt(line: Column, pattern: str, group: int) -> Column:
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, group))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One row per line: client_ip, ts (UTC), log_date (local date as written), method, path,
    status, bytes ('-' is 0) and response_time_ms (NULL when absent).

    A line that does not parse whole keeps status NULL; everything else is still filled where its own
    part is well formed.
    """
    line = F.col("line")
    full = line.rlike(ACCESS_PATTERN)
    local_time = F.concat_ws(" ", F.concat_ws(":", _opt(line, _TIME_PART, 1),
                                              _opt(line, _TIME_PART, 2)),
                             _opt(line, _TIME_PART, 3))
    has_time = line.rlike(_TIME_PART)
    client = F.regexp_extract(line, r"^([^ ]+) ", 1)
    bytes_txt, rt = _opt(line, _END_PART, 1), _opt(line, _END_PART, 2)
    return lines.select(
        "log_file", "line_no",
        F.nullif(client, F.lit("")).alias("client_ip"),
        F.when(has_time, F.try_to_timestamp(local_time, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
         .alias("ts"),
        F.when(has_time, F.try_to_date(_opt(line, _TIME_PART, 1), "dd/MMM/yyyy"))
         .alias("log_date"),
        _opt(line, _REQUEST_PART, 1).alias("method"),
        _opt(line, _REQUEST_PART, 2).alias("path"),
        F.when(full, F.regexp_extract(line, ACCESS_PATTERN, 8).try_cast("int")).alias("status"),
        F.when(bytes_txt == "-", F.lit(0)).otherwise(bytes_txt.try_cast("bigint")).cast("bigint").alias("bytes"),
        F.nullif(rt, F.lit("")).try_cast("double").alias("response_time_ms"),
    )


def normalize_url_path(path: Column | str) -> Column:
    """Cut at the first '?', then every all-digit segment becomes ':id'."""
    p = F.col(path) if isinstance(path, str) else path
    no_query = F.substring_index(p, "?", 1)
    return F.regexp_replace(no_query, r"(?<=/)[0-9]+(?=/|\z)", ":id")


def filter_log_day(parsed: DataFrame, day: str) -> DataFrame:
    """Lines whose written (local) date is ``day``."""
    return parsed.filter(F.col("log_date") == F.to_date(F.lit(day)))


PIPELINE_PATTERN = (r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[([^\]]+)\] "
                    r"(?:\[([^\] ]+:\d+)\] )?([\s\S]*)\z")


def parse_pipeline_log(lines: DataFrame) -> DataFrame:
    """Split ``[time] [LEVEL] [caller] message`` lines; console lines have no caller.

    ts is the written time (no zone conversion under a UTC session); other lines keep ts,
    level and caller NULL with the whole line as message.
    """
    line = F.col("line")
    m = line.rlike(PIPELINE_PATTERN)

    def g(i: int) -> Column:
        return F.regexp_extract(line, PIPELINE_PATTERN, i)

    return lines.select(
        "log_file", "line_no",
        F.when(m, F.try_to_timestamp(g(1), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("ts"),
        F.when(m, g(2)).alias("level"),
        F.when(m, F.nullif(g(3), F.lit(""))).alias("caller"),
        F.when(m, g(4)).otherwise(line).alias("message"),
        "line",
    )


REPORT_PATTERN = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[(PASS|WARN|FAIL)\] ([\s\S]*)\z"


def parse_check_report(lines: DataFrame) -> DataFrame:
    """Check-result lines ``[time] [STATUS] name: details`` as rows; other lines are skipped.

    The name runs to the first ': '; without one the whole rest is the name and details NULL.
    """
    line = F.col("line")
    rest = F.regexp_extract(line, REPORT_PATTERN, 3)
    cut = F.instr(rest, ": ")
    return (lines.filter(line.rlike(REPORT_PATTERN))
                 .select("log_file", "line_no",
                         F.try_to_timestamp(F.regexp_extract(line, REPORT_PATTERN, 1),
                                            F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
                         F.regexp_extract(line, REPORT_PATTERN, 2).alias("status"),
                         F.when(cut > 0, rest.substr(F.lit(1), cut - 1)).otherwise(rest)
                          .alias("check_name"),
                         F.when(cut > 0, rest.substr(cut + 2, F.length(rest)))
                          .alias("details")))


def pipeline_lines(lines: DataFrame) -> DataFrame:
    """Lines of pipeline logs (files named pipeline_*)."""
    return lines.filter(F.substring_index("log_file", "/", -1).startswith("pipeline_"))


def report_lines(lines: DataFrame) -> DataFrame:
    """Lines of quality reports (files named dq_report_*)."""
    return lines.filter(F.substring_index("log_file", "/", -1).startswith("dq_report_"))
