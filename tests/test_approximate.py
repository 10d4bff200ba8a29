"""Approximate aggregates stay within their stated error of exact answers computed here."""

from __future__ import annotations

import math
from collections import defaultdict

from feedworks.queries import logs
from feedworks.sources.logs import normalize_url_path

from conftest import data_root


def test_latency_quantiles_within_rank_error(spark):
    root = data_root("sf0.1")
    parsed = logs.parsed_access(spark, root)
    exact = defaultdict(list)
    rows = parsed.filter("response_time_ms is not null and path is not null").select(
        normalize_url_path("path").alias("endpoint"), "response_time_ms").collect()
    for r in rows:
        exact[r.endpoint].append(r.response_time_ms)
    got = {r.endpoint: r for r in logs.endpoint_latency_quantiles(spark, root).collect()}
    assert set(got) == set(exact)
    for endpoint, times in exact.items():
        times.sort()
        n = len(times)
        r = got[endpoint]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for t in times if t < v) + 1
            hi = sum(1 for t in times if t <= v)
            assert v in times
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (endpoint, q)


def test_distinct_clients_within_five_percent(spark):
    root = data_root("sf0.1")
    parsed = logs.parsed_access(spark, root).filter("client_ip is not null and log_date is not null")
    exact = defaultdict(set)
    lines = defaultdict(int)
    for r in parsed.select("log_date", "client_ip").collect():
        exact[r.log_date].add(r.client_ip)
        lines[r.log_date] += 1
    got = {r.log_date: r for r in logs.distinct_clients_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for day, clients in exact.items():
        assert got[day].n_lines == lines[day]
        assert abs(got[day].n_clients - len(clients)) <= 0.05 * len(clients)
