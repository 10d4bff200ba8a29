"""API paging and JSON record flattening compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from feedworks.queries import files
from feedworks.sources import api

from conftest import data_root
from test_feeds_brute_force import dump, parse_exact, table

PAGE_SIZES = {("vendor-a", "orders"): 500, ("vendor-a", "inventory"): 1000,
              ("vendor-b", "transactions"): 200, ("vendor-c", "shipments"): 500}


def envelope(body):
    value = parse_exact(body)
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return []
    fields = {}
    for k, v in value[1]:
        fields.setdefault(k, v)
    for key in ("data", "results", "records"):
        if key in fields and fields[key] is not None and fields[key] is not False:
            chosen = fields[key]
            return [dump(x) for x in chosen] if isinstance(chosen, list) else []
    return []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unwrap_envelope(spark, scale):
    want = Counter()
    for r in table(scale, "api_pages"):
        if r["http_status"] != 200:
            continue
        for i, rec in enumerate(envelope(r["body"]), 1):
            want[(r["vendor"], r["endpoint"], r["scope"], r["req_date"], r["page"], r["attempt"],
                  i, rec)] += 1
    got = Counter(tuple(r) for r in files.unwrap_envelope(spark, data_root(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_api_feed_collect(spark, scale):
    requests = defaultdict(lambda: defaultdict(list))
    for r in table(scale, "api_pages"):
        key = (r["vendor"], r["endpoint"], r["scope"], r["req_date"])
        requests[key][r["page"]].append(r)
    want = Counter()
    for key, pages in requests.items():
        size = PAGE_SIZES.get(key[:2])
        page = 1
        while page <= 100:
            ok = sorted((a for a in pages.get(page, []) if a["http_status"] == 200),
                        key=lambda a: a["attempt"])
            if not ok:
                break
            recs = envelope(ok[0]["body"])
            for i, rec in enumerate(recs, 1):
                want[(*key, page, i, rec)] += 1
            if not recs or (size is not None and len(recs) < size):
                break
            page += 1
    got = Counter(tuple(r) for r in files.api_feed_collect(spark, data_root(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_json_records(spark, scale):
    want = Counter()
    for r in table(scale, "json_drops"):
        if not r["file_path"].rsplit("/", 1)[-1].startswith("product_catalog_"):
            continue
        value = parse_exact(r["doc"])
        if value is None:
            continue
        items = value if isinstance(value, list) else [value] if isinstance(value, tuple) else []
        records = []
        for item in items:
            pairs = {}
            for k, v in (item[1] if isinstance(item, tuple) and item[0] == "obj" else []):
                pairs[k] = v
            records.append(pairs)
        columns = []
        for rec in records:
            for k in rec:
                if k not in columns:
                    columns.append(k)
        for n, rec in enumerate(records, 1):
            for pos, col in enumerate(columns, 1):
                v = rec.get(col)
                if v is None:
                    text = None
                elif isinstance(v, tuple) and v[0] == "num":
                    text = v[1]
                elif isinstance(v, str):
                    text = v
                elif v is True or v is False:
                    text = "true" if v else "false"
                else:
                    text = dump(v)
                want[(r["file_path"], n, pos, col, text)] += 1
    got = Counter(tuple(r) for r in files.flatten_json_records(spark, data_root(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_feed_load(spark, scale):
    want = Counter()
    for r in table(scale, "json_drops"):
        if not r["file_path"].startswith("incoming/"):
            continue
        value = parse_exact(r["doc"])
        if value is None:
            continue
        items = value if isinstance(value, list) else [value] if isinstance(value, tuple) else []
        for n, item in enumerate(items, 1):
            pairs = {}
            for k, v in (item[1] if isinstance(item, tuple) and item[0] == "obj" else []):
                pairs[k] = v
            for k, v in pairs.items():
                if v is None:
                    text = None
                elif isinstance(v, tuple) and v[0] == "num":
                    text = v[1]
                elif isinstance(v, str):
                    text = v
                elif v is True or v is False:
                    text = "true" if v else "false"
                else:
                    text = dump(v)
                want[(r["file_path"].rsplit("/", 1)[-1], n, k, text)] += 1
    got = Counter(tuple(r) for r in files.json_feed_load(spark, data_root(scale)).collect())
    assert got == want


def test_fixed_width_comma_option(spark):
    root = data_root("sf0.01")
    plain = {(r.file_path, r.line_no): r.notes for r in files.read_fixed_width(spark, root).collect()}
    swapped = {(r.file_path, r.line_no): r.notes
               for r in files.read_fixed_width(spark, root, replace_commas=True).collect()}
    assert plain.keys() == swapped.keys()
    assert all((v or "").replace(",", ";") == (swapped[k] or "") for k, v in plain.items())
    assert any("," in (v or "") for v in plain.values())


def test_fetch_pages_follows_paging_rules(spark):
    calls = {}

    def made_up_fetcher(vendor, endpoint, scope, req_date, page):
        # Pages of a made-up API used only by this test: scope 'full' has two full pages and a
        # short third; 'flaky' fails page 1 once, then serves one short page; 'down' always fails.
        import json as _json
        if scope == "down":
            return 503, "unavailable"
        if scope == "flaky":
            calls[(scope, page)] = calls.get((scope, page), 0) + 1
            if calls[(scope, page)] == 1:
                return 503, "busy"
            return 200, _json.dumps({"data": [{"id": 1}]})
        n = 2 if page < 3 else 1
        return 200, _json.dumps({"page": page, "results": [{"id": page * 10 + i} for i in range(n)]})

    reqs = spark.createDataFrame(
        [("v", "e", s, dt.date(2024, 3, 1)) for s in ("full", "flaky", "down")],
        "vendor string, endpoint string, scope string, req_date date")
    sizes = {("v", "e"): 2}
    pages = api.fetch_pages(reqs, made_up_fetcher, sizes=sizes, retry_wait=0, pause=0,
                            partitions=1).persist()
    got = sorted((r.scope, r.page, r.attempt, r.http_status) for r in pages.collect())
    assert got == [("down", 1, 1, 503), ("down", 1, 2, 503), ("flaky", 1, 1, 503),
                   ("flaky", 1, 2, 200), ("full", 1, 1, 200), ("full", 2, 1, 200),
                   ("full", 3, 1, 200)]
    recs = sorted((r.scope, r.page, r.position) for r in api.collect_api_records(pages, sizes=sizes).collect())
    assert recs == [("flaky", 1, 1), ("full", 1, 1), ("full", 1, 2), ("full", 2, 1),
                    ("full", 2, 2), ("full", 3, 1)]
    failed = [r.scope for r in api.failed_requests(pages, sizes=sizes).collect()]
    assert failed == ["down"]


def test_every_failed_request_is_reported(spark):
    # Made-up pages of two records each; a request is named after what is wrong with it.
    day = dt.date(2024, 3, 1)

    def body(n):
        return '{"data": [' + ",".join(str(k) for k in range(n)) + "]}"

    recorded = [("complete", 1, 1, 200, body(2)), ("complete", 2, 1, 200, body(1)), ("complete", 3, 1, 503, "down"),
                ("first page missing", 2, 1, 200, body(2)),
                ("ends after a full page", 1, 1, 200, body(2)), ("ends after a full page", 2, 1, 200, body(2)),
                ("gap", 1, 1, 200, body(2)), ("gap", 3, 1, 200, body(1)),
                ("failed twice", 1, 1, 503, "down"), ("failed twice", 1, 2, 503, "down"),
                ("empty", 1, 1, 503, "down"), ("empty", 1, 2, 200, body(0)),
                ("last allowed page", 1, 1, 200, body(2)), ("last allowed page", 2, 1, 200, body(2)),
                ("last allowed page", 3, 1, 200, body(2)), ("last allowed page", 4, 1, 200, body(2))]
    pages = spark.createDataFrame([("v", "e", r[0], day, *r[1:]) for r in recorded],
                                  "vendor string, endpoint string, scope string, req_date date, page int, "
                                  "attempt int, http_status int, body string")
    read = api.pages_read(pages, api.successful_pages(pages, 3), {("v", "e"): 2}, 3)
    failed = {r["scope"]: r["failed_page"] for r in api.request_failures(read).collect()}
    assert failed == {"first page missing": 1, "ends after a full page": 3, "gap": 2, "failed twice": 1}
    docs = {r["scope"]: r["doc"] for r in api.request_documents(read).collect()}
    assert docs == {"complete": "[0,1,0]", "first page missing": "[]", "ends after a full page": "[0,1,0,1]",
                    "gap": "[0,1]", "failed twice": "[]", "empty": "[]", "last allowed page": "[0,1,0,1,0,1]"}
    assert api.request_records(read).count() == 3 + 4 + 2 + 6
