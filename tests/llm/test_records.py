"""Web archives, nearest neighbours and chat formatting on small made-up rows."""

from __future__ import annotations

import io
import json
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedworks.llm import neighbours, tool_calls, warc, zip_archive


def test_pages_come_back_from_their_archives(spark, tmp_dir):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c\r\nX: y", big + " "), (4, "http://d", None),
            (5, "", "short"), (6, "http://f", "short"), (None, "http://g", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    made = warc.write_packages(warc.choose_revisits(pages), tmp_dir, package_bytes=300)
    got = {r["page_id"]: r for r in warc.read_packages(made, with_payload=True).collect()}
    assert len(got) == 7 and made.agg(F.sum("n_records")).first()[0] == 7
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload"]) == ("revisit", 2, None)
    assert got[1]["payload_bytes"] == got[2]["payload_bytes"] == len(big.encode())
    assert all(got[k]["record_type"] == "response" for k in (2, 3, 4, 5, 6, None))
    assert all((got[r[0]]["payload"] or b"").decode() == (r[2] or "") for r in rows if r[0] != 1)
    empty = warc.write_packages(warc.choose_revisits(pages.filter("false")), tmp_dir)
    assert warc.read_packages(empty).count() == 0


def test_directory_with_comment_and_wide_sizes():
    store = io.BytesIO()
    with zipfile.ZipFile(store, "w") as z:
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"0123456789")
        z.writestr("packed", b"a" * 100, zipfile.ZIP_DEFLATED)
        z.comment = b"PK\x05\x06 is not the end"
    file = pa.PythonFile(io.BytesIO(store.getvalue()), mode="r")
    found = zip_archive.members(file)
    assert zip_archive.read_range(file, zip_archive.stored_start(file, found["wide"]) + 3, 4) == b"3456"
    with pytest.raises(ValueError):
        zip_archive.stored_start(file, found["packed"])
    with pytest.raises(ValueError):
        zip_archive.members(pa.PythonFile(io.BytesIO(b"no package" * 9), mode="r"))


def test_many_members_use_the_wide_end_record(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    store = io.BytesIO()
    with zipfile.ZipFile(store, "w") as z:
        for k in range(5):
            z.writestr(f"m{k}", str(k))
    file = pa.PythonFile(io.BytesIO(store.getvalue()), mode="r")
    assert list(zip_archive.members(file)) == [f"m{k}" for k in range(5)]


def test_nearest_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:200] = vectors[0]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0, 2.0]),
           (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len(set(best) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.9 * 20 * 30 and got.query_id.nunique() == 30
    assert neighbours.nearest(frame.filter("false"), F.lit(True)).count() == 0


CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"


def test_calls_are_linked_ordered_and_checked(spark):
    """All turns, calls and results are made up."""
    schema = json.dumps({"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}})
    calls = spark.createDataFrame(
        [(1, 1, "a", "add", '{"n": 2.0, "b": [1]}', ["b", "zz"]), (1, 1, "b", "add", '{"n": 1}', ["c"]),
         (1, 1, "c", "add", '{"n": "x"}', None), (1, 2, "d", "nope", "{}", None), (1, 2, "e", "add", "{", None),
         (1, 3, "f", "add", '{"n": 1}', ["g"]), (1, 3, "g", "add", '{"n": 1}', ["f"]),
         (2, 1, "a", "add", '{"n": 1}', []), (2, 1, "a", "add", '{"n": 1}', []), (2, 2, None, "add", '{"n": 1}', None)],
        CALLS)
    results = spark.createDataFrame([(1, "a", "3"), (1, "b", None), (1, "q", "lost"), (1, "a", "4")],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", schema)], "name string, schema string")
    said = spark.createDataFrame([(1, 0, "user", 'say "hi"'), (1, 0, "user", None)],
                                 "conv_id long, turn long, role string, text string")
    rows = tool_calls.format_chats(said, calls, results, tools).collect()
    made = {(r["conv_id"], r["call_id"]): r for r in rows if r["part"] == tool_calls.CALL}
    assert [made[1, k]["step"] for k in "abc"] == [2, 1, 0]
    assert {k: made[1, k]["status"] for k in "abcdefg"} == {
        "a": "ok", "b": "ok", "c": "bad_arguments", "d": "unknown_tool", "e": "bad_json", "f": "circular",
        "g": "circular"}
    assert made[2, "a"]["status"] == made[2, None]["status"] == "unanswered"
    assert made[1, "a"]["json"] == '{"arguments":{"b":[1],"n":2},"id":"a","name":"add","type":"tool_call"}'
    returned = {r["call_id"]: (r["status"], json.loads(r["json"])["content"])
                for r in rows if r["part"] == tool_calls.RESULT and r["status"] != "repeated_id"}
    assert returned == {"a": ("ok", "3"), "b": ("ok", None), "q": ("orphan", "lost")}
    assert [json.loads(r["json"]) for r in rows if r["part"] == 0 and "hi" in r["json"]] == [
        {"content": 'say "hi"', "role": "user", "type": "message"}]


def test_calls_and_results_with_repeated_ids_are_kept(spark):
    """All calls and results are made up."""
    calls = spark.createDataFrame(
        [(1, turn, "call_0", "add", f'{{"n":{turn}}}', None) for turn in (3, 1, 2, 2)]
        + [(1, turn, None, "add", "{}", None) for turn in (1, 2)], CALLS)
    results = spark.createDataFrame([(1, "call_0", c) for c in ("x", "y", "y", None)],
                                    "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", "{}")], "name string, schema string")
    said = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rows = tool_calls.format_chats(said, calls, results, tools).collect()
    made = sorted((r["call_id"] or "", r["turn"], r["status"]) for r in rows if r["part"] == tool_calls.CALL)
    assert made == [("", 1, "unanswered"), ("", 2, "unanswered"), ("call_0", 1, "ok"),
                    ("call_0", 2, "repeated_id"), ("call_0", 3, "repeated_id")]
    returned = {json.loads(r["json"])["content"]: r["status"] for r in rows if r["part"] == tool_calls.RESULT}
    assert returned == {"x": "ok", "y": "repeated_id", None: "repeated_id"} and len(rows) == 8


def test_unusual_schemas_and_arguments_get_a_status(spark):
    """All tools and calls are made up."""
    schemas = {"either": {"properties": {"n": {"type": ["integer", "null"]}}}, "any": {"properties": {"n": True}},
               "none": {"properties": {"n": False}}, "whole": {"properties": {"n": {"type": "integer"}}},
               "odd": {"properties": {"n": {"type": "whatever"}}}, "list": []}
    tools = [(name, json.dumps(schema)) for name, schema in schemas.items()] + [("broken", "{")]
    asked = {("either", "null"): "ok", ("either", '"x"'): "bad_arguments", ("any", "[1]"): "ok", ("none", "1"): "bad_arguments",
             ("whole", "9" * 400): "ok", ("whole", "2.5"): "bad_arguments", ("whole", "true"): "bad_arguments",
             ("any", r'"\ud800"'): "ok", ("odd", "1"): "bad_schema", ("list", "1"): "bad_schema", ("broken", "1"): "bad_schema",
             ("any", "[" * 90_000 + "]" * 90_000): "too_deep", ("any", "1" + "0" * 5000): "bad_json"}
    calls = [(1, 1, str(k), name, f'{{"n":{n}}}', None) for k, (name, n) in enumerate(asked)]
    rows = tool_calls.format_chats(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"), spark.createDataFrame(calls, CALLS),
        spark.createDataFrame([(1, c[2], "") for c in calls], "conv_id long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, schema string")).filter("part = 1").collect()
    assert {int(r["call_id"]): r["status"] for r in rows} == dict(enumerate(asked.values()))
    assert all(json.loads(r["json"])["id"] == r["call_id"] for r in rows if r["status"] == "ok" and r["call_id"] != "4")
