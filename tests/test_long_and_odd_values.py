"""Single values that once ended a run, exact rounding, and writes that are repeated.  All rows are made up."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from feedworks.functions import jsontext
from feedworks.functions.amounts import rounded_ratio
from feedworks.functions.text import transliterate_ascii
from feedworks.sources.listing import read_dated_drops

CUSTOMERS = "raw_ingest.customer_data"


@pytest.mark.parametrize("text", ["[1,2]", "{}", "[]", '{"a":[{}, {"b":null}],"c":"x\\n"}', "[1,]", "[,1]", '{"a"}',
                                  '{"a":1,}', "{1:2}", "[1 2]", "]", "[}", "", '{"a":}', "-1.5e3", "01", "[true}", ":"])
def test_deep_parser_agrees_with_the_standard_one(text):
    try:
        json.loads(text)
        valid = True
    except ValueError:
        valid = False
    try:
        value, end = jsontext._parse_deep(text)
        assert (end == len(text)) == valid
        assert not valid or value == jsontext.parse_document(text)[1]
    except ValueError:
        assert not valid


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(1000, 200_001), (1, 8), (5, 0), (3 * 10**12, 7 * 10**12), (0, 4)], "a long, b long")
    got = [r[0] for r in rows.select(rounded_ratio(F.col("a"), F.col("b"), 2).cast("string")).collect()]
    assert got == ["0.00", "0.13", None, "0.43", "0.00"]


def test_dated_folders_count_at_any_depth(spark):
    paths = ["incoming/x/2024/01/02/a.csv", "incoming/2024/01/02/y/b.csv", "incoming/c.csv", "incoming/2024/13/02/d.csv"]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r["path"] for r in read_dated_drops(files, "2024-01-01", "2024-01-31").collect()} == set(paths[:3])


def test_accented_stroke_letters_fold(spark):
    row = spark.createDataFrame([("ǿǽǾ",)], "t string").select(transliterate_ascii("t")).first()
    assert row[0] == "oaeO"


def test_json_results_come_back_in_parts():
    doc = '[{"a": "' + "x" * 500_000 + '"}]'
    parts = list(jsontext.split_document.func(iter([pa.array([doc] * 12 + ["[1,"])])))
    assert len(parts) > 2 and max(p.nbytes for p in parts) < 3_000_000
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["n_records"] for r in rows] == [1] * 12 + [None] and not rows[-1]["valid"]


def test_a_document_is_parsed_one_record_at_a_time():
    doc = "[" + ",".join(['{"a": 1.50, "b": [1, 2, 3], "c": {"d": null}}'] * 20_000) + "]"
    tracemalloc.start()
    valid, n, records = jsontext.document_records(doc)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (valid, n, records[-1]) == (True, 20_000, '{"a":1.50,"b":[1,2,3],"c":{"d":null}}')
    assert peak < 5 * len(doc)
