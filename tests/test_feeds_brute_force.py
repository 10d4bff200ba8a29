"""Feed readers and cleaning compared with straightforward Python over the same lines.

The Python versions read each file's lines in order with the ``csv`` and ``json`` modules and
apply the rules one row at a time; the Spark versions must give the same rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedworks.queries import cleaning, files
from feedworks.specs import ORDER_COLUMNS

from conftest import data_root


def table(scale: str, name: str):
    return pq.read_table(f"{data_root(scale)}/{name}.parquet").to_pylist()


def files_lines(scale: str, prefix: str):
    out = defaultdict(list)
    for r in table(scale, "drop_lines"):
        name = r["file_path"].rsplit("/", 1)[-1]
        if name.startswith(prefix) and name.endswith(".csv"):
            out[r["file_path"]].append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in out.items()}


def split(line: str):
    return next(csv.reader([line])) if line != "" else [""]


def blank(line: str, sep=","):
    return line.replace(sep, "").strip() == ""


def strip_line(no: int, line: str, repair=False) -> str:
    line = line[:-1] if line.endswith("\r") else line
    if (repair or no == 1) and line.startswith("\ufeff"):
        line = line[1:]
    return line


def us_date(v):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v or "")
    if not m:
        return v
    try:
        return dt.date(int(m[3]), int(m[1]), int(m[2])).isoformat()
    except ValueError:
        return v


def phone(v):
    if v is not None and re.fullmatch(r"(\d{3}|\(\d{3}\))[-. ]?\d{3}[-. ]?\d{4}", v):
        return "+1" + re.sub(r"\D", "", v)
    return v


def null_token(v):
    return None if v is not None and v.strip().lower() in ("null", "n/a", "none", "nil") else v


def bound(header, values, name):
    if name not in header:
        return None
    i = header.index(name)
    return (values[i] or None) if i < len(values) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_order_feed(spark, scale):
    want = Counter()
    for path, lines in files_lines(scale, "vendor-a_orders_").items():
        header = split(strip_line(*lines[0]))
        for no, line in lines[1:]:
            line = strip_line(no, line)
            if blank(line):
                continue
            vals = split(line)
            row = {c: bound(header, vals, c) for c in ORDER_COLUMNS}
            row = {c: v.strip(" \t\r\n") if v is not None else None for c, v in row.items()}
            for c in ("order_date", "ship_date"):
                row[c] = us_date(row[c])
            row["phone"] = phone(row["phone"])
            row = {c: null_token(v) for c, v in row.items()}
            want[(path, no, *[row[c] for c in ORDER_COLUMNS], dt.date(2024, 3, 31),
                  path.rsplit("/", 1)[-1])] += 1
    got = Counter(tuple(r) for r in cleaning.clean_order_feed(spark, data_root(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_delimited_feed(spark, scale):
    want = Counter()
    for path, lines in files_lines(scale, "vendor-a_orders_").items():
        header = split(strip_line(*lines[0]))
        for no, line in lines[1:]:
            line = strip_line(no, line)
            if line.strip() == "":
                continue
            vals = split(line)
            for i, name in enumerate(header):
                want[(path, no, name, (vals[i] or None) if i < len(vals) else None)] += 1
    got = Counter(tuple(r) for r in files.read_delimited_feed(spark, data_root(scale)).collect())
    assert got == want


def parse_exact(text):
    if text is None:
        return None
    if text.startswith("\ufeff"):
        text = text[1:]
    text = text.strip(" \t\n\r")

    def reject(name):
        raise ValueError(name)
    try:
        dec = json.JSONDecoder(object_pairs_hook=lambda p: ("obj", p), parse_float=lambda s: ("num", s),
                               parse_int=lambda s: ("num", s), parse_constant=reject)
        value, end = dec.raw_decode(text)
    except ValueError:
        return None
    return value if end == len(text) else None


def dump(v):
    if isinstance(v, tuple) and v[0] == "obj":
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x) for k, x in v[1]) + "}"
    if isinstance(v, tuple) and v[0] == "num":
        return v[1]
    if isinstance(v, list):
        return "[" + ",".join(dump(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_documents(spark, scale):
    valid, recs = Counter(), Counter()
    for r in table(scale, "json_drops"):
        doc = r["doc"]
        stripped = doc[1:] if doc.startswith("\ufeff") else doc
        value = parse_exact(doc)
        ok = value is not None or stripped.strip(" \t\n\r") == "null"
        n = len(value) if isinstance(value, list) else 1 if isinstance(value, tuple) and value[0] == "obj" else None
        valid[(r["file_path"], ok, n if ok else None)] += 1
        if ok:
            items = value if isinstance(value, list) else [value] if isinstance(value, tuple) and value[0] == "obj" else []
            for i, item in enumerate(items, 1):
                recs[(r["file_path"], i, dump(item))] += 1
    root = data_root(scale)
    assert Counter(tuple(r) for r in files.validate_json_docs(spark, root).collect()) == valid
    assert Counter(tuple(r) for r in files.read_json_records(spark, root).collect()) == recs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_write_feed_csv_reads_back(spark, scale):
    lines = [r.line for r in files.write_feed_csv(spark, data_root(scale)).collect()]
    parsed = list(csv.reader(lines))
    header, body = parsed[0], parsed[1:]
    source = [r for r in table(scale, "wh_shipments") if r["_load_date"] == dt.date(2024, 3, 30)]
    assert header == list(source[0].keys())
    want = Counter(tuple("" if v is None else str(v) for v in r.values()) for r in source)
    assert Counter(tuple(r) for r in body) == want
