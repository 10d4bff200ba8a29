"""Fill-in-the-middle texts, exact top-k search and vector codes on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm import fill_in_middle, top_k, vector_codes

DOCS = "doc_id long, text string, n long, output string"


def rearranged_plainly(doc_id, text, seed, share, suffix_first):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(spark):
    rng = random.Random(1)
    rows = [(None, "a\nb", 0, "x"), (1, None, 0, ""), (2, "", 0, ""), (3, "has <S> in it\n", 0, ""), (4, "\n" * 5000, 0, ""),
            (5, "no line end", 0, ""), (6, "<\nP>\r\n😀 é\n", 0, ""), (6, "<\nP>\r\n😀 é\n", 0, "")]
    rows += [(k, "".join(rng.choices(["word ", "\n", "é", "<", "<P", "S>", "漢\n"], k=rng.randint(1, 90))), 0, "")
             for k in range(10, 400)]
    docs = spark.createDataFrame(rows, DOCS)
    for settings in ((7, 100, 50), (3, 60, 10)):
        made = fill_in_middle.fill_in_middle(docs, *settings)
        got = made.withColumn("back", fill_in_middle.original_text(F.col("form"), F.col("output"))).collect()
        assert Counter(map(tuple, got)) == Counter(
            (i, *rearranged_plainly(i, text or "", *settings), text or "") for i, text, *_ in rows)
        assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.filter("false")).count() == 0


def test_lanes_reach_every_cut():
    text = "".join("x" * (k % 7) + "\n" for k in range(1000)) + "end"
    lanes = fill_in_middle.LineLanes(text)
    ends = [0, *(m.end() for m in re.finditer("\n", text)), len(text)]
    assert [lanes.chars_before(k) for k in range(lanes.size + 1)] == ends and len(lanes.lanes) > 4


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 70)
    monkeypatch.setattr(top_k, "GROUP_ROWS", 20)
    rng = random.Random(2)
    rows = []
    for k in range(400):
        terms = rng.sample(range(30), rng.randint(0, 8))
        rows.append((k, terms, [rng.randint(-3, 3) for _ in terms]))
    rows += [(k, [1, 2], [3, 3]) for k in range(400, 600)]  # many ties
    odd = [(None, [1], [9]), (700, None, [1]), (701, [1], None), (5, [40], [9]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, terms array<int>, weights array<long>")
    vectors = {i: dict(zip(t, w)) for i, t, w in rows}
    vectors[5] = dict(zip(*min(rows[5][1:], ([40], [9]))))
    want = []
    for q in range(0, 600, 9):
        scores = [(-sum(w * vectors[q].get(t, 0) for t, w in v.items()), i) for i, v in vectors.items() if i != q]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    got = top_k.top_k(frame, F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, got.collect())) == want
    few = top_k.top_k(frame.filter("vec_id < 3"), F.lit(True))
    assert few.groupBy("query_id").count().filter("count = 2").count() == 3
    assert top_k.top_k(frame.filter("false"), F.lit(True)).count() == 0


def codes_plainly(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        near = far.argmin(axis=2)
        for p, j in np.ndindex(books.shape[:2]) if step < rounds else ():
            own = cut[near[:, p] == j, p]
            if len(own):
                books[p, j] = own.sum(axis=0) // len(own)
    return near, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("count", [300, 9])
def test_vector_codes_equal_full_rescans(spark, count):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-6, 6, (count, 12))  # coarse, so that many distances tie
    vectors[count // 2:count // 2 + 3] = vectors[0]
    rows = [(k, None if k % 4 == 0 else k % 4, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(-5, 1, None), (1000, 1, [1, 2])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").repartition(5)
    codes, books = vector_codes.encode(frame, parts=4, entries=16, rounds=5)
    near, error, want = codes_plainly(vectors, 4, 16, 5)
    got = sorted(map(tuple, codes.select("vec_id", "entry", "error").collect()))
    assert np.array_equal(books, want)
    assert got == [(k, near[k].tolist(), error[k]) for k in range(count)]


def test_vector_codes_of_no_vectors(spark):
    frame = spark.createDataFrame([(1, 1, None)], "vec_id long, label int, vector array<long>")
    codes, books = vector_codes.encode(frame)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.encode(frame.select("vec_id", "label", F.array(F.lit(1)).alias("vector")))


def test_components_are_rounded_down(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "e array<float>").select(top_k.whole_numbers(F.col("e"), 1024))
    assert [r[0] for r in frame.collect()] == [[512, -1], None, None, None, None, []]
