"""Exact top-k search by inner product over sparse integer vectors.

Nothing is skipped: candidates lie in blocks with one posting list per term, and the rows of a group of
queries are scattered term by term into dense arrays with a score for every candidate of the block.  The best of each
block are selected by partition and merged over the blocks.  Every group of queries meets every block, each time
as a task of its own with bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.inputs import table

RESULTS = 10
QUERY_STEP = 100
SCALE = 1024
BLOCK_ROWS = 16384  # candidates that share posting lists
GROUP_ROWS = 2048  # queries that visit a block in one task
TOGETHER = 64  # queries whose scores are added up at once

Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def sparse_rows(rows: pa.Table) -> Rows:
    """Ids, and for each entry of the vectors the place of its row, its term and its weight."""
    terms = rows["terms"].combine_chunks()
    return (rows["vec_id"].to_numpy(), np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy()),
            terms.flatten().to_numpy(), rows["weights"].combine_chunks().flatten().to_numpy())


def by_term(rows: Rows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each term with the places of the rows that hold it and their weights."""
    _, places, terms, weights = rows
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(np.diff(terms[order], prepend=terms[order[:1]] - 1))
    for own in np.split(order, starts[1:]) if len(order) else []:
        yield terms[own[0]], places[own], weights[own]


def search(queries: Rows, candidates: Rows, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with ids and scores of its best ``k`` candidates but its own row, in no order."""
    ids = candidates[0]
    postings = {term: (places, weights) for term, places, weights in by_term(candidates)}
    for start in range(0, len(queries[0]), TOGETHER):
        asked = queries[0][start:start + TOGETHER]
        own = (queries[1] >= start) & (queries[1] < start + TOGETHER)
        scores = np.zeros((len(ids), len(asked)), np.int64)
        for term, askers, factors in by_term((asked, queries[1][own] - start, queries[2][own], queries[3][own])):
            if term in postings:
                places, weights = postings[term]
                row = np.zeros(len(asked), np.int64)
                row[askers] = factors
                scores[places] += weights[:, None] * row
        for query, line in zip(asked, np.ascontiguousarray(scores.T)):
            others = np.flatnonzero(ids != query)
            line = line[others]
            if len(line) > k:
                best = np.flatnonzero(line >= np.partition(line, -k)[-k])
                best = best[np.lexsort((ids[others[best]], -line[best]))[:k]]
                others, line = others[best], line[best]
            yield query, ids[others], line


def top_k(vectors: DataFrame, queries: Column, k: int = RESULTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row where ``queries`` holds.

    ``vectors`` has ``vec_id``, ``terms``, an array of different whole numbers, and ``weights``, the whole number
    that belongs to each.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Rows
    without terms have the score 0 with every other.  Rows with a null id or array take no part.  Of rows with
    one id, that with the smallest arrays counts.  Fewer rows come back where there are fewer candidates.  Scores must
    fit 64 bits.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("terms").cast("array<int>"),
                           F.col("weights").cast("array<long>"), F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter("vec_id IS NOT NULL AND terms IS NOT NULL AND weights IS NOT NULL")
            .groupBy("vec_id").agg(F.min(F.struct("terms", "weights", "asks")).alias("r")).select("vec_id", "r.*"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (-(-n // most) for n, most in zip(sizes, (BLOCK_ROWS, GROUP_ROWS)))

    def dealt(own: str, n: int, others: str, m: int) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(max(m, 1) - 1))
        place = F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
        return F.explode(F.transform(numbers, lambda other: F.struct(place.alias(own), other.alias(others))))

    columns = ["vec_id", "terms", "weights"]
    held = rows.select(dealt("block", blocks, "group", groups).alias("cell"), *columns)
    asking = rows.filter("asks").select(dealt("group", groups, "block", blocks).alias("cell"), *columns)

    def meet(asked: pa.Table, found: pa.Table) -> pa.Table:
        best = list(search(sparse_rows(asked), sparse_rows(found), k)) if len(asked) and len(found) else []
        return pa.table({
            "query_id": pa.array(np.repeat([b[0] for b in best], [len(b[1]) for b in best]).astype(np.int64)),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(b[1] for b in best)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(b[2] for b in best)]))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.groupBy("cell.group", "cell.block").cogroup(held.groupBy("cell.group", "cell.block"))
            .applyInArrow(meet, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or not wholly finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def best_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every 100th embedding among all embeddings, in whole numbers."""
    weights = table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), SCALE).alias("w"))
    entries = F.filter(F.transform("w", lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda e: e["x"] != 0)
    vectors = weights.select("vec_id", entries.alias("e")).select(
        "vec_id", F.col("e.i").alias("terms"), F.col("e.x").alias("weights"))
    return top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
