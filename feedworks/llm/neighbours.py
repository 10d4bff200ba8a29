"""Approximate nearest neighbours by inner product, with collision counting.

Every block of vectors keeps one sorted array for each of many random projections.  A query opens a window
around its own value in every array and counts, for each vector, the windows that hold it.  The windows
widen step by step, which stands for hashing anew with wider buckets, until enough vectors lie in a set share
of them; those are compared with the query exactly.  Inner products are turned into distances by one more
dimension, which makes all vectors equally long.

Blocks have a bounded size and are independent: queries visit every block in turn, and each query's best
finds per block are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.inputs import table

NEIGHBOURS = 20
QUERY_STEP = 20
LEAST_PROJECTIONS = 64
COLLISION_SHARE = 0.6  # share of the windows that must hold a vector
CANDIDATES = 0.1  # share of a block after which windows stop to widen
LEAST_CANDIDATES = 400
FIRST_WINDOW, WIDER = 0.5, 1.2  # half-width in units of the range of the middle half of the values, and its growth
TOGETHER = 256  # queries whose windows widen together
BLOCK_ROWS = 8192
SEED = 7


class SortedProjections:
    """Index of one block of equally long vectors.

    The projections are the axes of one or more random rotations; those of one rotation keep the whole distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        """``length``: the largest norm of all vectors, of this block or another."""
        self.ids, self.vectors, self.length = ids, vectors, length
        n, size = vectors.shape
        rng = np.random.default_rng(SEED)
        self.axes = np.hstack([np.linalg.qr(rng.standard_normal((size + 1, size + 1)))[0]
                               for _ in range(math.ceil(LEAST_PROJECTIONS / (size + 1)))])
        rest = np.sqrt(np.maximum(0, length ** 2 - (vectors ** 2).sum(axis=1)))
        values = (vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.enough = min(n, max(LEAST_CANDIDATES, math.ceil(CANDIDATES * n)))
        middle_half = np.mean(self.values[:, 3 * n // 4] - self.values[:, n // 4])
        self.first_window = FIRST_WINDOW * (middle_half or length)

    def _ranks(self, places: np.ndarray, side: str = "left") -> np.ndarray:
        """Where the queries' values (rows) would stand in each sorted array."""
        return np.column_stack([v.searchsorted(p, side) for v, p in zip(self.values, places.T)])

    def candidates(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query, places of the vectors that collide with it often enough."""
        n, need = len(self.ids), math.ceil(COLLISION_SHARE * len(self.values))
        centres = queries @ self.axes[:-1] * (self.length / np.linalg.norm(queries, axis=1))[:, None]
        counts = np.zeros((len(queries), n), np.int32)
        found, searching, half = [np.zeros(0, int)] * len(queries), np.arange(len(queries)), self.first_window
        low = high = self._ranks(centres)
        while len(searching):
            wide_low = self._ranks(centres[searching] - half)
            wide_high = self._ranks(centres[searching] + half, "right")
            ends = (x.tolist() for x in (wide_low, low, high, wide_high))
            for query, *bounds in zip(searching, *ends):
                new = [part for o, a, b, c, d in zip(self.order, *bounds) for part in (o[a:b], o[c:d])]
                counts[query] += np.bincount(np.concatenate(new), minlength=n)
                found[query] = np.flatnonzero(counts[query] >= need)
            few = np.array([len(found[query]) < self.enough for query in searching])
            searching, low, high, half = searching[few], wide_low[few], wide_high[few], half * WIDER
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of its best ``k`` candidates but its own row."""
        for query_id, query, places in zip(query_ids, queries, self.candidates(queries)):
            places = places[self.ids[places] != query_id]
            scores = self.vectors[places] @ query
            best = np.lexsort((self.ids[places], -scores))[:k]
            yield self.ids[places[best]], scores[best]


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, is not all zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product; ties go to the smaller id.
    Vectors that are null, zero or not finite take no part, nor do rows without an id; vectors are compared
    with those of their own dimension, and never with a row of their own id.  Fewer rows come back where
    there are fewer candidates.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .filter(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .withColumn("size", F.size("embedding")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy("size").agg(  # one row for each dimension that occurs
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.max(norm).alias("longest"))
    rows = rows.join(F.broadcast(sizes), "size")
    stored = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asking = rows.filter("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["size", "block", "asks", "vec_id", "longest", "embedding"]
    both = (stored.withColumn("asks", F.lit(False)).select(columns)
            .unionByName(asking.withColumn("asks", F.lit(True)).select(columns)))

    def results(index: SortedProjections, asked: list) -> pa.RecordBatch:
        query_ids = np.array([i for i, _ in asked])
        found = list(index.search(query_ids, np.array([v for _, v in asked]), k))
        return pa.RecordBatch.from_pydict({
            "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([x for _, x in found])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stored, asked, index = None, [], [], None
        for batch in batches:
            for size, block, asks, vec_id, longest, vector in zip(
                    *(batch.column(c).to_pylist() for c in range(5)), _rows(batch.column(5))):
                if asked and ((size, block) != key or len(asked) == TOGETHER):
                    yield results(index, asked)
                    asked = []
                if (size, block) != key:
                    key, stored, index = (size, block), [], None
                if not asks:  # all vectors of a block come before its queries
                    stored.append((vec_id, vector))
                    continue
                if stored:
                    index = SortedProjections(np.array([i for i, _ in stored]), np.array([v for _, v in stored]), longest)
                    stored = []
                if index is not None:
                    asked.append((vec_id, vector))
        if asked:
            yield results(index, asked)

    found = (both.repartition("size", "block").sortWithinPartitions("size", "block", "asks")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _rows(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest rows of every 20th embedding among all embeddings."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
