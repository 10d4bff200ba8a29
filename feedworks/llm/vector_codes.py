"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are trained on all vectors by Lloyd's method in whole numbers.  Every part keeps its entry and the exact
distance to it between rounds.  Where that entry did not move, only the entries that moved can be nearer now, so the
part is compared with those alone; where it did move, all entries are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import stored, table
from feedworks.llm.top_k import whole_numbers

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part (row) to each entry (column)."""
    out = np.zeros((len(parts), len(entries)), np.int64)
    for mine, theirs in zip(parts.T, entries.T):
        gap = mine[:, None] - theirs
        out += gap * gap
    return out


def assign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``entry`` and ``distance`` of the parts at one position up to date with ``entries``.

    ``moved`` marks the entries that differ from those of the last call.  Of equally near entries the first one counts.
    """
    stale = np.flatnonzero(moved[entry])
    steady = np.flatnonzero(~moved[entry])
    if len(stale):
        near = distances(parts[stale], entries)
        entry[stale] = near.argmin(axis=1)
        distance[stale] = near.min(axis=1)
    active = np.flatnonzero(moved)
    if len(steady) and len(active):
        near = distances(parts[steady], entries[active])
        found, least = active[near.argmin(axis=1)], near.min(axis=1)
        better = (least < distance[steady]) | (least == distance[steady]) & (found < entry[steady])
        entry[steady[better]] = found[better]
        distance[steady[better]] = least[better]


def sums(parts: np.ndarray, entry: np.ndarray, entries: int) -> np.ndarray:
    """Number and sum of the parts assigned to each entry, one row per entry."""
    out = np.zeros((entries, parts.shape[1] + 1), np.int64)
    order = np.argsort(entry, kind="stable")
    starts = np.flatnonzero(np.diff(entry[order], prepend=-1))
    if len(starts):
        counted = np.column_stack([np.ones(len(parts), np.int64), parts])[order]
        out[entry[order[starts]]] = np.add.reduceat(counted, starts)
    return out


def assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with ``entry`` and ``distance`` of each part brought up to date, and one row of sums per task.

    ``books`` has the entries by part, entry and place within the part.  The rows of sums have no vector.
    """
    count, entries, width = books.shape
    kind = vectors.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            named = dict(zip(batch.schema.names, batch.columns))
            parts = named["vector"].flatten().to_numpy().reshape(len(batch), count, width)
            entry, distance = (named[c].flatten().to_numpy().reshape(len(batch), count).astype(np.int64)
                               for c in ("entry", "distance"))
            for k in range(count):
                assign(parts[:, k], books[k], moved[k], entry[:, k], distance[:, k])
                total[k] += sums(parts[:, k], entry[:, k], entries)
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * count)
            for name, values in (("entry", entry), ("distance", distance)):
                named[name] = pa.ListArray.from_arrays(ends, pa.array(values.ravel()), type=named[name].type)
            yield pa.RecordBatch.from_arrays(list(named.values()), schema=batch.schema)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([total.ravel()] if f.name == "sums" else [None], f.type) for f in batch.schema],
                schema=batch.schema)

    return vectors.filter("vector IS NOT NULL").mapInArrow(run, kind)


def moved_entries(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The means, rounded down, of the parts assigned to each entry; entries without parts stay."""
    count, entries, width = books.shape
    found = (rows.filter("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n"))
             .collect())  # one number for each component of the codebooks
    total = np.zeros(count * entries * (width + 1), np.int64)
    for r in found:
        total[r["pos"]] = r["n"]
    total = total.reshape(count, entries, width + 1)
    size = total[..., :1]
    return np.where(size > 0, total[..., 1:] // np.maximum(size, 1), books)


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
           rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``label``, ``vector``, an array of whole numbers), and the codebooks.

    The codes have ``vec_id``, ``label``, ``entry``, the number of the entry for each part, and ``error``, the sum of
    the squared distances.  Training starts from the vectors with the ``entries`` smallest ids, or all if there are fewer;
    of equal ids the smaller vector comes first, and null ids come last.  Null vectors are left out, as are those of
    another length than the first one; that length must be a multiple of ``parts``.  Sums must fit 64 bits.
    """
    rows = vectors.select("vec_id", "label", F.col("vector").cast("array<long>")).filter("vector IS NOT NULL")
    order = F.col("vec_id").asc_nulls_last()
    first = rows.orderBy(order, "vector").select("vector").limit(1).collect()
    size = len(first[0]["vector"]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == size)
    start = [r["vector"] for r in rows.orderBy(order, "vector").select("vector").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    nothing = F.array_repeat(F.lit(0).cast("long"), parts)
    state = rows.select("vec_id", "label", "vector", nothing.alias("entry"), nothing.alias("distance"),
                        F.lit(None).cast("array<long>").alias("sums"))
    moved, held = np.ones(books.shape[:2], bool), []
    for _ in range(rounds if start else 0):
        state = assigned(state, books, moved).persist()
        held.append(state)
        after = moved_entries(state, books)
        moved, books = (after != books).any(axis=2), after
        for old in held[:-1]:
            old.unpersist()
    if start:
        state = assigned(state, books, moved)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, x: a + x)
    codes = stored(state.filter("vector IS NOT NULL").select("vec_id", "label", "entry", error.alias("error")), "codes")
    for old in held[-1:]:
        old.unpersist()
    return codes, books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    vectors = table(spark, root, "embeddings").select(
        "vec_id", "label", whole_numbers(F.col("embedding"), SCALE).alias("vector"))
    codes, books = encode(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.concat_ws("", F.transform("entry", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")))
    return (codes.join(labels.withColumnRenamed("label", "of_label"), F.expr("label <=> of_label"))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
