"""Exact deduplication of texts by a distributed content sort.

Spark samples splitters over the start of the normalised text, its digest and the id, deals the rows
out by them and sorts each partition on disk where memory is short.  Equal texts then lie next to each
other, and each row's text is compared in full with its neighbour's.  The id is part of the sort key, so a
text with very many copies spreads over several partitions; the few runs that touch a partition's edge
are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import checkpointed, table

SPACE = r"[\x20\x09-\x0D]+"
# Characters of the normalised text that the sampled splitters see; the digest tells longer texts apart.
KEY_CHARS = 32


def normalised(text: str) -> F.Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal neighbours in one sorted partition.

    Input columns: row, id, digest, text.  Output: row, id, digest, first id and length of the run within
    this partition, whether the row is the run's first, and whether the run touches the partition's edge.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []  # rows of the run that is still open, without their text
    last_text = None
    first_run = True

    def emit(rows: pa.Table, starts: np.ndarray, closed: bool) -> Iterator[pa.RecordBatch]:
        nonlocal first_run
        if not rows.num_rows:
            return
        sizes = np.diff(np.append(starts, rows.num_rows))
        lead = np.zeros(rows.num_rows, bool)
        lead[starts] = True
        edge = np.zeros(len(starts), bool)
        edge[0] = first_run
        edge[-1] |= closed
        first_run = False
        heads = rows["id"].combine_chunks().take(pa.array(np.repeat(starts, sizes)))
        out = pa.table({"row": rows["row"], "id": rows["id"], "digest": rows["digest"], "head": heads,
                        "size": np.repeat(sizes, sizes), "lead": lead, "edge": np.repeat(edge, sizes),
                        "part": np.full(rows.num_rows, part, np.int32)})
        yield from out.combine_chunks().to_batches()

    open_start = None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(3)
        new = np.ones(batch.num_rows, bool)
        if batch.num_rows > 1:
            new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last_text is None or text[0].as_py() != last_text
        last_text = text[-1].as_py()
        held.append(batch.select([0, 1, 2]))
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        before = sum(b.num_rows for b in held[:-1])
        rows = pa.Table.from_batches(held)
        starts = starts + before
        if open_start is not None:
            starts = np.insert(starts, 0, 0)
        done = int(starts[-1])
        if done:
            yield from emit(rows.slice(0, done), starts[:-1], closed=False)
        held = rows.slice(done).to_batches()
        open_start = 0
    if held:
        yield from emit(pa.Table.from_batches(held), np.array([0]), closed=True)


def mark_copies(docs: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Mark, for every row, the group of equal texts it belongs to and whether it stays.

    Returns ``row`` (a struct of the ``payload`` columns), ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Of each group the row with the smallest ``doc_id`` stays; null ids come last, and of
    rows that repeat one id exactly one stays.  Null texts count as empty, and an empty table gives an
    empty result.  Other columns may have any names; they are only read if they are in ``payload``.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in payload or ["doc_id"]]).alias("row"),
                       F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text"))
    keyed = (rows.withColumn("digest", F.sha2(normalised("text"), 256))
             .withColumn("start", F.substring(normalised("text"), 1, KEY_CHARS)))
    order = [F.col("start"), F.col("digest"), F.asc_nulls_last("id")]
    placed = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("row", "id", "digest", normalised("text").alias("text")))
    kind = placed.schema["row"].dataType.simpleString()
    marked = checkpointed(placed.mapInArrow(
        _runs, f"row {kind}, id long, digest string, head long, size long, lead boolean, edge boolean, "
               "part int"))
    # At most two runs of each partition touch an edge, so this table is always small.
    edges = (marked.filter("edge AND lead").groupBy("digest")
             .agg(F.min(F.struct(F.col("head").isNull().alias("none"), "head", "part")).alias("best"),
                  F.sum("size").alias("total"), F.count("*").alias("n")).filter("n > 1")
             .select("digest", "best", "total"))
    joined = marked.join(F.broadcast(edges), "digest", "left")
    alone = F.col("best").isNull()
    return joined.select(
        "row", F.col("id").alias("doc_id"),
        F.when(alone, F.col("head")).otherwise(F.col("best.head")).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        (F.col("lead") & (alone | (F.col("part") == F.col("best.part")))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the one with the smallest id is kept."""
    return mark_copies(docs, docs.columns).filter("kept").select("row.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the id that stays for its text, the number of copies, and whether it stays."""
    marks = mark_copies(table(spark, root, "documents").select("doc_id", "text"))
    return marks.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
