"""Packing of documents into training sequences without crossing documents.

Each document's ids are cut into pieces whose lengths are powers of two: as many pieces of the full
sequence length as fit, then one piece for each binary digit of the rest, longest first.  A piece is a
sequence of its own, so nothing is padded and no sequence holds two documents; sequences of equal length
go into one bucket and are batched together.  Documents are independent, so there is no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.bpe import SharedCodec
from feedworks.llm.inputs import table, tokenizer_file

SEQUENCE_LENGTH = 1024
END_ID = 0
ROWS = 500  # texts whose pieces are held at once


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` ids: full sequences, then falling powers of two."""
    rest = n % longest
    return ([longest] * (n // longest)
            + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1])


def pack(docs: DataFrame, tokenizer: str, longest: int = SEQUENCE_LENGTH, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``longest`` must be a power of two.  Every document ends with ``end_id``, so a null or empty text gives
    one piece of length 1.  ``with_ids`` adds the ids themselves.  ``bucket`` is the binary logarithm of the
    sequence's length.  Repeated rows give pieces of their own, null ids are kept, and columns other than
    ``doc_id`` and ``text`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    end = end_id.to_bytes(4, "little")
    shared = docs.sparkSession.sparkContext.broadcast(SharedCodec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value.codec
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            owner, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                data = codec.encode_bytes(text.as_py() or "") + end
                at = 0
                for n in piece_lengths(len(data) // 4, longest):
                    piece = data[4 * at:4 * (at + n)]
                    owner.append(k)
                    starts.append(at)
                    lengths.append(n)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(data) // 4)
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
                    at += n
            columns = [batch.column(0).take(pa.array(owner, pa.int64())),
                       *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
             + ", ids array<int>" * with_ids)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"), *["ids"] * with_ids)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, ready for batches of equal length."""
    packed.write.partitionBy("bucket").parquet(path)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document with the byte-level vocabulary of ``TOKENIZER_DIR``."""
    return pack(table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
