"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

Two 64-bit fingerprints are linked if at most three bits differ.  Cut into four segments of 16 bits, two
linked fingerprints agree in one segment, and of the two halves of the other 48 bits one differs in at most
one bit.  The perfect binary Golay code maps 23 bits of that half to nearby code words: one, or six for a word
that lies between several, and words that differ in up to two bits always share one.  A key joins the
agreeing segment with a code word's number; fingerprints that share a key are compared in full.

Equal fingerprints are merged first, and of the links within a key only a spanning set leaves the task, so a
large group of copies costs little more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.components import components, local_roots
from feedworks.llm.inputs import checkpointed, table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3  # what the keys are built for
HASH_SEED = 42
GOLAY = 0b101011100011  # generator polynomial of the [23, 12] code
DENSE_RUN = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    last = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    if words == 3 and len(parts) >= 3:
        hashes = [digest(b"%b %b %b" % x, HASH_SEED) for x in zip(parts, parts[1:], parts[2:])]
    else:
        hashes = [digest(b" ".join(parts[k:k + words]), HASH_SEED) for k in range(last)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


@cache
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of 12-bit numbers times x^11, and for every remainder the error patterns to try.

    A pattern turns a word into a code word near it.  Where the nearest is three bits away, five more are four
    bits away; otherwise the pattern of the nearest is repeated.
    """
    def remainder(word: int) -> int:
        for k in range(22, 10, -1):
            if word >> k & 1:
                word ^= GOLAY << (k - 11)
        return word

    single = [remainder(1 << k) for k in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            rest = 0
            for k in places:
                rest ^= single[k]
            near = found[rest]
            if weight < 4 or near[0].bit_count() == 3:
                near.append(sum(1 << k for k in places))
    return (np.array([remainder(k << 11) for k in range(4096)]),
            np.array([(near * 6)[:6] for near in found]))


def golay_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the numbers of six nearby code words, with repeats where there is only one."""
    remainders, errors = golay_errors()
    rest = remainders[words >> 11] ^ (words & 2047)
    return (words[:, None] ^ errors[rest]) >> 11


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the given fingerprints, and the place of the fingerprint that each belongs to."""
    keys, owners = [], []
    segments = [(prints >> np.uint64(16 * k)).astype(np.int64) & 0xFFFF for k in range(4)]
    for k in range(4):
        a, b, c = (segments[j] for j in range(4) if j != k)
        for half, bits in enumerate((a | (b & 0x7F) << 16, c | (b >> 9) << 16)):
            near = golay_keys(bits)
            own = (((k << 1 | half) << 16 | segments[k])[:, None] << 12) | near
            new = np.ones(own.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :1]
            keys.append(own[new])
            owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def close_pairs(groups: np.ndarray, prints: np.ndarray,
                split: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within a group (groups lie together) that differ in at most three bits."""
    left, right = [], []
    if split and len(groups):
        edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
        dense = np.repeat(np.diff(edges) > DENSE_RUN, np.diff(edges))
        if dense.any():  # of four parts of the bits, one agrees: compare within equal parts only
            places = np.flatnonzero(dense)
            for k in range(4):
                part = prints[places] >> np.uint64(16 * k) & np.uint64(0xFFFF)
                order = np.lexsort((part, groups[places]))
                ids = np.cumsum(np.r_[True, (np.diff(part[order].astype(np.int64)) != 0)
                                      | (np.diff(groups[places][order]) != 0)])
                a, b = close_pairs(ids, prints[places][order], split=False)
                left.append(places[order][a])
                right.append(places[order][b])
            keep = np.flatnonzero(~dense)
            a, b = close_pairs(groups[keep], prints[keep], split=False)
            return np.concatenate([*left, keep[a]]), np.concatenate([*right, keep[b]])
    at, step = np.arange(len(groups)), 0
    while len(at):
        step += 1
        at = at[at + step < len(groups)]
        at = at[groups[at] == groups[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_DISTANCE]
        left.append(near)
        right.append(near + step)
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for k in range(0, len(prints), 20_000):
            part = prints[k:k + 20_000]
            keys, owners = keys_of(part.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"key": keys, "print": part[owners]})


def _emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning set of the links within each key; rows come sorted by key."""
    keys = prints = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        done = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
        yield from _links(keys[:done], prints[:done])
        keys, prints = keys[done:], prints[done:]
    yield from _links(keys, prints)


def _links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    a, b = close_pairs(keys, prints.view(np.uint64))
    if len(a):
        nodes, roots = local_roots(prints[a], prints[b])
        apart = nodes != roots
        yield pa.RecordBatch.from_pydict({"a": nodes[apart], "b": roots[apart]})


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row.

    A component holds all rows that reach each other over links of at most three differing bits; its id is
    the smallest ``doc_id`` in it (null if all are null).  A null or empty text has fingerprint zero and is
    linked like any other.  Repeated rows and null ids keep their rows; other columns are not read.
    """
    rows = checkpointed(fingerprints(docs, words))
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    keyed = distinct.select("print").mapInArrow(_emit_keys, "key long, print long")
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_emit_links, "a long, b long"))
    roots = components(links).withColumnRenamed("node", "print")
    firsts = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    members = firsts.join(smallest, "root").select("print", "component_id")
    return rows.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their component: those with its smallest ``doc_id``.

    Rows that repeat an id share its fate.  Rows without an id stay if no row of their component has one.
    """
    marks = near_duplicates(docs)
    kept = marks.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document of a data folder."""
    return near_duplicates(table(spark, root, "documents"))
