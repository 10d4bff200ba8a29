"""Removal of long passages that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes repeats if it starts at two places of the corpus.  To find such places without
bringing the corpus together:

1. Every string picks its smallest short-gram hash, its anchor.  Neighbouring strings mostly share one, and a
   stretch of strings with the same anchor is one *context*.  Equal strings have equal anchors, so
   repeats can only lie in contexts of the same anchor.
2. Equal contexts are counted by their digests.  Copies of whole passages are settled by this alone, and each anchor goes on
   with its different contexts only, one text for each.
3. The texts of many anchors are put together, cut into small pieces from the anchor on, and sorted by suffix.
   Neighbours in the suffix array that begin with enough equal pieces show which contexts can share
   strings.  Within those, strings with equal 64-bit hashes count as equal.
4. The repeated strings are joined with all places of their context, and each document drops what they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import stored, table
from feedworks.llm.suffix_array import suffix_array

LENGTH = 400
GRAM = 32
PIECE = 16
BLOCK_CONTEXTS = 4096
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**62, 40, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes, built from those of half the length."""
    power, size = _BYTE[data], 1
    out, done = None, 0
    for k in range(length.bit_length()):
        if length >> k & 1:
            part = power[done:]
            out = part if out is None else out[:len(part)] * _FACTORS[2 * k] + part
            done += size
        if length >> (k + 1):
            power = power[:-size] * _FACTORS[2 * k + 1] + power[size:]
            size *= 2
    out = out[:max(0, len(data) - length + 1)]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    low, size = values, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size:width - size + n])


def contexts(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """A text's contexts: anchor, first string, number of strings, and whether the anchor occurs twice."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    width = length - gram + 1
    grams = gram_hashes(data, gram)
    low = sliding_minimum(grams, width)
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    n, anchors = np.diff(np.r_[first, len(low)]), low[first]
    # Occurrences of each anchor within its context, from the places of all grams that are low enough.
    places = np.flatnonzero(grams <= anchors.max())
    values, number = np.unique(grams[places], return_inverse=True)
    keys = np.sort(number * len(data) + places)
    start = np.searchsorted(values, anchors) * len(data) + first
    found = np.searchsorted(keys, start + n + width - 1) - np.searchsorted(keys, start)
    return anchors, first, n, found > 1


def sharing_contexts(owners: np.ndarray, texts: list[bytes], length: int, gram: int) -> np.ndarray:
    """Which texts may share a string of ``length`` bytes with another text of the same owner.

    Texts are cut into pieces from their anchor on, so equal strings are cut alike.  A text whose anchor occurs
    twice has no such fixed start and always counts as sharing.
    """
    need = (length - PIECE + 1) // PIECE
    marked = np.zeros(len(texts), bool)
    keys, places = [], []
    for k, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        grams = gram_hashes(data, gram)
        anchor = int(grams.argmin())
        marked[k] = (grams == grams[anchor]).sum() > 1
        whole = data[anchor % PIECE:]
        pieces = whole[:len(whole) // PIECE * PIECE].reshape(-1, PIECE).view("<u8")
        key = (pieces[:, 0] * _FACTORS[0] ^ pieces[:, 1] * _FACTORS[1]) * _FACTORS[2] ^ owners[k]
        keys += [key, np.zeros(1, np.uint64)]  # zero ends each text
        places.append(np.full(len(key) + 1, k))
    joined, place = np.concatenate(keys), np.concatenate(places)
    symbols = np.unique(joined, return_inverse=True)[1]
    order = suffix_array(symbols)
    near, after = order[:-1], order[1:]
    last = max(0, len(symbols) - need)
    fits = (near <= last) & (after <= last)
    near, after = near[fits], after[fits]
    for k in range(need):
        same = (symbols[near + k] == symbols[after + k]) & (joined[near + k] != 0)
        near, after = near[same], after[same]
    marked[place[near]] = marked[place[after]] = True
    return marked


def repeated_starts(owners: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the starts of its strings that occur again among the texts of its owner."""
    hashes = [gram_hashes(np.frombuffer(t, np.uint8), length) ^ o for t, o in zip(texts, owners)]
    joined = np.concatenate(hashes)
    _, back, count = np.unique(joined, return_inverse=True, return_counts=True)
    ends = np.cumsum([len(h) for h in hashes])
    return [np.flatnonzero(x) for x in np.split(count[back] > 1, ends[:-1])]


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Runs of neighbouring starts, each as its first and last."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return [{"a": int(a), "b": int(b)} for a, b in zip(starts[np.r_[0, cuts + 1]],
                                                       starts[np.r_[cuts, len(starts) - 1]])]


def find_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Repeated strings of every document: ``id``, ``mark`` (a hash of id and text) and ``runs``.

    A run holds the first and last start, in bytes, of neighbouring repeated strings.  Documents without
    repeats are left out.  ``docs`` has ``id``, ``mark``, ``text`` and ``row``; the last is not used, but with the
    same columns here and where the runs are joined back, Spark shuffles the texts once for both.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, sums, sizes = [], [], []
            for text in batch.column(2):
                raw = (text.as_py() or "").encode()
                found = contexts(np.frombuffer(raw, np.uint8), length, gram)
                parts.append(found)
                sizes.append(len(found[0]))
                sums += [digest(raw[a:a + n + length - 1])
                         for a, n in zip(found[1].tolist(), found[2].tolist())]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            anchor, first, n, twice = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)),
                 pa.array(anchor.astype(np.uint64).view(np.int64)),
                 pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(first), pa.array(n),
                 pa.array(twice)],
                ["id", "mark", "anchor", "context", "first", "n", "twice"])

    everywhere = stored(docs.select("id", "mark", "text").mapInArrow(scan, "id long, mark long, anchor long, context long, first long, "
                                          "n long, twice boolean"), "contexts")
    # Most anchors occur once in a corpus, and cannot repeat anything.
    shared_anchors = (everywhere.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice"))
                      .filter("n > 1 OR twice").select("anchor"))
    places = stored(everywhere.join(shared_anchors, "anchor", "left_semi"), "shared-contexts")
    # One row for each different context, with one of its places.
    different = stored(places.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("id", "mark", "first", "n")).alias("at")),
        "different-contexts")
    # A context that occurs once can share strings with others of its anchor, or repeat its own.
    mixed = (different.groupBy("anchor")
             .agg(F.count("*").alias("n"), F.max(F.when(F.col("copies") == 1, F.col("twice"))).alias("own"),
                  F.min("copies").alias("least"))
             .filter("(n > 1 AND least = 1) OR own").select("anchor"))
    wanted = (different.join(mixed, "anchor", "left_semi")
              .groupBy(F.col("at.id").alias("id"), F.col("at.mark").alias("mark"))
              .agg(F.collect_list(F.struct("anchor", "context", "copies", "at.first", "at.n"))
                   .alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()  # repeated rows ask for the same parts
        for batch in batches:
            for key, text, asked in zip(zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist()),
                                        batch.column("text"), batch.column("wanted")):
                if key in seen:
                    continue
                seen.add(key)
                raw, asked = (text.as_py() or "").encode(), asked.as_py()
                yield pa.RecordBatch.from_pydict(
                    {"anchor": [w["anchor"] for w in asked], "context": [w["context"] for w in asked],
                     "copies": [w["copies"] for w in asked],
                     "part": [raw[w["first"]:w["first"] + w["n"] + length - 1] for w in asked]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_anchors(batches):
            keys = np.stack([block.column(k).to_numpy() for k in (0, 1)])
            block = block.filter(pa.array(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]))
            owners = block.column(0).to_numpy().astype(np.int64).view(np.uint64)
            texts = block.column(3).to_pylist()
            sharing = np.flatnonzero(sharing_contexts(owners, texts, length, gram))
            if not len(sharing):
                continue
            starts = repeated_starts(owners[sharing], [texts[k] for k in sharing], length)
            found = [(int(k), _runs(s)) for k, s in zip(sharing, starts) if len(s)]
            at = pa.array([k for k, _ in found], pa.int64())
            runs = pa.array([r for _, r in found],
                            pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(at), block.column(1).take(at), runs],
                ["anchor", "context", "runs"])

    runs_type = "runs array<struct<a: long, b: long>>"
    shared = (docs.join(wanted.hint("shuffle_hash"), ["id", "mark"])
              .select("id", "mark", "row", "text", "wanted")
              .mapInArrow(cut, "anchor long, context long, copies long, part binary")
              .repartition("anchor").sortWithinPartitions("anchor", "context")
              .mapInArrow(compare, f"anchor long, context long, {runs_type}"))
    copied = different.filter("copies > 1").select(
        "anchor", "context", F.array(F.struct(F.lit(0).cast("long").alias("a"),
                                              (F.col("at.n") - 1).alias("b"))).alias("whole"))
    verdicts = (copied.join(shared, ["anchor", "context"], "full_outer")
                .select("anchor", "context", F.coalesce("whole", "runs").alias("runs")))
    moved = F.transform("runs", lambda r: F.struct((r.a + F.col("first")).alias("a"),
                                                   (r.b + F.col("first")).alias("b")))
    return (places.join(verdicts, ["anchor", "context"]).select("id", "mark", moved.alias("runs"))
            .groupBy("id", "mark").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into blocks that hold all contexts of their anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_CONTEXTS:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            anchors = rows.column(0).to_numpy()
            last = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if (
                anchors[0] != anchors[-1]) else 0
            if last:
                yield rows.slice(0, last)
            held = [rows.slice(last)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def covered(runs: list[dict[str, int]], length: int) -> list[tuple[int, int]]:
    """The byte ranges that repeated strings cover, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["a"], r["b"] + length) for r in runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _with_runs(docs: DataFrame, length: int) -> DataFrame:
    """``row`` (all other columns), ``text`` and the repeated ``runs`` of every row, null where it has none."""
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        F.col("text").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.xxhash64("doc_id", "text").alias("mark"))
    return marked.join(find_repeats(marked, length), ["id", "mark"], "left")


def measure_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What each document loses when every byte covered by a repeated string is removed.

    Strings are judged on the texts as given, of the same document too, and never cross documents.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.  Null texts count as empty; texts shorter
    than ``length`` lose nothing; repeated rows are copies of each other and lose all that is long enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode()
                spans = covered(runs.as_py() or [], length)
                kept, at = hashlib.sha256(), 0
                for a, b in spans:
                    kept.update(raw[at:a])
                    at = b
                kept.update(raw[at:])
                out.append((len(raw), sum(b - a for a, b in spans), len(spans), kept.hexdigest()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_runs(docs.select("doc_id", "text"), length)
    return rows.select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; a column ``n_chars`` is counted anew.

    Where a cut splits a character, the character goes.  Every row stays, and null texts stay null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text, runs = text.as_py(), runs.as_py()
                if runs:
                    raw, at, parts = text.encode(), 0, []
                    for a, b in covered(runs, length):
                        parts.append(raw[at:a].decode("utf-8", "ignore"))
                        at = b
                    text = "".join(parts) + raw[at:].decode("utf-8", "ignore")
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["row", "kept"])

    rows = _with_runs(docs, length)
    kind = rows.schema["row"].dataType.simpleString()
    kept = rows.select("row", "text", "runs").mapInArrow(run, f"row {kind}, kept string")
    types = dict(docs.dtypes)
    columns = {"text": F.col("kept"), "n_chars": F.length("kept").cast(types.get("n_chars", "long"))}
    return kept.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def repeats_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document of a data folder loses with its repeated passages."""
    return measure_repeats(table(spark, root, "documents"))
