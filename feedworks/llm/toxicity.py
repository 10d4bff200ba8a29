"""Toxicity scores from the nearest labelled examples.

Terms are words and the starts of words, weighted by how often they stand in a text and how rare they are in clean
examples.  Each document is compared by exact cosine with a bounded sample of labelled documents.  Terms that many examples
share are compared through one table of weights, rare ones through the places of the examples that hold them.  The nearest
examples vote, nearer ones with more weight, and are returned as evidence.
"""

from __future__ import annotations

import copy
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.inputs import stored, table

WORD = re.compile(r"[^\W_]+")
PREFIXES = (3, 5, 7)
MAX_EXAMPLES = 1000  # of each label; more labelled rows are not used
LONGEST_EXAMPLE = 20_000  # characters; longer texts are scored but not learned from
NEIGHBOURS = 15
SHARED = 0.1  # terms in a larger share of the examples are columns of the table of weights
BLOCK = 16  # examples multiplied together; rounding then treats every place alike, and equal examples stay equal
SLICES = 16
TOGETHER = 32  # texts multiplied with the examples at once
ROUNDING = 1e-5  # more than cosines can differ by the order of their sums
ROWS = 500  # texts whose results are held at once
CACHED_WORDS = 150_000
PRIOR_VOTES = 0.2
THRESHOLD = 0.3

Vector = tuple[np.ndarray, np.ndarray]


def terms_of(word: str) -> list[str]:
    """The word and its starts; a star marks a start."""
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) >= n]]


def term_counts(text: str) -> Counter[str]:
    """How often each term stands in the text."""
    counts: Counter[str] = Counter()
    for word, times in Counter(WORD.findall(text.lower())).items():
        for term in terms_of(word):
            counts[term] += times
    return counts


class KnownWords(dict):
    """Numbers of each word's terms as the bytes of 64-bit integers, looked up once."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = {term: number.to_bytes(8, sys.byteorder) for term, number in numbers.items()}

    def __missing__(self, word: str) -> bytes:
        hits, known = b"", self.numbers.get
        for n in PREFIXES:
            if len(word) >= n:
                start = known(word[:n] + "*")
                if start is None:  # then no example has a longer start or the word
                    break
                hits += start
        else:
            hits += known(word, b"")
        if len(word) < 40:
            self[word] = hits
        return hits


@dataclass
class ExampleIndex:
    """The labelled examples by their terms, and what they say about a text.

    ``slices`` is a table of ``terms`` with their inverse frequency and the ``places`` and weights of the examples that
    hold them.  The other arrays have one entry per example, by place.
    """

    slices: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    without: float  # share of toxic votes among texts without known terms
    curve: Vector = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def __getstate__(self):
        return {k: self.__dict__[k] for k in self.__dataclass_fields__}

    def _all(self, name: str) -> np.ndarray:
        return self.slices[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    @cached_property
    def known(self) -> KnownWords:
        return KnownWords({term: k for k, term in enumerate(self._all("terms"))})

    @cached_property
    def postings(self) -> tuple[np.ndarray, ...]:
        """What a search needs: of each term the inverse frequency, its column in the table of weights or -1, and the start
        and number of its postings if it is rare; places and weights of these postings; and for the other terms the
        weights by block, place within the block and column."""
        sizes, places, weights = self._all("sizes"), self._all("places"), self._all("weights")
        shared = sizes > SHARED * len(self.ids)
        columns = np.where(shared, np.cumsum(shared) - 1, -1)
        often = np.repeat(shared, sizes)
        blocks = -(-len(self.ids) // BLOCK)
        held = np.zeros((blocks * BLOCK, int(shared.sum())), np.float32)
        held[places[often], np.repeat(columns, sizes)[often]] = weights[often]
        sizes = np.where(shared, 0, sizes)
        return (self._all("idf"), columns, np.cumsum(sizes) - sizes, sizes, places[~often], weights[~often],
                held.reshape(blocks, BLOCK, held.shape[1]))

    def vector(self, text: str | None) -> Vector:
        """Numbers of the known terms in the text and their weights, as a vector of length 1."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = Counter(WORD.findall((text or "").lower()))
        hits = list(map(self.known.__getitem__, words))
        terms = np.frombuffer(b"".join(hits), np.int64)
        if not len(terms):
            return terms, np.zeros(0)
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)),
                          np.fromiter(map(len, hits), np.int64, len(words)) // terms.itemsize)
        order = np.argsort(terms, kind="stable")
        first = np.flatnonzero(np.diff(terms[order], prepend=-1))
        terms = terms[order[first]]
        weights = (1 + np.log(np.add.reduceat(times[order], first))) * self.postings[0][terms]
        return terms, weights / np.sqrt(weights @ weights)

    def nearest(self, texts: list[str | None], own: list[int] | None = None) -> Iterator[Vector]:
        """Places and cosines of the examples nearest to each text, nearest first, but for the one at its place in ``own``."""
        if not len(self.ids):
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in texts)
            return
        _, columns, starts, sizes, places, theirs, held = self.postings
        for first in range(0, len(texts), TOGETHER):
            vectors = [self.vector(text) for text in texts[first:first + TOGETHER]]
            common = np.zeros((held.shape[2], TOGETHER), np.float32)
            for k, (terms, weights) in enumerate(vectors):
                column = columns[terms]
                common[column[column >= 0], k] = weights[column >= 0]
            shared = (held @ common).reshape(-1, TOGETHER).T
            for k, (terms, weights) in enumerate(vectors):
                if not len(terms):
                    yield np.zeros(0, np.int64), np.zeros(0)
                    continue
                size = sizes[terms]
                ends = np.cumsum(size)
                at = np.arange(ends[-1]) + np.repeat(starts[terms] - ends + size, size)
                rare = np.bincount(places[at], theirs[at] * np.repeat(weights, size), len(held) * BLOCK)
                near = rare + shared[k]
                if own is not None:
                    near[own[first + k]] = -np.inf
                least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] if len(near) > NEIGHBOURS else 0.0
                found = np.flatnonzero((near >= least - ROUNDING) & (near > 0))
                # The nearest are multiplied again by themselves, so that other texts do not change the last digits.
                blocks, block = np.unique(found // BLOCK, return_inverse=True)
                alone = np.ascontiguousarray(common[:, k])
                again = np.array([held[b] @ alone for b in blocks], np.float32).reshape(-1, BLOCK)
                cosines = rare[found] + again[block, found % BLOCK]
                best = np.lexsort((found, -cosines))[:NEIGHBOURS]
                yield found[best], cosines[best]

    def vote(self, places: np.ndarray, near: np.ndarray) -> float:
        """Share of the votes for toxic, before calibration."""
        votes = self.votes[places] * near ** 2
        base = self.votes @ self.labels / self.votes.sum()
        return float((votes @ self.labels[places] + PRIOR_VOTES * base) / (votes.sum() + PRIOR_VOTES))

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Probability that each text is toxic, with the examples that say so and their cosines."""
        for places, near in self.nearest(texts):
            yield float(np.interp(self.vote(places, near), *self.curve)) if len(near) else self.without, places, near


def monotone(raw: np.ndarray, labels: np.ndarray, votes: np.ndarray) -> Vector:
    """A rising curve from raw votes to shares of toxic examples."""
    base = votes @ labels / votes.sum() if len(votes) else 0.0
    steps: list[list[float]] = []  # toxic votes, votes, sum of raw votes
    for k in np.argsort(raw, kind="stable"):
        steps.append([votes[k] * labels[k], votes[k], votes[k] * raw[k]])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    return (np.array([s[2] / s[1] for s in steps] or [0.0]),
            np.array([(s[0] + base) / (s[1] + 1) for s in steps] or [0.0]))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def choose_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """``doc_id``, ``text``, ``toxic`` and ``vote`` of the examples.

    Votes are weighted so that the sample stands for the shares of all labelled rows.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
             .filter("doc_id IS NOT NULL AND toxic IN (0, 1)").filter(~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_examples) for y in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # two numbers for each of a bounded set
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    examples = stored(texts.filter(F.length("text") <= LONGEST_EXAMPLE).join(sample, "doc_id")
                      .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "toxicity-examples")
    total, used = ({r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
                   for rows in (known, examples))
    vote = F.lit(0.0)
    for toxic, count in used.items():
        vote = F.when(F.col("toxic") == toxic, total[toxic] / count).otherwise(vote)
    return examples.withColumn("vote", vote)


def weighted_terms(examples: DataFrame) -> DataFrame:
    """Terms of each example with their inverse frequency among clean examples and their weight in a vector of length 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts = term_counts(text)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id] * len(counts), pa.int64()),
                    "toxic": pa.array([toxic] * len(counts), pa.int32()),
                    "term": pa.array(counts.keys(), pa.string()), "times": pa.array(counts.values(), pa.int64())})

    clean = examples.filter("toxic = 0").count()
    rows = examples.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, term string, times long")
    term, example = Window.partitionBy("term"), Window.partitionBy("doc_id")  # no more rows than examples, or terms of one
    seen = F.sum(F.when(F.col("toxic") == 0, 1).otherwise(0)).over(term)
    weight = (1 + F.log("times")) * F.col("idf")
    return (rows.withColumn("idf", F.log(1 + clean / (1 + seen))).withColumn("known", F.count("*").over(term))
            .withColumn("weight", weight / F.sqrt(F.sum(weight * weight).over(example)))
            .withColumn("lead", F.max(F.struct("known", "term")).over(example)))


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Build the index from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``max_examples`` rows of each label are used, those with the smallest hash of their id, and none
    that is held out.  Terms are counted, weighted and packed into slices by Spark; only the packed index, of bounded size, is
    sent around.
    """
    examples = choose_examples(docs, labels, max_examples)
    terms = stored(weighted_terms(examples), "toxicity-terms")
    leads = terms.groupBy("doc_id").agg(F.first("lead").alias("lead"))
    # Examples lie in the order of their most common term; of equally near ones, the first counts as nearer.
    known = (examples.drop("text").join(leads, "doc_id", "left").orderBy("lead", "toxic", "doc_id").toPandas())
    full = known[known["lead"].notna()].reset_index(drop=True)
    base = known.vote @ known.toxic / known.vote.sum() if len(known) else 0.0
    empty = known[known["lead"].isna()]
    # From an Arrow table, so that no executor starts more Python workers to read it.
    places = docs.sparkSession.createDataFrame(pa.table({
        "doc_id": pa.array(full.doc_id.tolist(), pa.int64()), "place": pa.array(range(len(full)), pa.int32())}))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending"), ("place", "ascending")])
        terms = rows["term"].to_numpy()
        first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
        return pa.table({"terms": [terms[first]], "idf": [rows["idf"].to_numpy()[first]],
                         "sizes": [np.diff(np.r_[first, len(terms)]).astype(np.int32)],
                         "places": [rows["place"].to_numpy()], "weights": [rows["weight"].to_numpy().astype(np.float32)]})

    slices = (terms.join(F.broadcast(places), "doc_id").groupBy(F.pmod(F.xxhash64("term"), F.lit(SLICES)))
              .applyInArrow(pack, "terms array<string>, idf array<double>, sizes array<int>, places array<int>, "
                                  "weights array<float>").toArrow())
    index = ExampleIndex(slices, full.doc_id.to_numpy(np.int64), full.toxic.to_numpy(float), full.vote.to_numpy(float),
                         float((empty.vote @ empty.toxic + base) / (empty.vote.sum() + 1)))
    index.curve = calibrated(examples.join(F.broadcast(places), "doc_id"), index)
    return index


def calibrated(examples: DataFrame, index: ExampleIndex) -> Vector:
    """Curve from votes to probabilities, from the votes on each example by all others."""
    shared = examples.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = copy.copy(shared.value)
        for batch in batches:
            places = batch.column(0).to_pylist()
            raw = [index.vote(*found) for found in index.nearest(batch.column(1).to_pylist(), places)]
            yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int32()), "raw": pa.array(raw, pa.float64())})

    votes = examples.select("place", "text").mapInArrow(run, "place int, raw double").orderBy("place").toPandas()
    shared.unpersist()
    return monotone(votes.raw.to_numpy(float), index.labels, index.votes)


def score_texts(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` as a struct ``row`` with ``score`` and ``evidence``, the nearest examples and their cosines.

    Every row is scored.  A text without any term of the examples, such as a null or empty one, gets the
    share of toxic examples without terms and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = next(k for k, c in enumerate(docs.columns) if c.lower() == "text")
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = copy.copy(shared.value)  # what it builds to search with ends with the task
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            scores, places, near = zip(*index.scores(batch.column(0).flatten()[text].to_pylist()))
            found = np.concatenate(places).astype(np.int64)
            evidence = pa.StructArray.from_arrays(
                [pa.array(index.ids[found]), pa.array(index.labels[found].astype(np.int32)), pa.array(np.concatenate(near))],
                ["doc_id", "toxic", "similarity"])
            ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(ends, evidence)],
                ["row", "score", "evidence"])

    return rows.mapInArrow(run, f"row {kind}, score double, "
                                "evidence array<struct<doc_id: long, toxic: int, similarity: double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return (score_texts(docs, fit(docs, labels)).filter(F.col("score") < threshold).select("row.*"))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the nearest labelled examples as evidence."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    index = fit(docs, table(spark, root, "labels"))
    scored = score_texts(docs, index)
    return scored.select(
        F.col("row.doc_id").alias("doc_id"), is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
