"""Texts rearranged so that a model learns to fill in a missing middle.

Every text is cut at two line ends into prefix, middle and suffix, and the middle moves to the end behind
markers.  The lines of a text stand in an indexable skip list: each link of a lane carries how many lines and
how many code points it passes, so a cut after any number of lines is reached by adding up a few widths per lane.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.inputs import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
SHARE = 100  # percent of the texts that are rearranged
SUFFIX_FIRST = 50  # percent of those whose suffix comes first
STRIDE = 4  # links of one lane that a link of the next lane passes


class LineLanes:
    """Skip list over the lines of a text; a last line without a line end counts too."""

    def __init__(self, text: str):
        lines = text.split("\n")
        chars = [len(line) + 1 for line in lines[:-1]] + [len(lines[-1])] * bool(lines[-1])
        self.size = len(chars)
        self.lanes = [([1] * len(chars), chars)]
        while len(chars) > STRIDE:
            units, chars = ([sum(widths[k:k + STRIDE]) for k in range(0, len(widths), STRIDE)]
                            for widths in self.lanes[-1])
            self.lanes.append((units, chars))

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` lines."""
        at = passed = reached = 0
        for units, chars in reversed(self.lanes):
            at *= STRIDE
            while at < len(units) and passed + units[at] <= rank:
                passed += units[at]
                reached += chars[at]
                at += 1
        return reached


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that only depend on the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def rearrange(doc_id: int | None, text: str, seed: int = SEED, share: int = SHARE,
              suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the rearranged text.

    An empty text, one that holds a marker, and those outside ``share`` stay as they are, in the form ``plain``.
    """
    lines = LineLanes(text)
    one, two, chosen, order = draws(doc_id, seed)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= share:
        return lines.size, "plain", None, None, text
    first, last = map(lines.chars_before, sorted(h % (lines.size + 1) for h in (one, two)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < suffix_first:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return lines.size, form, len(prefix), len(middle), out


def fill_in_middle(docs: DataFrame, seed: int = SEED, share: int = SHARE,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per row of ``docs`` with ``output``, its rearranged text, and how it was cut.

    ``n`` counts lines, ``form`` is ``psm``, ``spm`` (suffix first) or ``plain``, and ``prefix_chars`` and
    ``middle_chars`` are null for plain rows.  A null text counts as empty.  The cuts follow from ``doc_id`` and
    ``seed``, so repeated rows give equal results; a null id is drawn for like any other.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [rearrange(i, text or "", seed, share, suffix_first)
                    for i, text in zip(*(c.to_pylist() for c in batch.columns))]
            columns = list(zip(*made)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""
    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text rebuilt from it."""
    rows = fill_in_middle(table(spark, root, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
