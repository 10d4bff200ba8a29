"""Exact JSON text handling.

Spark's JSON functions re-print numbers (``1646.00`` becomes ``1646.0``, large values switch to
exponent form) and variants re-order keys.  Feeds must keep values as written and bind them by
key in their original order, so whole documents and records are split here by a small parser
hook that keeps number text verbatim.  The helpers run inside Arrow UDFs on the executors; one call
handles one document or record.  Results are handed back after every quarter of a million characters, so a
worker's memory depends on the largest document and not on how many documents a task has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.shipping import ship_by_value

JSON_WHITE_SPACE = " \t\n\r"
PART_CHARS = 250_000
LONE_SURROGATES = re.compile("[\ud800-\udfff]")
_NEXT = re.compile(r'[ \t\n\r]*+(?:([\[\]{},:"])|(true|false|null)|(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))',
                   re.ASCII)
_SPACE = re.compile(f"[{JSON_WHITE_SPACE}]*+")


class _Number(str):
    """Number text exactly as written."""


class _Object(list):
    """Key/value pairs of an object, in document order, duplicates kept."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(object_pairs_hook=_Object, parse_float=_Number,
                            parse_int=_Number, parse_constant=_reject_constant)


def parse_document(text: str | None):
    """(True, value) when ``text`` without one leading BOM and surrounding white space is exactly
    one JSON value; (False, None) otherwise."""
    text = _bare(text)
    try:
        value, end = _value_at(text, 0, _decoder())
    except ValueError:
        return False, None
    return end == len(text), (value if end == len(text) else None)


def _bare(text: str | None) -> str:
    """``text`` without one leading BOM and surrounding white space."""
    return (text or "").removeprefix("\ufeff").strip(JSON_WHITE_SPACE)


def _value_at(text: str, at: int, decoder: json.JSONDecoder):
    """(value, end) of the JSON value that starts at ``at``."""
    try:
        return decoder.raw_decode(text, at)
    except RecursionError:
        return _parse_deep(text, at)


def _elements(text: str) -> Iterator:
    """The elements of the JSON array that is all of ``text``, parsed one after another."""
    decoder, at = _decoder(), _after_space(text, 1)
    more = text[at:at + 1] != "]"
    while more:
        value, at = _value_at(text, at, decoder)
        yield value
        at = _after_space(text, at)
        more = text[at:at + 1] == ","
        if more:
            at = _after_space(text, at + 1)
    if text[at:] != "]":
        raise ValueError("not JSON")


def _after_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _parse_deep(text: str, at: int = 0):
    """(value, end) of the JSON value that starts at ``at``, nested to any depth.

    ``state`` names what may come next: a value, a value or the end of an empty array, a key, a key or
    the end of an empty object, or what follows a value.
    """
    stack: list = []  # open arrays and objects; an object is followed by the key of its open pair
    state = "value"
    while True:
        found = _NEXT.match(text, at)
        if not found:
            raise ValueError("not JSON")
        mark, word, number = found.groups()
        at = found.end()
        if mark == '"':
            value, at = scanstring(text, at, True)
            if state in ("key", "first key"):
                colon = _NEXT.match(text, at)
                if not colon or colon[1] != ":":
                    raise ValueError("not JSON")
                stack.append(value)
                at, state = colon.end(), "value"
                continue
        elif mark in ("[", "{") and state in ("value", "first value"):
            stack.append(_Object() if mark == "{" else [])
            state = "first key" if mark == "{" else "first value"
            continue
        elif mark == "," and state == "after":
            state = "key" if isinstance(stack[-1], _Object) else "value"
            continue
        elif mark in ("]", "}") and state in ("after", "first key" if mark == "}" else "first value"):
            value = stack.pop()
            if isinstance(value, _Object) != (mark == "}"):
                raise ValueError("not JSON")
            state = "value"
        elif mark:
            raise ValueError("not JSON")
        else:
            value = _Number(number) if number else {"true": True, "false": False, "null": None}[word]
        if state not in ("value", "first value"):
            raise ValueError("not JSON")
        if not stack:
            return value, at
        if isinstance(stack[-1], list):
            stack[-1].append(value)
        else:
            key = stack.pop()
            stack[-1].append((key, value))
        state = "after"


def compact(value) -> str:
    """Compact JSON text with keys in their original order and numbers as written."""
    out: list[str] = []
    rest: list = [(value,)]  # texts, and values still to be written, each in a tuple
    while rest:
        item = rest.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        value, = item
        if isinstance(value, _Object):
            parts = ["{"]
            for k, v in value:
                parts += ["," if len(parts) > 1 else "", _string(k) + ":", (v,)]
            rest += reversed([*parts, "}"])
        elif isinstance(value, list):
            parts = ["["]
            for v in value:
                parts += ["," if len(parts) > 1 else "", (v,)]
            rest += reversed([*parts, "]"])
        else:
            out.append(_plain(value))
    return "".join(out)


def _plain(value) -> str:
    """JSON text of a value that holds no others."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return _string(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    return "null"


def _string(s: str) -> str:
    """A JSON string; halves of surrogate pairs, which no text can hold, stay escaped."""
    return LONE_SURROGATES.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(s, ensure_ascii=False))


def storable(s: str) -> str:
    """Text in which halves of surrogate pairs are replaced by the replacement character."""
    return LONE_SURROGATES.sub("\ufffd", s)


def scalar_text(value) -> str | None:
    """Text of a value as a column value: strings unescaped, numbers as written, true/false,
    NULL for null, compact JSON for objects and arrays."""
    if value is None:
        return None
    if isinstance(value, (_Object, list)):
        return compact(value)
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return storable(value)
    return "true" if value else "false"


def document_records(text: str | None):
    """(valid, n_records, records) of a whole document.

    A top-level array gives its elements, an object itself; other valid values give none.
    """
    bare = _bare(text)
    if bare.startswith("["):
        try:
            records = [compact(v) for v in _elements(bare)]
        except ValueError:
            return False, None, None
        return True, len(records), records
    ok, value = parse_document(text)
    if not ok:
        return False, None, None
    return (True, 1, [compact(value)]) if isinstance(value, _Object) else (True, None, [])


def record_pairs(text: str | None):
    """Top-level (key, value text) pairs of an object record, in first-appearance order.

    A repeated key keeps its first position and its last value.
    """
    ok, value = parse_document(text)
    if not ok or not isinstance(value, _Object):
        return None
    merged: dict[str, object] = {}
    for k, v in value:
        merged[k] = v
    return [{"key": storable(k), "value": scalar_text(v)} for k, v in merged.items()]


def envelope_records(text: str | None, keys: list[str]):
    """Records of an API page: the array under the first key present whose value is neither
    null nor false.  An empty array there means no records; no usable key means none."""
    ok, value = parse_document(text)
    if not ok or not isinstance(value, _Object):
        return []
    fields: dict[str, object] = {}
    for k, v in value:
        fields.setdefault(k, v)
    for k in keys:
        if k in fields and fields[k] is not None and fields[k] is not False:
            chosen = fields[k]
            return [compact(v) for v in chosen] if isinstance(chosen, list) else []
    return []


DOCUMENT_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("records", T.ArrayType(T.StringType())),
])
PAIRS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))
_TEXTS = pa.list_(pa.string())
_DOCUMENTS = pa.struct([("valid", pa.bool_()), ("n_records", pa.int64()), ("records", _TEXTS)])
_PAIRS = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))


def in_parts(batches: Iterator[pa.Array], convert: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``convert`` of every text, in arrays that end once they stand for ``PART_CHARS`` characters."""
    for texts in batches:
        done, size = [], 0
        for text in texts:
            text = text.as_py()
            done.append(convert(text))
            size += len(text or "")
            if size >= PART_CHARS:
                yield pa.array(done, kind)
                done, size = [], 0
        yield pa.array(done, kind)


def _document(text: str | None) -> dict:
    return dict(zip(("valid", "n_records", "records"), document_records(text)))


@F.arrow_udf(DOCUMENT_TYPE)
def split_document(docs: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Validate whole JSON documents and split them into compact record texts."""
    return in_parts(docs, _document, _DOCUMENTS)


# Spark runs a deterministic function once more for each filter on its result.
split_document = split_document.asNondeterministic()


@F.arrow_udf(PAIRS_TYPE)
def top_level_pairs(records: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Top-level key/value texts of JSON object records."""
    return in_parts(records, record_pairs, _PAIRS)


def envelope_udf(keys: list[str]):
    """Arrow UDF extracting the record array of API page bodies under ``keys``."""
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def unwrap(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts(bodies, lambda body: envelope_records(body, keys), _TEXTS)
    return unwrap


ship_by_value(__name__)
