"""Chat formatting with tool calls: link calls to results, order and check them, write canonical JSON.

Calls and results are joined by conversation and call id.  Within a turn a call may use results of other calls;
rounds of joins give each call a step after all those it needs.  Arguments are checked against the
tool's JSON schema.  Every message, call and result becomes one row, and the columns (``conv_id``, ``turn``,
``step``, ``call_id``, ``part``) put them in order, so that a very long conversation never has to fit one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.jsontext import LONE_SURROGATES
from feedworks.llm.inputs import checkpointed

KEY = ["conv_id", "call_id"]
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
MESSAGE, CALL, RESULT = 0, 1, 2


def canonical_json(value: object) -> str:
    """JSON text with sorted keys and no spaces; whole numbers have no fraction."""
    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53 else x

    return escaped(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def escaped(text: str) -> str:
    """JSON text in which halves of surrogate pairs, which no column can hold, are escaped."""
    return LONE_SURROGATES.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def is_of_type(value: object, kind: str) -> bool:
    """Whether a value has a type of JSON schema; a number without a fraction is an integer."""
    if kind in ("number", "integer"):
        whole = isinstance(value, int) or isinstance(value, float) and value.is_integer()
        return not isinstance(value, bool) and (whole or kind == "number" and isinstance(value, float))
    return isinstance(value, TYPES[kind])


def schema_error(value: object, schema: dict | bool, path: str = "$") -> str | None:
    """The first place where ``value`` breaks ``schema``, or None.

    Knows ``type`` (one or a list), ``enum``, ``required``, ``properties``, ``additionalProperties: false``, ``items``, ``minimum``
    and ``maximum``, and the schemas ``true`` and ``false``; other keywords are not looked at.
    """
    if isinstance(schema, bool):
        return None if schema else f"{path}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of_type(value, kind) for kind in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not one of the allowed values"
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, list):
        errors = (schema_error(v, schema.get("items", {}), f"{path}[{k}]") for k, v in enumerate(value))
        return next(filter(None, errors), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = sorted(set(schema.get("required", [])) - set(value))
        if missing:
            return f"{path}: {missing[0]} is missing"
        if schema.get("additionalProperties") is False and (more := sorted(set(value) - set(known))):
            return f"{path}: {more[0]} is not known"
        errors = (schema_error(value[k], known[k], f"{path}.{k}") for k in sorted(set(value) & set(known)))
        return next(filter(None, errors), None)
    return None


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that need no other, else one more than the last needed.

    ``calls`` has one row for each key, with ``needs``, the ids it uses.  Ids of no call are passed over.  Calls in
    a circle, and those that need them, get no row.
    """
    ids = calls.select(*KEY)
    needs = (calls.select("conv_id", "call_id", F.explode("needs").alias("need"))
             .filter("need IS NOT NULL").distinct())
    real = ids.select(F.col("conv_id"), F.col("call_id").alias("need"))
    open_ = checkpointed(needs.join(real, ["conv_id", "need"], "left_semi"))
    waiting, left = open_.select(*KEY).distinct(), open_.count()
    levels = [ids.join(waiting, KEY, "left_anti").withColumn("step", F.lit(0))]
    while left:
        ready = levels[-1].select("conv_id", F.col("call_id").alias("need"))
        open_ = checkpointed(open_.join(ready, ["conv_id", "need"], "left_anti"))
        before, left = left, open_.count()
        if left == before:
            break
        still = open_.select(*KEY).distinct()
        levels.append(checkpointed(waiting.join(still, KEY, "left_anti")
                                   .withColumn("step", F.lit(len(levels)))))
        waiting = still
    return reduce(DataFrame.unionByName, levels)


def has_ids() -> Column:
    """Whether a row can be linked at all."""
    return F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()


def numbered(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The different ``rows`` with ``place``: 1 for the first of those with the same ids, and for rows without ids."""
    alone = F.when(~has_ids(), F.xxhash64(*rows.columns))  # rows without ids need not meet
    place = F.row_number().over(Window.partitionBy(*KEY, alone).orderBy(*order))
    return rows.distinct().withColumn("place", F.when(has_ids(), place).otherwise(1))


def _serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schemas: dict[str, dict] = {}
    for batch in batches:
        texts, states, errors = [], [], []
        for call_id, name, arguments, schema, step, answered, place in zip(
                *(c.to_pylist() for c in batch.columns[4:])):
            state, error = "ok", None
            try:
                value = json.loads(arguments or "{}")
                text = canonical_json(value)
            except ValueError as e:
                value, text, state, error = None, None, "bad_json", type(e).__name__
            except RecursionError:
                value, text, state = None, None, "too_deep"
            if state == "ok" and schema is None:
                state = "unknown_tool"
            elif state == "ok":
                try:
                    if schema not in schemas:
                        schemas[schema] = json.loads(schema)
                    if error := schema_error(value, schemas[schema]):
                        state, error = "bad_arguments", escaped(error)
                except (ValueError, TypeError, AttributeError, KeyError) as e:  # the schema is not one
                    state, error = "bad_schema", type(e).__name__
            if state == "ok" and place > 1:
                state = "repeated_id"
            elif state == "ok" and step is None:
                state = "circular"
            elif state == "ok" and not answered:
                state = "unanswered"
            parts = [f'"id":{json.dumps(call_id, ensure_ascii=False)}',
                     f'"name":{json.dumps(name, ensure_ascii=False)}', '"type":"tool_call"']
            body = text if text is not None else json.dumps(arguments, ensure_ascii=False)
            texts.append("{" + ",".join([f'"arguments":{body}', *parts]) + "}")
            states.append(state)
            errors.append(error)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], batch.column(4), pa.array(states, pa.string()),
             pa.array(errors, pa.string()), pa.array(texts, pa.string())],
            ["conv_id", "turn", "step", "part", "call_id", "status", "error", "json"])


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                 tools: DataFrame) -> DataFrame:
    """One row with canonical JSON for every message, tool call and tool result.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``.  ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text), ``needs`` (ids of calls whose results it uses).  ``results``: ``conv_id``, ``call_id``, ``content``.
    ``tools``: ``name``, ``schema`` (JSON text).

    ``status`` is ok, or for a call ``bad_json``, ``too_deep`` (nested beyond what Python reads), ``unknown_tool``, ``bad_schema``,
    ``bad_arguments``, ``repeated_id``, ``circular`` or ``unanswered`` (the
    first that holds), or for a result ``orphan`` without a call or ``repeated_id``.  Of different calls with one id
    in a conversation the one of the smallest turn is linked, and of different results the smallest text.  The others
    are kept as ``repeated_id``, linked to nothing, as results do not tell their turn.  Equal calls and equal results
    count once.  Messages with null texts are kept with null content; calls without an id are linked to nothing.
    """
    unique = numbered(calls.select(*KEY, "turn", "name", "arguments", "needs"), "turn", "name", "arguments", "needs")
    answers = (numbered(results.select(*KEY, "content"), F.asc_nulls_last("content"))
               .withColumn("place", F.when(F.col("place") > 1, -F.col("place")).otherwise(1))  # meets no later call
               .withColumn("answered", F.lit(True)))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    first = has_ids() & (F.col("place") == 1)
    linked = (unique.join(steps(unique.filter(first)), KEY, "left")
              .withColumn("step", F.when(first, F.col("step")).otherwise(0))
              .join(answers, [*KEY, "place"], "full_outer").join(schemas, "name", "left"))
    linked = checkpointed(linked.withColumn("called", F.col("turn").isNotNull() | F.col("name").isNotNull()))
    made = (linked.filter("called")
            .select("conv_id", "turn", F.coalesce("step", F.lit(2**31 - 1)).alias("order"),
                    F.lit(CALL).alias("part"), "call_id", "name", "arguments", "schema", "step",
                    F.coalesce("answered", F.lit(False)).alias("answered"), "place")
            .mapInArrow(_serialise, "conv_id long, turn long, step int, part int, call_id string, "
                                    "status string, error string, json string"))
    keep_nulls = {"ignoreNullFields": "false"}
    returned = linked.filter("answered").select(
        "conv_id", "turn", F.when(F.col("called"), F.coalesce("step", F.lit(2**31 - 1))).alias("step"),
        F.lit(RESULT).alias("part"), "call_id",
        F.when(F.col("called"), "ok").when(F.col("place") < 0, "repeated_id").otherwise("orphan").alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool_result").alias("type")),
                  keep_nulls).alias("json"))
    said = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lit(-1).alias("step"),
        F.lit(MESSAGE).alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", F.lit("message").alias("type")),
                  keep_nulls).alias("json"))
    return said.unionByName(made).unionByName(returned)
