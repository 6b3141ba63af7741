"""Conversations in order, with their tool calls linked to the results.

Calls and results are joined by conversation and identifier, so the texts of a
very long conversation spread over all tasks.  A call may follow others, whose
results it uses; its step is the length of the longest row of calls it has to wait
for, which orders each conversation so that every call comes after all that it
follows.  For that, only the identifiers of a conversation's calls come together in
one task, and each is looked at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginscope.llm.arrow import small_batches

CALLS = "tool_calls array<struct<id string, name string, follows string, arguments string>>"
RESULT = "tool_call_id string, content string"

# Python types of the JSON types; a bool is no number.
JSON_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "number": (int, float),
    "integer": int,
    "boolean": bool,
    "null": type(None),
}


def link_tool_calls(
    messages: DataFrame,
    schemas: dict[str, dict],
    store: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Every message in order, each followed by a row for every tool call in it.

    The columns are ``conv_id``, ``turn``, ``place``, ``role``, ``call_id``, ``step``,
    ``name``, ``linked``, ``problems`` and ``record``.  Rows are sorted by the first
    three; ``place`` is 0 for the message itself, which has no ``call_id``, and counts
    its calls from 1.  A result that no call asked for has a row like a call's after
    its message, with the problem ``result: no call``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  An assistant's text may be JSON with ``tool_calls``, each with
    an ``id``, a ``name``, ``arguments`` and perhaps the id, or a list of the ids,
    that it ``follows``; a tool's text is JSON with a ``tool_call_id`` and ``content``.  Other texts,
    null ones, and rows without a ``conv_id`` hold no calls.

    ``schemas`` gives the JSON schema of each tool's arguments, and ``problems``
    lists where a call departs from it.  ``linked`` tells whether there is a
    result.  ``record`` is canonical JSON: sorted keys, no spaces.  Of calls, and
    of results, that share an identifier in a conversation the earliest counts;
    the others have only their message's row.
    ``step`` is null for calls that wait for each other in a circle, and for those
    after them; a call does not wait for unknown ones.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    said = messages.where("conv_id is not null")
    calls = (
        said.where("role = 'assistant'")
        .select(
            "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")
        )
        .where("call.id is not null")
        .groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "place", "call.name", "call.follows", "call.arguments")).alias("call"))
    )
    results = (
        said.where("role = 'tool'")
        .select("conv_id", "turn", F.from_json("text", RESULT).alias("result"))
        .where("result.tool_call_id is not null")
        .groupBy("conv_id", F.col("result.tool_call_id").alias("call_id"))
        .agg(F.min(F.struct("turn", "result.content")).alias("result"))
    )
    key = ["conv_id", "call_id"]
    linked = store(calls.join(results, key, "full"), "tool-calls")
    asked = F.col("call").isNotNull()
    steps = _steps(linked.where(asked).select(*key, F.col("call.follows").alias("follows")))
    links = linked.join(steps, key, "left").select(
        "conv_id",
        F.when(asked, F.col("call.turn")).otherwise(F.col("result.turn")).alias("turn"),
        (F.coalesce("call.place", F.lit(0)) + 1).alias("place"),
        F.when(asked, "assistant").otherwise("tool").alias("role"),
        "call_id",
        "step",
        "call.name",
        (asked & F.col("result").isNotNull()).alias("linked"),
        F.col("call.arguments").alias("text"),
        "result.content",
    )
    rows = messages.withColumn("place", F.lit(0)).unionByName(links, allowMissingColumns=True)
    rows = rows.select(links.columns).orderBy("conv_id", "turn", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            problems, records = [], []
            for row in batch.to_pylist():
                found, record = _formatted(row, schemas)
                problems.append(found)
                records.append(canonical_json(record))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:8], pa.array(problems, pa.list_(pa.string())), pa.array(records, pa.string())],
                [*batch.schema.names[:8], "problems", "record"],
            )

    own = StructType.fromDDL("problems array<string>, record string")
    return rows.mapInArrow(write, StructType([*rows.schema.fields[:8], *own]))


def _formatted(row: dict[str, Any], schemas: dict[str, dict]) -> tuple[list[str], dict[str, Any]]:
    """What is wrong with a message, a call or a result without one, and its record."""
    if row["call_id"] is None:
        return [], {"role": row["role"], "text": row["text"]}
    if row["role"] == "tool":
        arguments, problems = None, ["result: no call"]
    else:
        arguments, problems = _checked(row["name"], row["text"], schemas)
    return problems, {
        "id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]
    }


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``step`` from the calls that each one follows, if any."""
    # A list arrives as its JSON text, a single identifier as it is.
    several = F.when(F.col("follows").startswith("["), F.from_json("follows", "array<string>"))
    edges = calls.select("conv_id", "call_id", F.coalesce(several, F.array("follows")).alias("follows"))

    def order(conversation: pa.Table) -> pa.Table:
        ids = conversation.column("call_id").to_pylist()
        steps = longest_waits(dict(zip(ids, conversation.column("follows").to_pylist(), strict=True)))
        return conversation.select(["conv_id", "call_id"]).append_column(
            "step", pa.array([steps.get(own) for own in ids], pa.int64())
        )

    own = StructType.fromDDL("step long")
    return edges.groupBy("conv_id").applyInArrow(order, StructType([*edges.schema.fields[:2], *own]))


def longest_waits(follows: dict[str, list[str | None]]) -> dict[str, int]:
    """How many calls each one has to wait for in a row; those that wait for a circle are left out."""
    before = {own: {other for other in others if other in follows} for own, others in follows.items()}
    after: dict[str, list[str]] = {}
    for own, others in before.items():
        for other in others:
            after.setdefault(other, []).append(own)
    left = {own: len(others) for own, others in before.items()}
    ready = [own for own, count in left.items() if not count]
    steps = dict.fromkeys(ready, 0)
    # The list grows while it is read: a call is ready once all that it follows have their steps.
    for own in ready:
        for later in after.get(own, ()):
            left[later] -= 1
            if not left[later]:
                steps[later] = 1 + max(steps[other] for other in before[later])
                ready.append(later)
    return steps


def canonical_json(value: Any) -> str:
    """The same text for equal values: keys sorted, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _checked(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[Any, list[str]]:
    """A call's arguments, and what is wrong with them."""
    try:
        value = json.loads(arguments or "{}", parse_constant=_no_constant)
    except ValueError:
        return None, ["arguments: not JSON"]
    if name not in schemas:
        return value, ["name: unknown tool"]
    return value, list(schema_problems(value, schemas[name], "arguments"))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def schema_problems(value: Any, schema: dict, place: str) -> Iterator[str]:
    """Where ``value`` departs from a JSON schema's types, choices, and required or extra keys."""
    wanted = schema.get("type")
    if wanted and not _is_type(value, wanted):
        yield f"{place}: not {wanted}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{place}: not among the choices"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for key in schema.get("required", []):
            if key not in value:
                yield f"{place}.{key}: missing"
        for key in sorted(value):
            if key in known:
                yield from schema_problems(value[key], known[key], f"{place}.{key}")
            elif schema.get("additionalProperties") is False:
                yield f"{place}.{key}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from schema_problems(item, schema["items"], f"{place}[{i}]")


def _is_type(value: Any, wanted: str) -> bool:
    if isinstance(value, bool):
        return wanted == "boolean"
    return isinstance(value, JSON_TYPES[wanted])
