"""Tool calls meet their results, in an order that respects what they follow."""

from __future__ import annotations

import json

from marginscope.llm.storage import stored
from marginscope.llm.tool_calls import canonical_json, link_tool_calls, schema_problems

SCHEMAS = {
    "search": {
        "type": "object",
        "properties": {"query": {"type": "string"}, "limit": {"type": "integer"}},
        "required": ["query"],
        "additionalProperties": False,
    }
}


def call(conv: int, turn: int, own: str, follows=None, arguments=None, name="search") -> tuple:
    """A made-up assistant turn with one tool call."""
    item = {"id": own, "name": name, "follows": follows, "arguments": arguments or {"query": own}}
    return conv, turn, "assistant", json.dumps({"tool_calls": [item]}), "x"


def result(conv: int, turn: int, own: str, content: str) -> tuple:
    """A made-up result of a tool call."""
    return conv, turn, "tool", json.dumps({"tool_call_id": own, "content": content}), "x"


def linked(spark, messages: list[tuple]) -> dict[tuple, dict]:
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, step string")
    rows = link_tool_calls(table, SCHEMAS, stored).where("call_id is not null").collect()
    found = {(r["conv_id"], r["call_id"]): r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_links_order_and_problems(spark):
    found = linked(spark, [
        call(1, 0, "b", follows="a"), call(1, 1, "a"), call(1, 2, "c", follows="b"),
        call(1, 3, "d", follows="nowhere", arguments={"limit": "3", "other": 1}),
        call(1, 4, "a", arguments={"query": "a later copy"}),
        call(2, 0, "x", follows="y"), call(2, 1, "y", follows="x"), call(2, 2, "z", follows="x"),
        call(2, 3, "n", name="unknown"),
        result(1, 9, "a", "é 1"), result(1, 8, "a", "first"), result(2, 1, "a", "elsewhere"),
        (1, 5, "assistant", "just text", "x"), (1, 6, "assistant", None, "x"),
        (None, 7, "assistant", call(0, 0, "q")[3], "x"), (3, None, None, None, None),
    ])
    assert {key: row["step"] for key, row in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 0,
        (2, "x"): None, (2, "y"): None, (2, "z"): None, (2, "n"): 0, (2, "a"): None,
    }
    assert found[1, "a"]["record"] == (
        '{"arguments":{"query":"a"},"id":"a","name":"search","result":"first"}'
    )
    assert [key for key, row in found.items() if row["linked"]] == [(1, "a")]
    assert found[1, "d"]["problems"] == [
        "arguments.query: missing", "arguments.limit: not integer", "arguments.other: unknown",
    ]
    assert found[2, "n"]["problems"] == ["name: unknown tool"]


def test_every_message_is_returned_in_order(spark):
    # A made-up conversation; no call asked for the result "lost".
    messages = [
        result(1, 4, "lost", "nobody asked"), result(1, 3, "a", "found"), call(1, 2, "a"),
        (1, 1, "user", "Please search.", "x"), (1, 0, "system", "Be brief.", "x"),
        (1, 5, "assistant", "Done.", "x"), (None, 0, "user", "no conversation", "x"),
    ]
    table = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, step string")
    rows = link_tool_calls(table, SCHEMAS, stored).collect()
    assert [(r["turn"], r["place"], r["role"], r["call_id"], r["linked"], r["problems"]) for r in rows] == [
        (0, 0, "user", None, None, []),
        (0, 0, "system", None, None, []), (1, 0, "user", None, None, []),
        (2, 0, "assistant", None, None, []), (2, 1, "assistant", "a", True, []),
        (3, 0, "tool", None, None, []),
        (4, 0, "tool", None, None, []), (4, 1, "tool", "lost", False, ["result: no call"]),
        (5, 0, "assistant", None, None, []),
    ]
    assert rows[1]["record"] == '{"role":"system","text":"Be brief."}'
    assert rows[7]["record"] == '{"arguments":null,"id":"lost","name":null,"result":"nobody asked"}'
    texts = {(conv, turn): text for conv, turn, _, text, _ in messages}
    assert {(r["conv_id"], r["turn"]): json.loads(r["record"])["text"] for r in rows if r["place"] == 0} == texts


def test_a_long_chain_is_ordered(spark):
    found = linked(spark, [call(1, i, f"c{i}", follows=f"c{i - 1}") for i in range(100)])
    assert [found[1, f"c{i}"]["step"] for i in range(100)] == list(range(100))


def test_a_call_comes_after_all_that_it_follows(spark):
    found = linked(spark, [
        call(1, 0, "end", follows=["a", "c", "nowhere"]), call(1, 1, "a"), call(1, 2, "b", follows=["a"]),
        call(1, 3, "c", follows=["b", "a", "b"]), call(1, 4, "d", follows=[]),
        call(1, 5, "[e", follows="d"), call(1, 6, "f", follows="[e"),
        call(2, 0, "x", follows=["x"]), call(2, 1, "y", follows=["x", "z"]), call(2, 2, "z"),
    ])
    assert {key: row["step"] for key, row in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "end"): 3, (1, "d"): 0, (1, "[e"): 1, (1, "f"): 2,
        (2, "x"): None, (2, "y"): None, (2, "z"): 0,
    }


def test_no_calls(spark):
    assert linked(spark, []) == {}


def test_schema_and_canonical_form():
    schema = {"type": "array", "items": {"type": "number", "enum": [1, 2.5]}}
    assert list(schema_problems([1, 2.5, 3, True], schema, "v")) == [
        "v[2]: not among the choices", "v[3]: not number",
    ]
    assert canonical_json({"b": [1, None], "a": "ü"}) == '{"a":"ü","b":[1,null]}'
