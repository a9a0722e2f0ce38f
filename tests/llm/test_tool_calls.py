"""Tests for tool call validation and linking. All chat turns and tool calls are synthetic."""

import json
import random
from collections import defaultdict
from itertools import product

import pytest

from binledger.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse,
    iter_violations,
)
from binledger.llm.tool_calls import link_tool_calls, build_training_records

LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {"type": "array", "items": {"type": "integer", "minimum": 0}}
    },
    "required": ["terms"],
    "additionalProperties": False,
}


def call(call_id, *depends_on, name="add", arguments='{"terms": [1]}'):
    payload = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on,
    }
    return "tool_call", json.dumps(payload)


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def run_link_tool_calls(spark, rows):
    log_df = spark.createDataFrame(rows, LOG_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS position"
    )
    return link_tool_calls(log_df.coalesce(2), {"add": ADD_TOOL_SCHEMA})


def test_equal_values_have_same_canonical_form():
    variants = [
        '{"b": [1.0, 25e-1], "a": "\\u00e9\\n"}',
        '{ "a":"é\\u000a","b":[1,2.50] }',
    ]
    assert {to_canonical_json(parse(text)) for text in variants} == {
        '{"a":"é\\n","b":[1,2.5]}'
    }


@pytest.mark.parametrize(
    "text", ["", "NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 99 + "]" * 99]
)
def test_parse_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


def test_violations_report_path_and_rule():
    violations = iter_violations(
        {"terms": [1, -1, True, 0.5], "more": 1}, ADD_TOOL_SCHEMA
    )
    term_violations = ["$.terms[1]: minimum", "$.terms[2]: type", "$.terms[3]: type"]
    assert list(violations) == ["$.more: not allowed", *term_violations]
    schema = {
        "anyOf": [{"enum": [1]}, {"type": "string", "pattern": "^a", "maxLength": 2}]
    }
    assert [
        not any(iter_violations(v, schema)) for v in (1, "ab", True, "abc", "b")
    ] == [1, 1, 0, 0, 0]
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_reorders_log_and_flags_invalid_messages(spark):
    expected = [
        (0, ("user", "Add."), []),
        (4, call("a"), []),
        (1, result("a", {"z": 1, "sum": 1.0}), []),
        (2, call("b", "a", "gone"), ["unknown_dependency"]),
        (6, result("b"), []),
        (5, ("assistant", "x" * 200_000), []),
        (7, call("a", name="other"), ["unknown_tool", "duplicate_id"]),
        (8, result("b", "again"), ["duplicate_id"]),
        (9, result("nobody"), ["orphan_result"]),
        (10, call("c", "d", arguments={}), ["$.terms: required", "dependency_cycle"]),
        (12, result("c"), []),
        (11, call("d", "c"), ["missing_result", "dependency_cycle"]),
        (13, ("tool_call", '{"id": 5, "name": "add"}'), ["malformed"]),
        (14, ("tool", None), ["malformed"]),
        (None, (None, None), []),
    ]
    rows = [(None, turn, *message) for turn, message, _ in expected]
    linked_df = run_link_tool_calls(
        spark, [*rows, *rows[:3], (1, 0, *result("a")), (2, 0, "user", "Hi")]
    )
    messages = linked_df.filter("conv_id IS NULL").sort("position").collect()
    assert [(row.turn, row.problems) for row in messages] == [
        (t, p) for t, _, p in expected
    ]
    assert [row.message for row in messages[1:3]] == [
        '{"role":"assistant","tool_calls":[{"function":{"arguments":{"terms":[1]},"name":"add"},'
        '"id":"a","type":"function"}]}',
        '{"content":"{\\"sum\\":1,\\"z\\":1}","role":"tool","tool_call_id":"a"}',
    ]

    records = (
        build_training_records(linked_df, max_messages=10)
        .sort("conv_id", "part")
        .collect()
    )
    assert [(len(parse(row.record)["messages"]), row.is_clean) for row in records] == [
        (10, False),
        (5, False),
        (1, False),
        (1, True),
    ]
    assert all(to_canonical_json(parse(row.record)) == row.record for row in records)


def test_respects_random_dependencies_with_skewed_conversation_sizes(spark_at_scale):
    rng = random.Random(4)
    rows, dependencies = [], {}
    for conv_id, size in enumerate([900, *[9] * 100]):
        for n in range(size):
            depends_on = [str(rng.randrange(n % 3 - 1, size, 3)), "0"] if n % 3 else []
            dependencies[conv_id, str(n)] = depends_on
            rows += [
                (conv_id, rng.randrange(20), *m)
                for m in (call(str(n), *depends_on), result(str(n)))
            ]
    positions = {}
    positions_by_conv = defaultdict(list)
    for row in run_link_tool_calls(spark_at_scale, rows).collect():
        assert row.problems == [] and row.tool == "add"
        positions[row.conv_id, row.call_id, row.role] = row.position
        positions_by_conv[row.conv_id].append(row.position)
    assert all(
        sorted(group) == list(range(len(group))) for group in positions_by_conv.values()
    )
    for (conv_id, call_id), depends_on in dependencies.items():
        call_position = positions[conv_id, call_id, "tool_call"]
        assert positions[conv_id, call_id, "tool"] == call_position + 1
        assert all(
            positions[conv_id, dep_id, "tool"] < call_position for dep_id in depends_on
        )


def test_orders_long_dependency_chain_logged_in_reverse(spark):
    length = 25_000
    rows = [(1, -n, *call(str(n), *[str(n - 1)][:n])) for n in range(length)]
    actual = (
        run_link_tool_calls(spark, rows)
        .sort("position")
        .select("call_id", "problems")
        .collect()
    )
    assert actual == [(str(n), ["missing_result"]) for n in range(length)]


def test_order_is_independent_of_arrow_batch_size(spark):
    rng = random.Random(8)
    rows = []
    for conv_id, n in product([None, 1, 2], range(16)):
        depends_on = {12: [13], 13: [12], 14: [13, 2], 15: [15]}.get(
            n, rng.sample(range(n), n // 5)
        )
        rows.append(
            (
                conv_id,
                rng.choice([None, *range(9)]),
                *call(str(n), *map(str, depends_on)),
            )
        )
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    default_rows, small_batch_rows = (
        run_link_tool_calls(session, rows).sort("conv_id", "position").collect()
        for session in (spark, small_batch_session)
    )
    assert default_rows == small_batch_rows
    blocked_ids = {
        row.call_id for row in small_batch_rows if "dependency_cycle" in row.problems
    }
    assert blocked_ids == {"12", "13", "14", "15"}


def test_empty_log_returns_no_rows(spark):
    assert run_link_tool_calls(spark, []).isEmpty()
