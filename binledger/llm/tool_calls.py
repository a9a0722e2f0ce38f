"""Prepare tool-use chat logs for training: link, order, validate and canonicalize messages.

A log has the columns ``conv_id``, ``turn``, ``role`` and ``text``. For two roles, ``text`` is JSON:

- ``tool_call``: ``id``, ``name``, ``arguments`` (an object or a JSON-encoded string), and
  optionally ``depends_on``, the ids of the calls whose results it requires.
- ``tool``: the ``tool_call_id`` of the matching call, and any ``content``.

Tools run concurrently, so these messages may be logged in any order. No step collects a whole
conversation into one task, so conversations can be arbitrarily long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from binledger.llm.batches import split_batches_by_bytes
from binledger.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse,
    iter_violations,
)
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage
from binledger.sources.tables import union_all

CALL, RESULT = "tool_call", "tool"

_PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "needs": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
        "message": pa.string(),
    }
)


def link_tool_calls(chat_log: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Return each distinct log row as a canonical JSON ``message`` with a zero-based ``position``.

    Also returns ``conv_id``, ``turn``, ``role``, ``call_id``, ``tool`` and ``problems``. Messages
    are ordered by turn, except that a call follows its dependencies and a result directly follows
    its call. Null turns sort last, and ties are broken by message hash. Rows with a null
    ``conv_id`` form one conversation. A null role or text remains null in the message.

    Invalid messages are retained in turn order, with their errors listed in ``problems``:
    ``malformed``, ``unknown_tool``, each violation of the tool's JSON schema in ``schemas``,
    ``missing_result``, ``orphan_result``, ``duplicate_id`` (all but the first call or result for an
    id), ``unknown_dependency``, and ``dependency_cycle`` (for calls in or blocked by a cycle).
    """
    for schema in schemas.values():
        check_schema(schema)
    column_types = {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    }
    typed_log = chat_log.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )
    parsed = typed_log.mapInArrow(
        partial(_parse_batches, dict(schemas)), from_arrow_schema(_PARSED_SCHEMA)
    ).distinct()
    sort_key = struct(
        isnull("turn").alias("last"), "turn", xxhash64("message").alias("tie")
    )
    join_key = when(isnotnull("call_id"), struct("conv_id", "call_id"))
    messages = stage(parsed.withColumns({"place": sort_key, "key": join_key}))

    tool_messages = messages.where(isnotnull("key"))
    linked = skew_join(
        tool_messages,
        _pair_calls_with_results(tool_messages).hint("shuffle_hash"),
        "key",
    )
    annotated = stage(
        _with_ordering_and_problems(union_all([linked, messages.where(isnull("key"))]))
    )
    order_cols = ["slot", "depth", "leader", "answers", "place"]
    numbered = preceding(
        annotated, ["conv_id"], order_cols, position=preceding_sum(lit(1))
    )
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "tool", "problems", "message"
    )


def build_training_records(
    linked_messages: DataFrame, max_messages: int = 1000
) -> DataFrame:
    """Serialize conversations as canonical JSON ``{"messages": [...]}`` with an ``is_clean`` flag.

    Conversations longer than ``max_messages`` are split across rows numbered by ``part``.
    """
    part = expr(f"position div {max_messages}").alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    record = concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}"))
    is_clean = bool_and(size("problems") == 0)
    return linked_messages.groupBy("conv_id", part).agg(
        record.alias("record"), is_clean.alias("is_clean")
    )


def _pair_calls_with_results(messages: DataFrame) -> DataFrame:
    """Return one row per ``key``: first ``call``, first ``result`` sort key, and call order."""
    role = col("role")
    first_per_key = stage(
        messages.groupBy("key").agg(
            F.min(when(role == CALL, struct("place", "tool", "needs"))).alias("call"),
            F.min(when(role == RESULT, col("place"))).alias("result"),
        )
    )
    calls = first_per_key.where(isnotnull("call")).select(
        "key", col("call.place").alias("slot")
    )
    edges = first_per_key.select("key", explode("call.needs").alias("call_id"))
    known_calls = calls.select(col("key").alias("needed"), lit(True).alias("known"))
    dependencies = stage(
        skew_join(edges.select("*", _dependency_key()), known_calls, "needed", "left")
        .groupBy("key")
        .agg(
            collect_list(when(col("known"), col("call_id"))).alias("needs"),
            bool_or(isnull("known")).alias("needs_unknown"),
        )
    )
    call_order = _assign_topological_slots(
        calls.join(dependencies.drop("needs_unknown"), "key", "left")
    )
    return stage(
        first_per_key.join(call_order, "key", "left").join(
            dependencies.drop("needs"), "key", "left"
        )
    )


def _assign_topological_slots(calls: DataFrame) -> DataFrame:
    """Run Kahn's algorithm on ``(key, slot, needs)`` for all conversations at once.

    A call's ``slot`` becomes the maximum over itself and its transitive dependencies, and ``depth``
    is the length of its longest dependency chain. Sorting by both gives a topological order. Calls
    in or blocked by a cycle are omitted.

    Each iteration sorts the pending calls so that adjacent calls in a conversation share a batch,
    then resolves dependency chains within each batch. A join resolves cross-batch dependencies, so
    a chain takes one iteration per batch crossing rather than one per call.
    """
    is_resolved = size("needs") == 0
    pending = calls.withColumns({"needs": coalesce("needs", array()), "depth": lit(0)})
    resolved_dfs = []
    while True:
        sorted_calls = pending.orderBy("key.conv_id", "slot")
        pending = stage(
            sorted_calls.mapInArrow(_resolve_batch_dependencies, pending.schema)
        )
        resolved_dfs.append(pending.where(is_resolved).select("key", "slot", "depth"))
        if not all(pending.agg(count_if(is_resolved), count_if(~is_resolved)).first()):
            return union_all(resolved_dfs)
        edges = pending.withColumn("call_id", explode("needs")).select(
            "*", _dependency_key()
        )
        newly_resolved = resolved_dfs[-1].toDF("needed", "after", "behind")
        joined_edges = skew_join(edges.drop("needs"), newly_resolved, "needed", "left")
        pending = joined_edges.groupBy("key").agg(
            F.max(greatest("slot", "after")).alias("slot"),
            collect_list(when(isnull("after"), col("call_id"))).alias("needs"),
            F.max(greatest("depth", col("behind") + 1)).alias("depth"),
        )


def _dependency_key() -> Column:
    return struct("key.conv_id", "call_id").alias("needed")


def _resolve_batch_dependencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all calls, removing the dependencies that can be resolved within the same batch."""
    for batch in batches:
        calls, dependents = batch.to_pylist(), defaultdict(list)
        for call in calls:
            call["needs"] = set(call["needs"])
            for call_id in call["needs"]:
                dependents[call["key"]["conv_id"], call_id].append(call)
        ready_calls = [call for call in calls if not call["needs"]]
        while ready_calls:
            resolved_call = ready_calls.pop()
            conv_id, call_id = resolved_call["key"].values()
            for call in dependents.pop((conv_id, call_id), []):
                call["slot"] = max(
                    call["slot"], resolved_call["slot"], key=_slot_sort_key
                )
                call["depth"] = max(call["depth"], resolved_call["depth"] + 1)
                call["needs"].remove(call_id)
                if not call["needs"]:
                    ready_calls.append(call)
        yield pa.RecordBatch.from_pylist(calls, batch.schema)


def _slot_sort_key(slot: dict) -> tuple[bool, int, int]:
    return slot["last"], slot["turn"] or 0, slot["tie"]


def _with_ordering_and_problems(messages: DataFrame) -> DataFrame:
    """Add the conversation sort columns and append linking errors to ``problems``."""
    sort_key = col("place")
    has_id = isnotnull("key")
    is_first_call = (col("role") == CALL) & sort_key.eqNullSafe(col("call.place"))
    is_first_result = (col("role") == RESULT) & sort_key.eqNullSafe(col("result"))
    is_matched_result = is_first_result & isnotnull("call")
    group_sort_key = when(is_matched_result, col("call.place")).otherwise(sort_key)
    checks = {
        "duplicate_id": has_id & ~is_first_call & ~is_first_result,
        "missing_result": is_first_call & isnull("result"),
        "orphan_result": is_first_result & ~is_matched_result,
        "unknown_dependency": is_first_call & col("needs_unknown"),
        "dependency_cycle": is_first_call & isnull("depth"),
    }
    link_problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    annotated = messages.withColumns(
        {
            "slot": coalesce(
                when(is_first_call | is_matched_result, col("slot")), group_sort_key
            ),
            "depth": coalesce(
                when(is_first_call | is_matched_result, col("depth")), lit(0)
            ),
            "leader": group_sort_key,
            "answers": is_matched_result,
            "tool": coalesce("tool", when(is_matched_result, col("call.tool"))),
            "problems": concat("problems", link_problems),
        }
    )
    return annotated.drop("key", "needs", "call", "result", "needs_unknown")


def _parse_batches(
    schemas: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        rows = [
            row | _parse_message(row["role"], row["text"], schemas)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def _parse_message(role: str | None, text: str | None, schemas: dict) -> dict:
    problems = []
    if role in (CALL, RESULT):
        try:
            return (
                _parse_tool_call(parse(text or ""), schemas)
                if role == CALL
                else _parse_tool_result(parse(text or ""))
            )
        except ValueError:
            problems.append("malformed")
    return {
        "problems": problems,
        "message": to_canonical_json({"role": role, "content": text}),
    }


def _validate_fields(value: object, **field_schemas: dict) -> None:
    schema = {
        "type": "object",
        "properties": field_schemas,
        "required": set(field_schemas) - {"depends_on"},
    }
    if violation := next(iter_violations(value, schema), None):
        raise ValueError(violation)


def _parse_tool_call(payload: dict, schemas: dict) -> dict:
    string_schema = {"type": "string"}
    _validate_fields(
        payload,
        id=string_schema,
        name=string_schema,
        depends_on={"type": ["array", "null"], "items": string_schema},
    )
    name = payload["name"]
    arguments = payload.get("arguments", {})
    arguments = parse(arguments) if isinstance(arguments, str) else arguments
    function = {"name": name, "arguments": arguments}
    call = {"id": payload["id"], "type": "function", "function": function}
    problems = (
        iter_violations(arguments, schemas[name])
        if name in schemas
        else ["unknown_tool"]
    )
    return {
        "call_id": payload["id"],
        "tool": name,
        "needs": sorted(set(payload.get("depends_on") or [])),
        "problems": list(problems),
        "message": to_canonical_json({"role": "assistant", "tool_calls": [call]}),
    }


def _parse_tool_result(payload: dict) -> dict:
    _validate_fields(payload, tool_call_id={"type": "string"})
    call_id = payload["tool_call_id"]
    content = payload.get("content")
    content = content if isinstance(content, str) else to_canonical_json(content)
    message = to_canonical_json(
        {"role": RESULT, "tool_call_id": call_id, "content": content}
    )
    return {"call_id": call_id, "problems": [], "message": message}
