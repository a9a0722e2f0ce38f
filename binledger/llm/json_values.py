"""Strict JSON parsing, schema validation and canonical serialization for tool calls."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator
from typing import Any

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema limit to the type it applies to and the comparison for the value or length.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    *_LIMIT_KEYWORDS,
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items", "anyOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

_MAX_DEPTH = 64


def parse(text: str) -> Any:
    """Parse JSON, raising ``ValueError`` for invalid syntax or values with no canonical form.

    Rejects duplicate keys, non-finite numbers, unpaired surrogates and nesting beyond 64 levels.
    Whole numbers in float notation are converted to integers, up to a magnitude of ``2**53``.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_parse_object, parse_float=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    _check_depth(value, _MAX_DEPTH)
    to_canonical_json(value).encode()
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize to compact JSON with keys sorted by code point and minimal escaping."""
    format_options = {"separators": (",", ":"), "ensure_ascii": False}
    return json.dumps(value, sort_keys=True, allow_nan=False, **format_options)


def check_schema(schema: dict | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword unsupported by :func:`iter_violations`."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - _VALIDATION_KEYWORDS
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield ``<path>: <keyword>`` for each schema rule that the value violates."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    violations = (
        rule
        for rule in sorted(schema)
        if not _satisfies_rule(value, rule, schema[rule])
    )
    yield from (f"{path}: {rule}" for rule in violations)
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        missing_keys = (key for key in schema.get("required", []) if key not in value)
        yield from (f"{path}.{key}: required" for key in missing_keys)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")


def _satisfies_rule(value: Any, rule: str, expected: Any) -> bool:
    if rule in _LIMIT_KEYWORDS and type(value) in _JSON_TYPES[_LIMIT_KEYWORDS[rule][0]]:
        return _LIMIT_KEYWORDS[rule][1](
            len(value) if isinstance(value, str | list) else value, expected
        )
    match rule:
        case "type":
            type_names = [expected] if isinstance(expected, str) else expected
            return any(type(value) in _JSON_TYPES[name] for name in type_names)
        case "enum":
            return any(_satisfies_rule(value, "const", choice) for choice in expected)
        case "const":
            return value == expected and isinstance(value, bool) == isinstance(
                expected, bool
            )
        case "pattern":
            return not isinstance(value, str) or re.search(expected, value) is not None
        case "anyOf":
            return any(not any(iter_violations(value, choice)) for choice in expected)
    return True


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _check_depth(value: Any, remaining_depth: int) -> None:
    if isinstance(value, dict | list):
        if remaining_depth == 0:
            raise ValueError("nested too deeply")
        for item in value.values() if isinstance(value, dict) else value:
            _check_depth(item, remaining_depth - 1)
