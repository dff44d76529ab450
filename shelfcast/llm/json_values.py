"""Strict JSON parsing, canonical serialization and schema validation for tool call arguments."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from contextlib import suppress
from decimal import Decimal
from typing import Any

MAX_DEPTH = 64

# JSON Schema keywords that bound a number or length, mapped to (applicable type, comparison).
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_SUPPORTED_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *("type", "enum", "const", "anyOf", "pattern"),
    *("items", "properties", "required", "additionalProperties"),
    *("$schema", "title", "description", "default", "examples", "format"),
}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_ENCODER = json.JSONEncoder(ensure_ascii=False)


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("JSON has only finite numbers")
    if value == 0:
        return "0"
    return format(
        Decimal(repr(value)).normalize(), "f" if 1e-6 <= abs(value) < 1e21 else "e"
    )


def canonical(value: Any) -> str:
    """Serialize ``value`` as canonical JSON (RFC 8785), except that integers keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return _format_number(value) if isinstance(value, float) else _ENCODER.encode(value)


def _get_nesting_depth(value: Any) -> int:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        1 + max(map(_get_nesting_depth, value), default=0)
        if isinstance(value, list)
        else 1
    )


def parse_json(text: str) -> Any:
    """Parse JSON; raise ValueError if it is invalid, exceeds ``MAX_DEPTH`` or has no canonical form."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return members

    with suppress(RecursionError):
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        if _get_nesting_depth(value) <= MAX_DEPTH:
            canonical(value).encode()
            return value
    raise ValueError("the value is nested too deeply")


def check_schema(schema: dict | bool) -> None:
    """Reject a schema with unsupported keywords, which ``iter_schema_violations`` would ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ):
        check_schema(subschema)


def _satisfies_constraint(
    value: Any, json_type: str, keyword: str, constraint: Any
) -> bool:
    if keyword in _BOUND_KEYWORDS:
        applicable_type, compare = _BOUND_KEYWORDS[keyword]
        return json_type != applicable_type or compare(
            value if json_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            allowed = [constraint] if isinstance(constraint, str) else constraint
            return json_type in allowed or (
                json_type == "number" and "integer" in allowed and value % 1 == 0
            )
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "anyOf":
            return any(
                not any(iter_schema_violations(value, subschema))
                for subschema in constraint
            )
        case "pattern":
            return json_type != "string" or bool(re.search(constraint, value))
        case "required":
            return json_type != "object" or all(name in value for name in constraint)
    return True


def iter_schema_violations(
    value: Any, schema: dict | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema constraint that ``value`` violates."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} unexpected"
        return
    json_type = _TYPE_NAMES.get(type(value), "number")
    yield from (
        f"{path} {key}"
        for key in schema
        if not _satisfies_constraint(value, json_type, key, schema[key])
    )
    if json_type == "array":
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name, member in value.items():
            yield from iter_schema_violations(
                member, properties.get(name, additional_schema), f"{path}.{name}"
            )
