"""Strict parsing, canonical serialization and schema validation of JSON values."""

import json
import math
from collections.abc import Iterator, Mapping
from typing import Any

_MAX_DEPTH = 100

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# JSON Schema keywords for the lower and upper bounds on each type's value or length.
_LIMIT_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
}.union(*_LIMIT_KEYWORDS.values())
_ANNOTATION_KEYWORDS = {"title", "description", "default", "examples"}


def parse(text: str | None) -> Any:
    """Parse a JSON string, normalizing whole numbers to integers regardless of notation.

    Raises `ValueError` for values that cannot be round-tripped: NaN, infinities, lone surrogates and nesting deeper
    than 100 levels.
    """

    def parse_number(literal: str) -> int | float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is not a finite number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(
            text or "", parse_float=parse_number, parse_constant=parse_number
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    level = [value]
    for _ in range(_MAX_DEPTH):
        containers = (
            item.values() if type(item) is dict else item
            for item in level
            if type(item) in (dict, list)
        )
        if not (level := [child for container in containers for child in container]):
            canonical(value).encode()
            return value
    raise ValueError("The value is nested too deeply")


def canonical(value: Any) -> str:
    """Serialize a parsed value as canonical JSON: keys in code point order, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise `ValueError` if a JSON Schema uses a keyword that `iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    properties = schema.get("properties", {}).values()
    for subschema in (
        *properties,
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ):
        check_schema_supported(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and failed keyword of each violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: unexpected"]
        return
    allowed_types = (
        [schema["type"]]
        if isinstance(schema.get("type"), str)
        else schema.get("type", _TYPES)
    )
    if not any(type(value) in _TYPES[name] for name in allowed_types):
        yield f"{path}: type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if type(value) in _LIMIT_KEYWORDS:
        size, (min_keyword, max_keyword) = (
            len(value) if type(value) in (str, list) else value
        ), _LIMIT_KEYWORDS[type(value)]
        if not schema.get(min_keyword, size) <= size <= schema.get(max_keyword, size):
            yield f"{path}: {min_keyword if size < schema.get(min_keyword, size) else max_keyword}"
    if type(value) is list:
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if type(value) is dict:
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")
