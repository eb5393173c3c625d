"""JSON parsing helpers that tolerate truncated documents and type mismatches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON object. The result is never null.

    Spark's parser stops after the first value and ignores some errors in the requested fields. To validate the
    entire input, wrap it as the first element of a two-element array and parse it with an empty struct schema.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(",{}]")),
        "array<struct<>>",
        _STRICT_JSON_OPTIONS,
    )
    return elements.eqNullSafe(F.array(F.struct(), F.struct()))


def get_json_value(text: Column, path: str, value_type: str) -> Column:
    """Extract the value at a dotted `path` in a JSON object, or null if it does not match `value_type`."""
    keys = path.split(".")
    for key in reversed(keys):
        value_type = f"struct<{key}: {value_type}>"
    value = F.from_json(text, value_type, _STRICT_JSON_OPTIONS)
    for key in keys:
        value = value[key]
    return value


def get_json_structs(text: Column, path: str, struct_type: str) -> Column:
    """Parse the array at `path` as structs. Non-object elements keep their position and have null fields.

    A single non-object element makes Spark return null for the whole array, so only those documents fall back
    to per-element parsing.
    """
    fallback = F.transform(
        get_json_value(text, path, "array<string>"),
        lambda raw: F.from_json(raw, struct_type),
    )
    return F.coalesce(get_json_value(text, path, f"array<{struct_type}>"), fallback)


def strict_cast(value: Column, value_type: str) -> Column:
    """Cast a variant to `value_type` without coercion: `"7"` as bigint and `7` as string both return null."""
    return F.when(
        F.schema_of_variant(value) == value_type.upper(), value.try_cast(value_type)
    )
