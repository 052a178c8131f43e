"""Validate tool arguments against a JSON Schema, using Spark expressions over a variant column."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type by the first character of the serialized value. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Keywords that bound a number, string length or array size, each with the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_schema_violations(value: Column, schema: Mapping, path: str) -> Column:
    """Return an array of distinct ``schema`` violations, formatted as ``path: keyword``; empty if ``value`` is missing.

    Raises ValueError for unsupported keywords, such as ``$ref`` or ``oneOf``, rather than leaving them unchecked.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"{path}: cannot check {', '.join(sorted(unsupported))}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path}: additionalProperties must be true or false")

    violations = [
        F.array(
            *(
                F.when(failed, f"{path}: {keyword}")
                for keyword, failed in _iter_keyword_checks(value, schema)
            )
        )
    ]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_schema_violations(
                _try_cast_variant(value, "map<string, variant>")[name],
                subschema,
                f"{path}.{name}",
            )
        )
    if "items" in schema:
        item_violations = F.transform(
            _try_cast_variant(value, "array<variant>"),
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    return F.array_distinct(
        F.array_compact(F.concat(*violations).cast("array<string>"))
    )


def _try_cast_variant(value: Column, spark_type: str) -> Column:
    return F.try_variant_get(value, "$", spark_type)


def _iter_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, violation condition)`` pairs for the value itself, without recursing into subschemas."""
    json_text = F.to_json(value)
    first_char = F.left(json_text, F.lit(1))
    json_type = F.coalesce(
        *(
            F.when(first_char == char, name)
            for char, name in _TYPE_BY_FIRST_CHAR.items()
        ),
        F.lit("number"),
    )
    number = F.when(json_type == "number", _try_cast_variant(value, "double"))
    string = F.when(json_type == "string", _try_cast_variant(value, "string"))
    keys = F.map_keys(_try_cast_variant(value, "map<string, variant>"))
    operands = {
        "number": number,
        "string": F.length(string),
        "array": F.array_size(_try_cast_variant(value, "array<variant>")),
    }

    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        is_allowed_integer = (number % 1).eqNullSafe(0) & F.lit(
            "integer" in allowed_types
        )
        yield "type", value.isNotNull() & ~json_type.isin(
            allowed_types
        ) & ~is_allowed_integer
    if "enum" in schema:
        yield "enum", ~json_text.isin(
            [
                F.to_json(F.parse_json(F.lit(json.dumps(choice))))
                for choice in schema["enum"]
            ]
        )
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    for keyword, (operand_type, violates_bound) in _BOUNDS.items():
        if keyword in schema:
            yield keyword, violates_bound(operands[operand_type], schema[keyword])
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.exists(
            keys, lambda key: ~key.isin(list(schema.get("properties", ())))
        )
