"""Strict parsing of a single JSON object from a line of text.

``from_json`` alone is too permissive for an audit trail: it ignores content after the first value, returns
partial results for malformed records, and normalizes numbers (``1.50`` becomes ``1.5``). These expressions
avoid those problems without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_MAP_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_REWRITTEN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
_VALUE_END = r"(?=\s*+[,}])"

# From the previous match, skip whole strings and other text up to the next numeric value the parser would normalize.
_NEXT_REWRITTEN_NUMBER = rf'\G((?:[^":]++|{_STRING}|:(?!\s*+(?:{_REWRITTEN_NUMBER}){_VALUE_END}))*+:\s*+)({_REWRITTEN_NUMBER}){_VALUE_END}'

# Likewise, skip to just after the opening quote of the next string field value.
_NEXT_STRING_VALUE = (
    rf'\G((?:[^":]++|{_STRING}|:(?!\s*+"))*+:\s*+")((?:[^"\\]++|\\.)*+")'
)

# The only key of the wrapper object that holds the raw JSON of a value that cannot be parsed as a variant.
_RAW_JSON_KEY = "_verbatim_json"

# Maps ``schema_of_variant`` type prefixes to the type names used in this project.
_VALUE_TYPES = {
    "STRING": "string",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def preserve_number_literals(text: Column) -> Column:
    """Quote the number literals that parsing would normalize. Malformed text stays malformed."""
    return F.regexp_replace(text, _NEXT_REWRITTEN_NUMBER, '$1"$2"')


def json_object(text: Column) -> Column:
    """Parse the top-level fields into a single-element array of ``map<string,string>``, or an empty array if
    ``text`` is not exactly one well-formed JSON object.

    Strings are unescaped and other values stay JSON text. Exploding the array parses each line once and drops the
    malformed ones in the same step.
    """
    # Parse the line in an array between two sentinels. Both keep their positions only if the line is a single value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":[{"seal":'),
        sentinel,
        F.lit("},"),
        text,
        F.lit(',{"seal":'),
        sentinel,
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped, "items array<map<string,string>>, broken string", _STRICT_JSON_OPTIONS
    )

    def is_single_object(result: Column) -> Column:
        items = result["items"]
        sentinels_match = (F.get(items, 0)["seal"] == sentinel) & (
            F.get(items, 2)["seal"] == sentinel
        )
        return (
            result["broken"].isNull()
            & (F.size(items) == 3)
            & F.get(items, 1).isNotNull()
            & sentinels_match
        )

    return F.transform(
        F.filter(F.array(parsed), is_single_object),
        lambda result: F.get(result["items"], 1),
    )


def parse_variant_fields(text: Column) -> Column:
    """Parse the top-level fields of a well-formed JSON object as variants, preserving each value's type.

    A variant cannot hold an object with duplicate keys. Such a value is replaced by a wrapper object or array, matching
    the original type, that holds its raw JSON for :func:`unwrap_raw_json`. The record's other fields are not affected.
    """

    def to_variant_entry(entry: Column, prefixed_value: Column) -> Column:
        value = entry["value"]
        wrapper = F.struct(entry["value"].alias(_RAW_JSON_KEY))
        fallback_json = F.when(
            value.startswith("["), F.to_json(F.array(wrapper))
        ).otherwise(F.to_json(wrapper))
        parsed = F.when(
            value.isNotNull(),
            F.coalesce(F.try_parse_json(value), F.parse_json(fallback_json)),
        )
        return entry.withField(
            "value",
            F.when(prefixed_value.startswith("s"), value.cast("variant")).otherwise(
                parsed
            ),
        )

    # In a string map, "4" and 4 are indistinguishable, so parse a second copy with every string value prefixed by "s".
    string_map = F.from_json(text, "map<string,string>")
    prefixed_map = F.from_json(
        F.regexp_replace(text, _NEXT_STRING_VALUE, "$1s$2"), "map<string,string>"
    )
    entries = F.zip_with(
        F.map_entries(string_map), F.map_values(prefixed_map), to_variant_entry
    )
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(F.map_keys(string_map), entry["key"])
        == i + 1,
    )
    return F.coalesce(
        F.from_json(text, VARIANT_MAP_TYPE), F.map_from_entries(deduplicated)
    )


def unwrap_raw_json(value: Column) -> Column:
    """Return the raw JSON of a value wrapped by :func:`parse_variant_fields`, or any other value unchanged."""
    raw_values = (
        F.try_variant_get(value, f"${prefix}.{_RAW_JSON_KEY}", "variant")
        for prefix in ("", "[0]")
    )
    return F.coalesce(*raw_values, value)


def value_type(value: Column) -> Column:
    """Return the type of a variant: ``string``, ``bigint``, ``double``, ``boolean``, ``array``, ``struct`` or null."""
    base_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.try_element_at(
        F.map_from_arrays(
            F.lit(list(_VALUE_TYPES)), F.lit(list(_VALUE_TYPES.values()))
        ),
        base_type,
    )
