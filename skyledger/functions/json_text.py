"""Expressions on raw JSON text that preserve each value's type and numeric precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    concat,
    from_json,
    get_json_object,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_STRING_BODY = r'((?:[^"\\]++|\\.)*+)"'
# CSV numbers may have a plus sign, leading zeros, or no digit on one side of the decimal point.
_PLAIN_NUMBER = r"\A(?:\+|(-))?(?=\.?\d)0*(\d*)(?:(\.\d+)|\.?)([eE][-+]?\d+)?\z"


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def unquote_json(value: Column) -> Column:
    """Decode a JSON string literal, returning other JSON values unchanged."""
    unquoted = get_json_object(concat(lit("["), value, lit("]")), "$[0]")
    return when(value.startswith('"'), unquoted).otherwise(value)


def json_type(value: Column) -> Column:
    """Return ``string``, ``array``, ``object``, ``boolean`` or ``number``; null for null input."""
    return (
        when(value.startswith('"'), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "number")
    )


def to_json_number(text: Column) -> Column:
    """Normalize a decimal string to a JSON number; return null if it is not numeric."""
    stripped = regexp_replace(text, _PLAIN_NUMBER, "$1$2$3$4")
    return when(
        text.rlike(_PLAIN_NUMBER), regexp_replace(stripped, r"\A(-?+)(?!\d)", r"$1\0")
    )


def parse_objects(json_array: Column, mode: str = "PERMISSIVE") -> Column:
    """Parse a JSON array of objects into maps of key to raw JSON value; null stays null.

    Parsed as strings, ``"7"`` and ``7`` would be indistinguishable, so every string is first
    prefixed with ``s``, which no other value starts with. For duplicate keys, the last value wins.
    """

    def strip_prefix(value: Column) -> Column:
        return (
            when(value.startswith("s"), to_json_string(substr(value, lit(2))))
            .when(
                value.contains('"'), regexp_replace(value, f'"s{_STRING_BODY}', '"$1"')
            )
            .otherwise(value)
        )

    def restore_object(fields: Column) -> Column:
        entries = F.filter(
            map_entries(fields),
            lambda entry, i: array_position(reverse(map_keys(fields)), entry.key) + i
            == size(fields),
        )
        return map_from_entries(
            transform(
                entries, lambda e: struct(substr(e.key, lit(2)), strip_prefix(e.value))
            )
        )

    prefixed = regexp_replace(json_array, f'"{_STRING_BODY}', '"s$1"')
    options = {"allowSingleQuotes": "false", "mode": mode}
    return transform(
        from_json(prefixed, "array<map<string,string>>", options), restore_object
    )
