"""Parsing of feed text: ISO timestamps, 32-bit counts, UUID keys and JSON fields.

The checks mirror the bronze table's declared constraints. Everything is a built-in expression; no
per-row Python runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 lower-case hexadecimal digits with hyphens.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Date, 'T' or a space, time, optional fraction up to 6 digits, optional 'Z' or +-HH:MM.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Optionally signed decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_wall_clock(text: Column) -> Column:
    """An ISO-8601 string as its wall-clock ``timestamp_ntz``; a zone suffix is dropped, not applied.

    NULL for text that is NULL, not in the accepted shape, or not a real date and time.
    """
    shaped = text.rlike(ISO_TIMESTAMP_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    stripped = F.regexp_replace(text, ZONE_SUFFIX_PATTERN, "")
    return F.when(shaped, stripped.try_cast("timestamp_ntz"))


def parse_int32(text: Column) -> Column:
    """Optionally signed decimal digits within the 32-bit range as int, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_uuid(text: Column) -> Column:
    """Whether the text, lower-cased, is a canonical UUID."""
    return F.lower(text).rlike(UUID_PATTERN)


def parse_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields`` (DDL), or NULL unless it is exactly one JSON object.

    Fields declared as strings keep numbers and nested values as they were written; of a repeated
    field the last counts. Wrapped in brackets, text after the object no longer goes unnoticed.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>")
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def variant_type(value: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID,
    OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


# A number or boolean outside any string, and what stands before it; strings are passed over whole.
BARE_VALUE_PATTERN = (
    r'\G((?:[^"0-9tf-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[\s,\]}]|\z)|true|false)"
)
# Stands before the text of a value that was no string; no text in the feed begins with these control characters.
BARE = "\u0001\u0002"
BARE_NESTED_PATTERN = r'"\\u0001\\u0002([^"]*)"'
BARE_ZERO_PATTERN = rf"^{BARE}(false|-?0(\.0+)?([eE][+-]?[0-9]+)?)\z"


def raw_fields(text: Column, names: list[str]) -> Column:
    """The fields ``names`` of a JSON object in one parse, for ``value_text`` and ``is_js_falsy``; NULL unless it is one object.

    JSON readers turn ``1.50`` into 1.5 and forget whether a value was quoted. So numbers and booleans are quoted first,
    with ``BARE`` before them, and come through as they were written.
    """
    quoted = F.regexp_replace(text, F.lit(BARE_VALUE_PATTERN), F.lit(r'$1"\\u0001\\u0002$2"'))
    return parse_object(quoted, ", ".join(f"{name} string" for name in names))


def value_text(value: Column) -> Column:
    """A field of ``raw_fields`` as text: strings unquoted, numbers and booleans as written, objects and arrays as compact JSON."""
    nested = value.rlike(r"^[\[{]") & value.contains(r'"\u0001\u0002')
    return F.when(value.startswith(BARE), F.substring(value, len(BARE) + 1, 2**31 - 1)).when(
        nested, F.regexp_replace(value, BARE_NESTED_PATTERN, "$1")).otherwise(value)


def is_js_falsy(value: Column) -> Column:
    """Whether a field of ``raw_fields`` is falsy in JavaScript: absent, null, false, numeric zero or ''."""
    return value.isNull() | (value == "") | value.rlike(BARE_ZERO_PATTERN)


def json_count(text: Column, value: Column) -> Column:
    """A JSON integer, or a string of decimal digits, as bigint; anything else NULL.

    ``text`` is the value as it was written, ``value`` the same as a variant, which tells its type.
    """
    digits = F.when(variant_type(value) == "STRING", text.rlike(r"^[0-9]+\z")).otherwise(text.rlike(r"^-?[0-9]+\z"))
    return F.when(digits, text.try_cast("bigint"))
