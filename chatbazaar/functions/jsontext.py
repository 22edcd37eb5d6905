"""Strict parsing of untrusted JSON text.

Text is parsed once into a variant, then each field is cast to its declared type independently.
A type mismatch yields null for that field without affecting the rest of the record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.functions.times import parse_instant

# Preserve explicit nulls and microseconds so that records round-trip unchanged.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spark's parser limits: the maximum number length, and the lower of its field name and string limits.
MAX_NUMBER_CHARACTERS = 1_000
SMALLEST_TEXT_LIMIT = 50_000

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Tags the numbers that `quote_numbers` has converted to strings.
_NUMBER_TAG = uuid.uuid4().hex


def parse_with_checksum(text: Column) -> Column:
    """Wrap the text in a `[value, checksum]` JSON array and parse it as a variant.

    Spark's parser stops after the first value and ignores the rest. Inside the array, trailing
    content either fails to parse or displaces the checksum, which `extract_verified_value` detects.

    Valid JSON is never treated as malformed because of its size. A failed parse is retried with
    each digit sequence truncated to 400 digits, which changes no value of any declared type. If
    valid JSON has strings over the parser's limits, the job fails instead of dropping the record.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    long_digits_pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d]++|\d{{1,400}}+(?!\d))*+\d{{400}})\d++'
    )
    with_truncated_digits = F.regexp_replace(wrapped_json, long_digits_pattern, "$1")
    with_empty_strings = F.regexp_replace(
        with_truncated_digits, rf'\G([^"]*+){_JSON_STRING_PATTERN}', '$1""'
    )
    size_bytes = F.octet_length(text)
    exceeds_limits = (size_bytes > SMALLEST_TEXT_LIMIT) & F.try_parse_json(
        with_empty_strings
    ).isNotNull()
    error_message = F.concat(
        F.lit("valid JSON beyond the parser's size limits: "), F.left(text, F.lit(80))
    )
    return F.coalesce(
        F.try_parse_json(wrapped_json),
        F.when(
            size_bytes > MAX_NUMBER_CHARACTERS, F.try_parse_json(with_truncated_digits)
        ),
        F.when(exceeds_limits, F.raise_error(error_message)),
    )


def extract_verified_value(parsed: Column, text: Column, sql_type: str) -> Column:
    """Extract the value from the result of `parse_with_checksum(text)`.

    Return null unless the text is exactly one JSON value.
    """
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", sql_type))


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one valid JSON value."""
    # Bind the parsed value to a lambda variable so that using it twice does not parse it twice.
    return F.transform(
        F.array(parse_with_checksum(text)),
        lambda x: extract_verified_value(x, text, "variant"),
    )[0]


def build_object_schema(fields: Iterable[str] = (), **nested_types: str) -> str:
    """Build a struct type that reads JSON object fields as variants. Non-objects cast to null."""
    field_types = {**dict.fromkeys(fields, "variant"), **nested_types}
    return f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in field_types.items())}>"


def is_missing(value: Column) -> Column:
    """Return whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a variant to the given type, returning null on a type mismatch.

    Decimals may be numbers or numeric strings and are rounded half up. Timestamps are ISO 8601
    strings. No other coercion is applied: "7", 7.5 and true are not integers.
    """
    if sql_type.startswith("array<"):
        element_type = sql_type.removeprefix("array<").removesuffix(">")
        return F.transform(
            value.try_cast("array<variant>"), lambda x: cast_variant(x, element_type)
        )
    if sql_type == "timestamp":
        return parse_instant(value.try_cast("string"))
    json_type = F.schema_of_variant(value)
    if sql_type.startswith("decimal"):
        return F.when(json_type != "BOOLEAN", value.try_cast(sql_type))
    return F.when(json_type == sql_type.upper(), value.try_cast(sql_type))


def quote_numbers(json_text: Column) -> Column:
    """Convert numbers to tagged strings so they do not lose precision by being read as doubles."""
    number_pattern = rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
    return F.regexp_replace(json_text, number_pattern, f'$1"{_NUMBER_TAG}$2"')


def unquote_numbers(json_text: Column) -> Column:
    """Reverse `quote_numbers`, including for a scalar whose quotes a parser has already removed."""
    return F.regexp_replace(json_text, f'"?{_NUMBER_TAG}([^"]*+)"?', "$1")


def unescape_surrogates(json_text: Column) -> Column:
    """Unescape the surrogate pairs that Spark's JSON writer emits for characters such as emoji."""
    surrogate_pattern = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"
    tokens = F.transform(
        F.regexp_extract_all(json_text, F.lit(rf"{surrogate_pattern}|\\.|[^\\]++"), 0),
        lambda token: F.when(
            token.rlike(surrogate_pattern),
            F.parse_json(F.concat(F.lit('"'), token, F.lit('"'))).cast("string"),
        ).otherwise(token),
    )
    return F.when(json_text.contains("\\uD"), F.array_join(tokens, "")).otherwise(
        json_text
    )


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array containing only strings, returning null for any other input."""
    strings = cast_variant(parse_strict_json(text), "array<string>")
    valid_arrays = F.filter(
        F.array(strings), lambda xs: F.forall(xs, lambda x: x.isNotNull())
    )
    return F.get(valid_arrays, 0)


def encode_string_array(strings: Column) -> Column:
    """Serialize an array as JSON, returning null if it is null or empty."""
    return F.when(F.array_size(strings) > 0, F.to_json(strings))
