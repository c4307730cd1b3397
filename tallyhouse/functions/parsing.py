"""Strict parsers for text and JSON values. Input that does not exactly match the expected format becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import null_as_false
from tallyhouse.functions.numbers import MONEY_TYPE

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_TIMESTAMP = rf"{_DATE}T{_TIME}(?:\.[0-9]{{1,6}})?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})"
_AMOUNT = r"-?[0-9]{1,15}(?:\.[0-9]{1,2})?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def plain_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, up to 15 integer digits and up to two decimal places."""
    return _cast_if_matches(text, _AMOUNT, MONEY_TYPE)


def plain_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, _DATE, "date")


def parse_plain_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp in UTC."""
    return _cast_if_matches(text, f"{_DATE} {_TIME}", "timestamp")


def instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp with up to six fractional digits and ``Z`` or a UTC offset."""
    return _cast_if_matches(text, _ISO_TIMESTAMP, "timestamp")


def parse_json_strict(text: Column) -> Column:
    """Parse a JSON string into a variant, rejecting trailing content.

    Spark's parser ignores anything after the first value. Wrapping the text as the first element of a two-element array
    makes trailing content a parse error.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    return get(transform(array(wrapped), _unwrap_json_pair), 0)


def _unwrap_json_pair(entries: Column) -> Column:
    is_pair = (
        try_variant_get(entries, "$[1]", "variant").isNotNull()
        & member(entries, "[2]").isNull()
    )
    return when(is_pair, member(entries, "[0]"))


def member(value: Column, path: str) -> Column:
    """Extract a nested value from a variant by dotted path or array index."""
    return try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether a JSON field is missing or null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return null_as_false(schema_of_variant(value) == "STRING")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def json_string(value: Column) -> Column:
    """Extract the value of a JSON string."""
    return when(is_string(value), value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON number with no decimal point or exponent as a long."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Extract any JSON number as a decimal."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("decimal(38,20)"),
    )
