"""Parse and serialize JSON message payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwake.functions.columns import bind_once
from cartwake.functions.text import ascii_lower
from cartwake.functions.times import parse_iso_timestamp
from cartwake.model import EVENT_FIELDS, EVENT_TIME, TEXT_FIELDS

_CORRUPT_RECORD_COLUMN = "_rejected"

# By default, Spark's JSON reader is more lenient than the JSON standard.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Epoch seconds for years 1 to 9999, the range that ISO-8601 strings can represent.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_WHITESPACE = r"[ \t\r\n]*+"


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse `keys` into a struct of strings, valid only where `is_json_object` is true.

    Spark's parser round-trips decimals through a double and does not distinguish numbers from
    numeric strings. Where `may_contain_numbers` is true, use `extract_exact_fields` for the values.
    """
    schema = ", ".join(f"{key} string" for key in (*keys, _CORRUPT_RECORD_COLUMN))
    return F.when(
        _has_no_trailing_content(text, "}"),
        F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )


def is_json_object(parsed: Column) -> Column:
    """Check whether the input to `parse_json_object` was exactly one complete JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def may_contain_numbers(value: Column) -> Column:
    """Check whether a parsed value starts like a number, array or object.

    Timestamps also start with a digit, but are excluded because they contain colons.
    """
    first_char_code = F.ascii(value)
    return first_char_code.isin(*b"[{") | (
        first_char_code.isin(*b'-0123456789"') & ~value.contains(":")
    )


def extract_exact_fields(
    text: Column, keys: Sequence[str], any_case: bool = False
) -> Column:
    """Extract a (`text`, `is_number`) struct for each of `keys` in a JSON object.

    Duplicate keys resolve to their last value, and numbers keep their original representation.
    With `any_case`, the object's keys are ASCII-lowercased before matching.
    """

    def extract_field(marker: Column, entries: Column, key: Column) -> Column:
        matches = F.filter(
            entries, lambda x: (ascii_lower(x.key) if any_case else x.key) == key
        )
        value = F.try_element_at(matches, F.lit(-1)).value
        is_number = value.startswith(marker).alias("is_number")
        return F.struct(_unmark_numbers(value, marker).alias("text"), is_number)

    def extract_fields(marker: Column) -> Column:
        return bind_once(
            F.map_entries(
                F.from_json(
                    _mark_numbers(text, marker),
                    "map<string,string>",
                    _STRICT_JSON_OPTIONS,
                )
            ),
            lambda entries: F.transform(
                F.lit(list(keys)), lambda key: extract_field(marker, entries, key)
            ),
        )

    return bind_once(F.md5(text), extract_fields)


def parse_event_time(raw_time: Column, is_number: Column) -> Column:
    """Parse a payload's event time from an ISO-8601 string or integer epoch seconds."""
    seconds = raw_time.try_cast("bigint")
    epoch_timestamp = F.timestamp_seconds(
        F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    )
    return F.when(is_number, epoch_timestamp).otherwise(parse_iso_timestamp(raw_time))


def unquote_json_string(text: Column) -> Column:
    """Decode `text` if it is a single JSON string; otherwise return it unchanged."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    is_string = text.rlike(rf"^{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}\z")
    return F.when(is_string, F.get(parsed, 0)).otherwise(text)


def items(text: Column) -> Column:
    """Split a JSON array into its elements, replacing non-objects with null.

    Any other input is returned as a single-element array.
    """

    def parse_elements(marker: Column) -> Column:
        # The parser unquotes strings, which may then look like objects. Masked strings never do.
        return F.zip_with(
            F.from_json(
                _mark_numbers(text, marker), "array<string>", _STRICT_JSON_OPTIONS
            ),
            F.from_json(
                mask_string_values(text), "array<string>", _STRICT_JSON_OPTIONS
            ),
            lambda element, masked: F.when(
                masked.startswith("{"), _unmark_numbers(element, marker)
            ),
        )

    is_array = text.rlike(rf"^{_JSON_WHITESPACE}\[") & _has_no_trailing_content(
        text, "]"
    )
    return F.when(is_array, bind_once(F.md5(text), parse_elements)).otherwise(
        F.array(text)
    )


def _mark_numbers(text: Column, marker: Column) -> Column:
    """Rewrite each JSON number as a string delimited by `marker`.

    Using the text's own hash as the marker avoids collisions with its content.
    """
    number_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?={_JSON_WHITESPACE}[,\]}}])'
    replacement = F.concat(F.lit('$1"'), marker, F.lit("$2\\"), marker, F.lit('"'))
    return F.regexp_replace(text, F.lit(number_pattern), replacement)


def _unmark_numbers(value: Column, marker: Column) -> Column:
    for delimiter in (
        F.concat(F.lit('"'), marker),
        F.concat(marker, F.lit('"')),
        marker,
    ):
        value = F.replace(value, delimiter)
    return value


def _has_no_trailing_content(text: Column, closing_char: str) -> Column:
    """Check that nothing follows the first JSON value, since `from_json` ignores trailing content.

    The fast path applies when `closing_char` occurs only at the end. Otherwise, parse the text as
    the first element of an array whose second element must be its hash, an unforgeable sentinel.
    """
    prefix = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    closes_only_at_end = text.endswith(closing_char) & ~prefix.contains(closing_char)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return closes_only_at_end | (
        text.rlike(rf"[\{closing_char}]{_JSON_WHITESPACE}\z")
        & (second_element == F.md5(text))
    )


def serialize_payload(time_text: Column) -> Column:
    """Serialize the row's event as JSON in the canonical schema, including null fields."""
    event = F.struct(time_text.alias(EVENT_TIME), *TEXT_FIELDS)
    return F.to_json(event, {"ignoreNullFields": "false"})


def mask_string_values(text: Column) -> Column:
    """Replace every string value with "s", preserving keys, types and syntax errors.

    Billions of payloads reduce to a few masked shapes, so structural checks run on those instead.
    """
    canonical_pattern = (
        r"^\{"
        + ", ?".join(f'"{key}": ?{_JSON_STRING}' for key in EVENT_FIELDS)
        + r"\}\z"
    )
    canonical_shape = "{" + ",".join(f'"{key}":"s"' for key in EVENT_FIELDS) + "}"
    value_prefix_pattern = rf'\G((?:[^"]++|{_JSON_STRING}\s*+:)*+)'
    masked_json = F.regexp_replace(text, value_prefix_pattern + _JSON_STRING, '$1"s"')
    return F.when(text.rlike(canonical_pattern), canonical_shape).otherwise(masked_json)


def infer_field_types(masked_json: Column) -> Column:
    """Return the top-level (field_name, json_type) pairs of a masked payload.

    Duplicate keys resolve to their last value.
    """
    fields = F.from_json(masked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    parsed = F.when(is_json_object(parse_json_object(masked_json, ())), fields)
    names = F.reverse(F.map_keys(parsed))
    values = F.reverse(F.map_values(parsed))

    def describe_field(name: Column) -> Column:
        value = F.element_at(values, F.array_position(names, name).cast("int"))
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "s", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("number")
        )
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return F.transform(F.array_distinct(names), describe_field)
