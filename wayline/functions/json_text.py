"""Strict JSON parsing for string columns.

`from_json` alone is too permissive for a load that must reject malformed
documents: it accepts single quotes, ignores content after the first value
and keeps duplicate keys. These functions handle those cases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wayline.functions.expressions import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "__seal__"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches any JSON string, but captures its contents only if it is a key (followed by a colon).
_STRING_PATTERN = rf'"(?:({_STRING_BODY_PATTERN})"(?=\s*:)|{_STRING_BODY_PATTERN}")'

# Matches a number in a JSON value position that Spark's parser would not round-trip exactly.
_INEXACT_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0)(?=\s*[,}\]])"
)
_INEXACT_VALUE_PATTERN = rf"(?<=[:,\[\s]){_INEXACT_NUMBER_PATTERN}"
# Delimited by Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARKER = "\ufdd0digits\ufdd1"


def _parse_with_sentinel(
    text: Column,
    element_type: str,
    sentinel_json: Column,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse `text`, returning null unless it is exactly one well-formed object of `element_type`.

    The text is parsed as the first element of an array whose second element is
    a sentinel containing the text's hash. Any leading or trailing content makes
    the array invalid or displaces the sentinel.
    """
    pair = from_json(
        concat(lit("["), text, lit(","), sentinel_json, lit("]")),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        pair,
        lambda parsed: when(
            (size(parsed) == 2) & is_sentinel(get(parsed, 1)), get(parsed, 0)
        ),
    )


def _parse_map(text: Column, value_type: str) -> Column:
    sentinel = xxhash64(text).cast("string")
    sentinel_json = concat(lit('{"'), sentinel, lit('":null}'))
    return _parse_with_sentinel(
        text,
        f"map<string,{value_type}>",
        sentinel_json,
        lambda last: map_contains_key(last, sentinel),
    )


def parse_object(text: Column, *fields: str) -> Column:
    """Parse `text` into a struct of the given `name: type` fields, or null unless it is one well-formed object."""
    sentinel = xxhash64(text).cast("string")
    sentinel_json = concat(lit(f'{{"{_SENTINEL}":"'), sentinel, lit('"}'))
    struct_fields = ", ".join([*fields, f"{_SENTINEL}: string"])
    return _parse_with_sentinel(
        text,
        f"struct<{struct_fields}>",
        sentinel_json,
        lambda last: last[_SENTINEL] == sentinel,
    )


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object."""
    return parse_object(text).isNotNull()


def object_members(
    text: Column, value_type: str, keep_text: Callable[[Column], Column] | None = None
) -> Column:
    """Parse an object of objects into `array<struct<name, value, text>>`, or null if `text` is not an object.

    `value` is the member parsed as `value_type` (a struct or map), or null if the
    member is not an object. For duplicate keys, only the last member is kept. The
    `text` field is the member's unescaped string or compact JSON; it is populated
    at least for the values that satisfy `keep_text`.

    Most documents need a single parse. Only those containing a member of a
    different type fall back to parsing each member separately.
    """

    def zip_typed_members(parsed: Column) -> Column:
        values = map_values(parsed)
        raw_values = array().cast("array<string>")
        if keep_text:
            raw_values = when(
                exists(values, keep_text), _extract_raw_values(text)
            ).otherwise(raw_values)
        return arrays_zip(
            map_keys(parsed).alias("name"),
            values.alias("value"),
            raw_values.alias("text"),
        )

    def parse_each_member(parsed: Column) -> Column:
        # Clear string values to distinguish real objects from strings that look like objects.
        values = zip_with(
            map_values(parsed),
            _extract_raw_values(clear_string_values(text)),
            lambda member, cleared_value: when(
                cleared_value.startswith("{"), from_json(member, value_type)
            ),
        )
        return arrays_zip(
            map_keys(parsed).alias("name"),
            values.alias("value"),
            map_values(parsed).alias("text"),
        )

    members = coalesce(
        let(_parse_map(text, value_type), zip_typed_members),
        let(_parse_map(text, "string"), parse_each_member),
    )
    return let(members, _deduplicate_members)


def map_members(parsed: Column) -> Column:
    """Convert a parsed JSON map to `array<struct<name, value>>`, keeping the last member for each key."""
    members = arrays_zip(
        map_keys(parsed).alias("name"), map_values(parsed).alias("value")
    )
    return let(members, _deduplicate_members)


def _extract_raw_values(text: Column) -> Column:
    return map_values(from_json(text, "map<string,string>"))


def _deduplicate_members(members: Column) -> Column:
    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda member, i: ~member["name"].eqNullSafe(get(entries, i + 1)["name"]),
        )

    sorted_entries = sort_array(
        transform(members, lambda member, i: struct(member["name"], i.alias("at")))
    )
    deduplicated = transform(
        let(sorted_entries, keep_last_per_key),
        lambda member: get(members, member["at"]),
    )
    return when(
        size(array_distinct(members["name"])) == size(members), members
    ).otherwise(deduplicated)


def quote_decimals(text: Column) -> Column:
    """Wrap JSON decimals in marked strings so that parsing does not convert them to doubles."""
    prefix_pattern = (
        rf'(?:"{_STRING_BODY_PATTERN}"|[^"\d-]++|(?!{_INEXACT_VALUE_PATTERN})[\d-]++)*+'
    )
    return regexp_replace(
        text,
        rf"\G({prefix_pattern})({_INEXACT_VALUE_PATTERN})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )


def unquote_decimals(text: Column) -> Column:
    """Restore the original number literals in a value read as text from the output of `quote_decimals`."""
    restored = regexp_replace(
        text, f'"?{_NUMBER_MARKER}([-+.eE0-9]+){_NUMBER_MARKER}"?', "$1"
    )
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def clear_string_values(text: Column) -> Column:
    """Empty all string values in well-formed JSON, keeping keys, so a value's type can be inferred from its text."""
    return regexp_replace(text, _STRING_PATTERN, '"$1"')


def json_type(cleared_value: Column) -> Column:
    """Return the JSON type of a value read as text from the output of `clear_string_values`."""
    return (
        when(cleared_value.isNull(), "null")
        .when(cleared_value == "", "string")
        .when(cleared_value.startswith("{"), "object")
        .when(cleared_value.startswith("["), "array")
        .when(cleared_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def parse_strict_long(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null for anything else, such as 1.0 or ' 1'."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
