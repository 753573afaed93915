"""Strict JSON parsing using Spark's ``VARIANT`` type.

``from_json`` can't distinguish a missing key from a null, or ``12`` from ``"12"``. A variant
preserves both distinctions: a missing member is SQL null, while a JSON null is a value.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from bayledger.functions.binding import let

# Fixed limits of Spark's JSON parser. ``parse_strict_json`` uses one nesting level for its wrapper.
MAX_DEPTH = 999
MAX_NUMBER_DIGITS = 1000
MAX_KEY_LENGTH = 50_000
OVER_LIMIT = "over_limit"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one standard JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the
    second element only if nothing trails the value, and the text can't contain its own hash.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return let(
        try_variant_get(wrapped, "$", "array<variant>"),
        lambda items: when(to_json(get(items, 1)) == sentinel, get(items, 0)),
    )


def is_over_limit(text: Column) -> Column:
    """Check whether text that failed to parse looks like JSON but exceeds the parser's limits."""

    def get_max_depth(brackets: Column) -> Column:
        def update_depth(acc: Column, bracket: Column) -> Column:
            depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
            return array(depth, greatest(depth, acc[1]))

        return aggregate(
            brackets, lit([0, 0]), update_depth, lambda acc: when(acc[0] == 0, acc[1])
        )

    def exceeds_limits(stripped: Column) -> Column:
        depth = get_max_depth(regexp_extract_all(stripped, lit(r"[\[\]{}]"), 0))
        numbers = regexp_extract_all(translate(stripped, ".eE+-", ""), lit(r"\d+"), 0)
        has_long_number = exists(
            numbers, lambda digits: length(digits) > MAX_NUMBER_DIGITS
        )
        strings = regexp_extract_all(text, lit(rf"{_JSON_STRING_PATTERN}(?:\s*:)?"), 0)
        has_long_key = exists(
            strings, lambda s: s.endswith(":") & (length(s) > MAX_KEY_LENGTH)
        )
        return let(
            depth,
            lambda d: d.isNotNull()
            & ((d > MAX_DEPTH) | has_long_number | has_long_key),
        )

    without_strings = regexp_replace(text, _JSON_STRING_PATTERN, " ")
    return (octet_length(text) > MAX_NUMBER_DIGITS) & let(
        without_strings,
        lambda stripped: stripped.rlike(
            r"^(?:[\s\d\[\]{},:.eE+-]++|true|false|null)*+\z"
        )
        & exceeds_limits(stripped),
    )


def is_scalar(value: Column) -> Column:
    """Return true if the value is present and is neither an object nor an array."""
    return ~schema_of_variant(value).endswith(">")


def is_integer_or_null(value: Column) -> Column:
    """Return true for a JSON null or a number written as a 64-bit integer."""
    return schema_of_variant(value).isin("BIGINT", "VOID")


def as_text(value: Column) -> Column:
    """Cast any scalar to a string; a JSON null becomes SQL null."""
    return try_variant_get(value, "$", "string")


def as_integer(value: Column) -> Column:
    return try_variant_get(value, "$", "bigint")


def string_or_null(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def number_or_null(value: Column) -> Column:
    """Return a JSON number as a double, else null. Strings keep their quotes and fail the cast."""
    return to_json(value).try_cast("double")


def date_or_null(value: Column) -> Column:
    """Parse a JSON string holding a valid yyyy-MM-dd date; return null for any other value."""
    return regexp_extract(string_or_null(value), _ISO_DATE_PATTERN, 0).try_cast("date")
