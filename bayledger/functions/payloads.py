"""Decode and validate the two JSON feeds. Each response is accepted or rejected as a whole.

Each decoder returns a struct. Its ``reject_reason`` is null for an accepted response; otherwise it
is the only non-null field and has one of these values:

``fetch_failed``
    the body is null
``invalid_json``
    the body is not exactly one JSON value
``invalid_payload``
    a key is missing or a member has the wrong type, at any depth
``over_limit``
    the body looks like JSON but exceeds Spark's limits on depth, number length or key length
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    flatten,
    forall,
    from_json,
    is_variant_null,
    lit,
    regexp_count,
    struct,
    substring,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from bayledger.functions import json_values as json
from bayledger.functions.binding import let

FETCH_FAILED = "fetch_failed"
INVALID_JSON = "invalid_json"
INVALID_PAYLOAD = "invalid_payload"
REJECT_REASONS = (FETCH_FAILED, INVALID_JSON, INVALID_PAYLOAD, json.OVER_LIMIT)

# Required fields of each feed. Leaves stay variants so that their JSON types can be validated.
_PARKING_SCHEMA = """struct<
    totalOccupied: variant,
    totalVacant: variant,
    occupancy: array<struct<id: variant, occupied: variant, vacant: variant>>>"""
_TRAFFIC_SCHEMA = """struct<traffic: struct<days: array<struct<
    datestamp: variant,
    hours: array<struct<timestamp: variant, occupancy: variant, alertLevel: variant>>>>>>"""

# Fast path: traffic bodies are most of the data volume, and 90% have exactly this layout. A body
# that matches is guaranteed to be valid, so it skips per-value validation. The pattern need not
# match every valid body: any other, even one with a leap day, falls back to full validation.
_FAST_PATH_DATE_PATTERN = r"[1-9]\d{3}-(?!02-29|02-30|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_FAST_PATH_HOUR_PATTERN = (
    r'\{"timestamp":"[\d-]{10}T\d\d[\d:.+Z-]*+",'
    r'"occupancy":-?(?:0|[1-9]\d{0,9}+)(?:\.\d{1,30}+)?+(?:e-\d{1,3}+)?+,'
    r'"alertLevel":"[A-Z]*+"\}'
)
_FAST_PATH_DAY_PATTERN = rf'\{{"datestamp":"{_FAST_PATH_DATE_PATTERN}","hours":\[{_FAST_PATH_HOUR_PATTERN}(?:,{_FAST_PATH_HOUR_PATTERN})*+\]\}}'
_FAST_PATH_TRAFFIC_PATTERN = rf'^\{{"traffic":\{{"days":\[{_FAST_PATH_DAY_PATTERN}(?:,{_FAST_PATH_DAY_PATTERN})*+\]\}}\}}\z'
_MINIMAL_TRAFFIC_PAYLOAD = (
    '{"traffic":{"days":[{"datestamp":"2000-01-01",'
    '"hours":[{"timestamp":"2000-01-01T00","occupancy":0,"alertLevel":""}]}]}}'
)
_FAST_PATH_TRAFFIC_SCHEMA = """struct<traffic: struct<days: array<struct<
    datestamp: date,
    hours: array<struct<timestamp: string, occupancy: double, alertLevel: string>>>>>>"""
_DAYS_SCHEMA = """array<struct<
    datestamp: date,
    hours: array<struct<hour_text: string, raw_occupancy: double, alert_level: string>>>>"""


def decode_parking(body: Column) -> Column:
    """Decode a parking response into ``reject_reason``, the two totals and ``entries``.

    Each entry holds region_id, occupied and vacant.
    """

    def is_valid_entry(entry: Column) -> Column:
        return (
            json.is_scalar(entry["id"])
            & json.is_integer_or_null(entry["occupied"])
            & json.is_integer_or_null(entry["vacant"])
        )

    def parse_entry(entry: Column) -> Column:
        return struct(
            json.as_text(entry["id"]).alias("region_id"),
            json.as_integer(entry["occupied"]).alias("occupied"),
            json.as_integer(entry["vacant"]).alias("vacant"),
        )

    return _decode(
        body,
        extract=lambda document: try_variant_get(document, "$", _PARKING_SCHEMA),
        fits=lambda payload: (
            json.is_integer_or_null(payload["totalOccupied"])
            & json.is_integer_or_null(payload["totalVacant"])
            & forall(payload["occupancy"], is_valid_entry)
        ),
        fields=lambda payload: {
            "total_occupied": json.as_integer(payload["totalOccupied"]),
            "total_vacant": json.as_integer(payload["totalVacant"]),
            "entries": transform(payload["occupancy"], parse_entry),
        },
    )


def decode_traffic(body: Column) -> Column:
    """Decode a traffic response into ``reject_reason`` and ``days`` (datestamp, ``hours``).

    Each hour holds hour_text, raw_occupancy and alert_level as sent by the feed.
    """
    days = from_json(body, _FAST_PATH_TRAFFIC_SCHEMA)["traffic"]["days"].cast(
        _DAYS_SCHEMA
    )
    fast_path = struct(
        lit(None).cast("string").alias("reject_reason"), days.alias("days")
    )
    return when(body.rlike(_FAST_PATH_TRAFFIC_PATTERN), fast_path).otherwise(
        _decode_traffic_fallback(body)
    )


def judge_traffic(body: Column) -> Column:
    """Validate a traffic response and return its ``reject_reason`` and ``n_hours``.

    The reason matches that of :func:`decode_traffic`, but fast-path bodies are not parsed.
    """

    def make_summary(reason: Column, n_hours: Column) -> Column:
        return struct(
            reason.cast("string").alias("reject_reason"), n_hours.alias("n_hours")
        )

    fast_path = make_summary(lit(None), regexp_count(body, lit('"alertLevel":')))
    fallback = let(
        _decode_traffic_fallback(body),
        lambda decoded: make_summary(
            decoded["reject_reason"], array_size(flatten(decoded["days"]["hours"]))
        ),
    )
    return when(body.rlike(_FAST_PATH_TRAFFIC_PATTERN), fast_path).otherwise(fallback)


def minimize_traffic_payload(body: Column) -> Column:
    """Replace a fast-path body with a single-hour payload that has the same JSON paths and types."""
    return when(
        body.rlike(_FAST_PATH_TRAFFIC_PATTERN), _MINIMAL_TRAFFIC_PAYLOAD
    ).otherwise(body)


def hour_of_text(timestamp: Column) -> Column:
    """Parse the hour from a forecast's timestamp string, or return null if it can't be parsed.

    The hour is what follows the ``T`` within the first 13 characters, or 0 when there is no ``T``
    at all. It is read as written: offsets are ignored and its range is not validated.
    """
    prefix = substring(timestamp, 1, 13)
    hour_part = substring_index(substring_index(prefix, "T", 2), "T", -1)
    return when(prefix.contains("T"), hour_part.try_cast("int")).when(
        ~timestamp.contains("T"), 0
    )


def _decode_traffic_fallback(body: Column) -> Column:
    def parse_hour(hour: Column) -> Column:
        values = struct(
            json.string_or_null(hour["timestamp"]).alias("hour_text"),
            json.number_or_null(hour["occupancy"]).alias("raw_occupancy"),
            json.as_text(hour["alertLevel"]).alias("alert_level"),
        )
        return when(json.is_scalar(hour["alertLevel"]), values)

    def parse_day(day: Column) -> Column:
        datestamp = json.date_or_null(day["datestamp"])
        values = struct(
            datestamp.alias("datestamp"),
            transform(day["hours"], parse_hour).alias("hours"),
        )
        return when(datestamp.isNotNull() | is_variant_null(day["datestamp"]), values)

    def parse_days(document: Column) -> Column:
        payload = try_variant_get(document, "$", _TRAFFIC_SCHEMA)
        return transform(payload["traffic"]["days"], parse_day)

    # Failed conversions above produce null, which fails validation at any nesting level.
    def is_valid_hour(hour: Column) -> Column:
        is_finite = F.abs(hour["raw_occupancy"]) < float("inf")
        return hour_of_text(hour["hour_text"]).isNotNull() & is_finite

    return _decode(
        body,
        extract=parse_days,
        fits=lambda days: forall(days, lambda day: forall(day["hours"], is_valid_hour)),
        fields=lambda days: {"days": days},
    )


def _decode(
    body: Column,
    extract: Callable[[Column], Column],
    fits: Callable[[Column], Column],
    fields: Callable[[Column], dict[str, Column]],
) -> Column:
    """Parse ``body``, ``extract`` its payload, validate it with ``fits`` and return ``fields``."""

    def get_reject_reason(document: Column, payload: Column) -> Column:
        return (
            when(body.isNull(), FETCH_FAILED)
            .when(document.isNull() & json.is_over_limit(body), json.OVER_LIMIT)
            .when(document.isNull(), INVALID_JSON)
            .when(~fits(payload).eqNullSafe(True), INVALID_PAYLOAD)
        )

    def build_result(payload: Column, reason: Column) -> Column:
        field_cols = [
            when(reason.isNull(), v).alias(name) for name, v in fields(payload).items()
        ]
        return struct(reason.alias("reject_reason"), *field_cols)

    def decode_document(document: Column) -> Column:
        return let(
            extract(document),
            lambda payload: let(
                get_reject_reason(document, payload),
                lambda reason: build_result(payload, reason),
            ),
        )

    return let(json.parse_strict_json(body), decode_document)
