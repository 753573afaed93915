"""Date and time arithmetic in local (wall-clock) time.

History timestamps use a fixed UTC offset, without daylight saving. They are stored as
``TIMESTAMP_NTZ``, and nothing here depends on the session time zone. ``date_trunc`` and
``date_format`` are avoided because they convert such values through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
)

UTC_OFFSET_HOURS = 10

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_seconds(time: Column | str) -> Column:
    """Convert a local timestamp to whole seconds since 1970-01-01 00:00:00 local time."""
    return (_to_column(time) - _epoch()).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert local epoch seconds to a local timestamp; the inverse of :func:`to_seconds`."""
    return _epoch() + expr("INTERVAL '1' SECOND") * _to_column(seconds)


def to_local_seconds(
    instant: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Convert an instant to local epoch seconds, truncating fractional seconds."""
    return unix_seconds(instant) + int(utc_offset_hours * HOUR)


def instant_of(
    seconds: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Convert local epoch seconds to an instant; the inverse of :func:`to_local_seconds`."""
    return timestamp_seconds(_to_column(seconds) - int(utc_offset_hours * HOUR))


def to_local_time(
    instant: Column | str, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Convert an instant to a local timestamp, truncated to the second."""
    return from_seconds(to_local_seconds(instant, utc_offset_hours))


def period_no(value: Column | str, period_length: int) -> Column:
    """Return the index of the period containing ``value``, given a length in the same unit."""
    return floor(_to_column(value) / period_length)


def truncate_to_period(time: Column | str, seconds: int) -> Column:
    """Round a local timestamp down to a multiple of ``seconds``."""
    return from_seconds(period_no(to_seconds(time), seconds) * seconds)


def to_date(time: Column | str) -> Column:
    return _to_column(time).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def hour_no(time: Column | str) -> Column:
    """Return the hour index of a local timestamp: whole hours since the local epoch."""
    return period_no(to_seconds(time), HOUR)


def make_hour_index(day: Column | str, hour: Column | str) -> Column:
    """Return the :func:`hour_no` for a date and an hour of day."""
    return unix_date(day).cast("bigint") * 24 + _to_column(hour)


def hour_start(index: Column | str) -> Column:
    """Convert an hour index to the local timestamp at the start of that hour."""
    return from_seconds(_to_column(index) * HOUR)


def hour_of_day(index: Column | str) -> Column:
    """Convert an hour index to the hour of day, 0 to 23."""
    return pmod(index, lit(24)).cast("int")


def hour_index_to_date(index: Column | str) -> Column:
    """Convert an hour index to its date."""
    return date_from_unix_date(period_no(index, 24).cast("int"))
