"""Arithmetic on counts and ratios that is safe for any value a feed may send."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    rint,
    signum,
    try_divide,
    when,
    xxhash64,
)

_MILLION = 1e6
# Multiplying by 2**27 + 1 splits a double into two halves whose products are exact.
_VELTKAMP_SPLITTER = 134217729.0
# From this magnitude up, doubles are more than 1e-6 apart, so rounding to six decimals is a no-op.
_ROUNDING_MAGNITUDE_LIMIT = 2.0**33


def round_to_six_decimals(value: Column) -> Column:
    """Round a double to six decimals using its exact binary value, with exact ties to even.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat
    0.5000015 as a tie although the double is just below it. When the scaled value is exactly
    halfway between integers, the exact rounding error of the product breaks the tie (Dekker,
    "A floating-point technique for extending the available precision", 1971).
    """
    scaled = value * _MILLION
    high = value * _VELTKAMP_SPLITTER - (value * _VELTKAMP_SPLITTER - value)
    error = (high * _MILLION - scaled) + (value - high) * _MILLION
    is_false_tie = (F.abs(scaled - rint(scaled)) == 0.5) & (error != 0)
    millionths = when(is_false_tie, scaled + signum(error) / 2).otherwise(rint(scaled))
    return when(
        F.abs(value) < _ROUNDING_MAGNITUDE_LIMIT, millionths / _MILLION
    ).otherwise(value)


def are_valid_counts(occupied: str, vacant: str) -> Column:
    """Return true if the counts are non-null, non-negative and not both 0, else false or null."""
    occupied_col = col(occupied)
    vacant_col = col(vacant)
    return (
        (occupied_col >= 0)
        & (vacant_col >= 0)
        & ((occupied_col > 0) | (vacant_col > 0))
    )


def occupancy_ratio(occupied: str, vacant: str) -> Column:
    """Return the fraction of spaces occupied, summing as doubles to avoid integer overflow."""
    return try_divide(col(occupied), col(occupied).cast("double") + col(vacant))


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_percent(part: Column, rest: Column) -> Column:
    """Return ``part`` as a percentage of ``part + rest``, rounded down using exact arithmetic."""
    long_percent = call_function("div", 100 * part, part + rest)
    decimal_part = part.cast("decimal(19)")
    decimal_percent = call_function("div", 100 * decimal_part, decimal_part + rest)
    return (
        when(greatest(part, rest) < 2**56, long_percent)
        .otherwise(decimal_percent)
        .cast("int")
    )


def row_hash(*columns: str) -> Column:
    """Return a null-aware 64-bit hash of the columns. Spark's ``xxhash64`` alone skips nulls."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))
