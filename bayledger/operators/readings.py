"""Deduplicate and validate the parking history to produce reliable measurements.

A *reading* is the single valid row selected for a car park and second. Deduplication takes one
shuffle, by centre and time period, with heavily polled centres pre-aggregated to limit skew.
After that, group sizes are bounded: a car park has at most 86,400 readings a day.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    forall,
    greatest,
    lag,
    lit,
    max_by,
    median,
    shiftleft,
    shiftright,
    struct,
    try_add,
    when,
)

from bayledger.functions import clock
from bayledger.functions.numbers import are_valid_counts, occupancy_ratio
from bayledger.operators.shuffles import aggregate_by_centre
from bayledger.schemas import CAR_PARK_KEYS, UNKNOWN_LETTER

# Minimum occupancy ratio at which a car park counts as full.
FULL_THRESHOLD = 0.95

# Full readings separated by at least this gap belong to different episodes.
EPISODE_MAX_GAP_S = 45 * clock.MINUTE

# Hours of the day included in a car park's fill profile.
PROFILE_HOURS = range(8, 22)


def is_valid_reading() -> Column:
    """Return a predicate for history rows with a known car park and valid counts."""
    return (col("car_park") != UNKNOWN_LETTER) & are_valid_counts("occupied", "vacant")


def is_full() -> Column:
    return col("fill") >= FULL_THRESHOLD


def counts() -> Column:
    """Return both counts as a struct. Deduplication keeps the maximum per car park and second."""
    return struct("occupied", "vacant")


def get_readings(parking: DataFrame) -> DataFrame:
    """Return one row per car park and second, with its counts, ``fill`` and ``n_source_rows``."""
    return get_readings_by_period(parking, run_date=clock.to_date("retrieved_at")).drop(
        "run_date"
    )


def get_readings_by_period(parking: DataFrame, **periods: Column) -> DataFrame:
    """Return :func:`get_readings` rows with ``periods`` columns derived from ``retrieved_at``.

    Grouping the result by centre, all periods and any additional keys needs no further shuffle.
    """
    keys = [*CAR_PARK_KEYS, "retrieved_at", *periods]

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                _max_counts().alias("counts"),
                F.sum("n_source_rows").alias("n_source_rows"),
            )
            .select(*keys, "n_source_rows", "counts.*")
        )

    valid_df = parking.filter(is_valid_reading()).withColumns(
        {**periods, "n_source_rows": lit(1)}
    )
    # Put the columns that are constant within a run first, so that they compress together.
    valid_df = valid_df.select(
        "centre_id",
        "retrieved_at",
        *periods,
        "n_source_rows",
        "car_park",
        "occupied",
        "vacant",
    )
    return aggregate_by_centre(valid_df, list(periods), deduplicate).select(
        *keys,
        "occupied",
        "vacant",
        try_add("occupied", "vacant").alias("capacity"),
        occupancy_ratio("occupied", "vacant").alias("fill"),
        "n_source_rows",
    )


def _max_counts() -> Column:
    """Compute ``max(counts())`` of valid rows, avoiding the sort that a struct aggregate requires.

    Both counts are packed into one number: a long if they fit, otherwise a much slower decimal.
    """
    occupied = col("occupied")
    vacant = col("vacant")
    fits_long = greatest(occupied, vacant) < 2**31
    max_long = F.max(when(fits_long, shiftleft(occupied, 31) + vacant))
    base = lit(Decimal(2**63))
    max_decimal = F.max(when(~fits_long, occupied.cast("decimal(19)") * base + vacant))
    high = call_function("div", max_decimal, base)
    low = (max_decimal % base).cast("bigint")
    return greatest(
        struct(
            shiftright(max_long, 31).alias("occupied"),
            (max_long % 2**31).alias("vacant"),
        ),
        struct(high.alias("occupied"), low.alias("vacant")),
    )


def get_invalid_rows(parking: DataFrame) -> DataFrame:
    """Return the history rows that fail validation, each with the first applicable ``reason``."""
    occupied = col("occupied")
    vacant = col("vacant")
    reason = (
        when(col("car_park") == UNKNOWN_LETTER, "unknown_letter")
        .when(occupied.isNull() | vacant.isNull(), "null_count")
        .when((occupied < 0) | (vacant < 0), "negative_count")
        .otherwise("no_spaces")
    )
    return parking.filter(~is_valid_reading().eqNullSafe(True)).withColumn(
        "reason", reason
    )


def aggregate_hourly(parking: DataFrame) -> DataFrame:
    """Aggregate readings by car park and clock hour (``hour_no``)."""
    return (
        get_readings_by_period(parking, hour_no=clock.hour_no("retrieved_at"))
        .groupBy(*CAR_PARK_KEYS, "hour_no")
        .agg(
            count("*").alias("n_readings"),
            avg("fill").alias("mean_fill"),
            F.max("fill").alias("max_fill"),
            avg("occupied").alias("mean_occupied"),
            avg("capacity").alias("mean_capacity"),
            max_by("fill", "retrieved_at").alias("last_fill"),
        )
    )


def drop_faulty_hours(hourly_df: DataFrame) -> DataFrame:
    """Drop the :func:`aggregate_hourly` rows that indicate a faulty counter.

    An hour is faulty if its capacity is over twice the car park's median, or if the count is stuck
    for three consecutive hourly rows while the car park is neither nearly empty nor completely full.
    """
    window = Window.partitionBy(*CAR_PARK_KEYS)
    occupied = col("mean_occupied")
    mean_fill = col("mean_fill")
    eq_lag = {
        offset: lag(occupied, offset)
        .over(window.orderBy("hour_no"))
        .eqNullSafe(occupied)
        for offset in (2, 1, -1, -2)
    }
    is_constant = (
        (eq_lag[2] & eq_lag[1]) | (eq_lag[1] & eq_lag[-1]) | (eq_lag[-1] & eq_lag[-2])
    )
    is_stuck = is_constant & (mean_fill >= 0.1) & (mean_fill < 1)
    is_outlier = col("mean_capacity") > 2 * median("mean_capacity").over(window)
    return (
        hourly_df.withColumn("faulty", is_stuck | is_outlier)
        .filter(~col("faulty"))
        .drop("faulty")
    )


def build_fill_profiles(parking: DataFrame) -> DataFrame:
    """Build each car park's ``profile`` of mean fill per opening hour, dropping incomplete ones."""
    hour = F.hour("retrieved_at")
    readings = get_readings(
        parking.filter(hour.between(PROFILE_HOURS[0], PROFILE_HOURS[-1]))
    )
    hourly_means = [avg(when(col("hour") == h, col("fill"))) for h in PROFILE_HOURS]
    return (
        readings.withColumn("hour", hour)
        .groupBy(*CAR_PARK_KEYS)
        .agg(array(*hourly_means).alias("profile"))
        .filter(forall("profile", lambda mean: mean.isNotNull()))
    )


def compute_observed_occupancy(parking: DataFrame) -> DataFrame:
    """Compute each centre's ``actual`` occupancy ratio per clock hour from the feed's totals.

    The result is partitioned by ``centre_id`` and the hour's ``datestamp``.
    """
    datestamp = clock.to_date("retrieved_at").alias("datestamp")
    totals = parking.filter(are_valid_counts("total_occupied", "total_vacant")).select(
        "centre_id", datestamp, "retrieved_at", "total_occupied", "total_vacant"
    )
    return (
        aggregate_by_centre(totals, ["datestamp"], lambda df: df.distinct())
        .groupBy(
            "centre_id", "datestamp", clock.hour_no("retrieved_at").alias("hour_no")
        )
        .agg(avg(occupancy_ratio("total_occupied", "total_vacant")).alias("actual"))
    )
