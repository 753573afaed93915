"""Occupancy reports built from the parking history.

Every report aggregates first. Window functions then run over aggregates whose size is bounded by
the calendar and the seven car park letters, or over one car park's readings for a single day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping_id,
    hour,
    lit,
    percentile,
    rank,
    row_number,
    sequence,
    struct,
    try_sum,
    unix_date,
    when,
)

from bayledger.functions import clock
from bayledger.functions.numbers import occupancy_ratio
from bayledger.operators.histories import run_date
from bayledger.operators.readings import (
    aggregate_hourly,
    is_full,
    get_readings,
    get_readings_by_period,
)
from bayledger.operators.sequences import with_previous_row
from bayledger.schemas import CAR_PARK_KEYS, PRIVATE_LETTER, UNKNOWN_LETTER


def mean_occupied(parking: DataFrame) -> DataFrame:
    """Each car park's mean occupied spaces over all rows as stored; ``?`` is a car park here."""
    return parking.groupBy(*CAR_PARK_KEYS).agg(avg("occupied").alias("avg_occupied"))


def rank_car_parks_by_occupancy(parking: DataFrame) -> DataFrame:
    """Rank each centre's car parks by :func:`mean_occupied`, breaking ties by letter."""
    rank_window = Window.partitionBy("centre_id").orderBy(
        desc("avg_occupied"), "car_park"
    )
    return mean_occupied(parking).withColumn(
        "busy_rank", row_number().over(rank_window)
    )


def find_busiest_car_park_by_hour(parking: DataFrame) -> DataFrame:
    """Return the known car park with the most occupied spaces on average, per centre and hour."""
    sort_key = struct(-col("avg_occupied"), "car_park", "avg_occupied")
    return (
        parking.filter(
            (col("car_park") != UNKNOWN_LETTER) & col("occupied").isNotNull()
        )
        .groupBy(*CAR_PARK_KEYS, hour("retrieved_at").alias("hour"))
        .agg(avg("occupied").alias("avg_occupied"))
        .groupBy("centre_id", "hour")
        .agg(F.min(sort_key).alias("busiest"))
        .select("centre_id", "hour", "busiest.car_park", "busiest.avg_occupied")
    )


def with_car_park_names(df: DataFrame, car_parks: DataFrame) -> DataFrame:
    """Add ``car_park_name`` from the lookup table, or null where there is no match.

    The lookup table grows with the number of centres, so Spark decides whether to broadcast it.
    """
    return df.join(car_parks, list(CAR_PARK_KEYS), "left").select(
        *df.columns, "car_park_name"
    )


def find_busiest_days(parking: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each centre's ``top_n`` dates, ranked by the feed's peak ``total_occupied``."""
    sort_key = struct(-col("total_occupied"), "retrieved_at", "total_occupied")
    rank_window = Window.partitionBy("centre_id").orderBy(
        desc("peak.total_occupied"), "run_date"
    )
    return (
        parking.filter(col("total_occupied") >= 0)
        .groupBy("centre_id", run_date())
        .agg(F.min(sort_key).alias("peak"))
        .select(
            "centre_id",
            row_number().over(rank_window).alias("day_rank"),
            "run_date",
            col("peak.total_occupied").alias("peak_total"),
            col("peak.retrieved_at").alias("peak_at"),
        )
        .filter(col("day_rank") <= top_n)
    )


def compute_weekly_fill_profile(parking: DataFrame) -> DataFrame:
    """Compute fill statistics and exact quantiles per car park, weekday (1 is Monday) and hour."""
    weekday = F.weekday(clock.to_date("retrieved_at")) + 1
    return (
        get_readings_by_period(parking, weekday=weekday, hour=hour("retrieved_at"))
        .groupBy(*CAR_PARK_KEYS, "weekday", "hour")
        .agg(
            count("*").alias("n_readings"),
            avg("fill").alias("mean_fill"),
            # The aggregation buffer has one entry per distinct fill, roughly one per parking space.
            percentile("fill", [0.5, 0.9])[0].alias("median_fill"),
            percentile("fill", [0.5, 0.9])[1].alias("p90_fill"),
            avg(is_full().cast("double")).alias("full_share"),
        )
    )


def compute_daily_peaks(parking: DataFrame) -> DataFrame:
    """Compute each car park's daily peak, the time it first became full, and its fill order."""
    sort_key = struct(-col("occupied"), "retrieved_at", "occupied", "fill")
    fill_order_window = Window.partitionBy("centre_id", "run_date").orderBy(
        asc_nulls_last("first_full_at")
    )
    return (
        get_readings(parking)
        .groupBy(*CAR_PARK_KEYS, run_date())
        .agg(
            F.min(sort_key).alias("peak"),
            F.min(when(is_full(), col("retrieved_at"))).alias("first_full_at"),
        )
        .select(
            *CAR_PARK_KEYS,
            "run_date",
            col("peak.occupied").alias("peak_occupied"),
            col("peak.retrieved_at").alias("peak_at"),
            col("peak.fill").alias("peak_fill"),
            "first_full_at",
            when(
                col("first_full_at").isNotNull(), rank().over(fill_order_window)
            ).alias("fill_order"),
        )
    )


def resample_to_half_hours(
    parking: DataFrame, max_span_s: int = 2 * clock.HOUR
) -> DataFrame:
    """Resample counts to half hours, interpolating between readings up to ``max_span_s`` apart."""
    current_s = col("second")
    previous_s = col("previous.second")
    tick = col("tick")
    # Each reading generates the ticks in the interval (previous reading time, current reading time].
    first_tick = (
        clock.period_no(coalesce(previous_s, current_s - 1), clock.HALF_HOUR) + 1
    )
    last_tick = clock.period_no(current_s, clock.HALF_HOUR)

    def interpolate(col_name: str) -> Column:
        start = col(f"previous.{col_name}")
        end = col(col_name).cast("double")
        interpolated = start + (end - start) * (tick - previous_s) / (
            current_s - previous_s
        )
        return when(tick == current_s, end).otherwise(interpolated).alias(col_name)

    return (
        _get_readings_with_previous(parking, max_span_s)
        .filter(first_tick <= last_tick)
        .withColumn("tick_no", explode(sequence(first_tick, last_tick)))
        .withColumn("tick", col("tick_no") * clock.HALF_HOUR)
        .select(
            *CAR_PARK_KEYS,
            clock.from_seconds(tick).alias("tick_at"),
            interpolate("occupied"),
            interpolate("vacant"),
            when(tick == current_s, 0)
            .otherwise(current_s - previous_s)
            .alias("span_s"),
        )
    )


def compute_daily_flow(parking: DataFrame, max_step_s: int = clock.HOUR) -> DataFrame:
    """Compute net arrivals, net departures and parked vehicle hours per car park and date.

    Only intervals between readings at most ``max_step_s`` apart are included. Each interval is
    attributed to the date on which it ends.
    """
    occupied = col("occupied")
    prev_occupied = col("previous.occupied")
    duration_s = col("second") - col("previous.second")
    return (
        _get_readings_with_previous(parking, max_step_s)
        .filter(col("previous").isNotNull())
        .groupBy(*CAR_PARK_KEYS, run_date())
        .agg(
            try_sum(greatest(occupied - prev_occupied, lit(0))).alias("net_arrivals"),
            try_sum(greatest(prev_occupied - occupied, lit(0))).alias("net_departures"),
            F.sum(duration_s).alias("covered_s"),
            F.sum(duration_s / clock.HOUR * (occupied / 2 + prev_occupied / 2)).alias(
                "vehicle_hours"
            ),
        )
    )


def compute_occupancy_rollup(parking: DataFrame) -> DataFrame:
    """Roll up utilisation by week and car park, with centre and week subtotals and a grand total."""
    weekly_totals = (
        get_readings(parking)
        .groupBy(
            clock.week_start(clock.to_date("retrieved_at")).alias("week_start"),
            *CAR_PARK_KEYS,
        )
        .agg(
            count("*").alias("n_readings"),
            count_if(is_full()).alias("n_full"),
            F.sum(col("occupied").cast("double")).alias("occupied"),
            F.sum(col("vacant").cast("double")).alias("vacant"),
        )
    )
    grains = lit(["car_park", "centre", "week", "all"])
    return (
        weekly_totals.withColumn("which", struct(*CAR_PARK_KEYS))
        .rollup("week_start", *CAR_PARK_KEYS)
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            count_distinct("which").alias("n_car_parks"),
            *[
                F.sum(name).alias(name)
                for name in ("n_readings", "n_full", "occupied", "vacant")
            ],
        )
        .select(
            "grain",
            "week_start",
            *CAR_PARK_KEYS,
            "n_readings",
            "n_car_parks",
            "n_full",
            occupancy_ratio("occupied", "vacant").alias("use_ratio"),
        )
    )


def compute_weekly_trend(parking: DataFrame) -> DataFrame:
    """Compute each car park's daily fill, its 7-day rolling average and its value a week earlier.

    Daily fill is the mean of hourly means, so frequently polled hours are not overweighted.
    """
    date_window = Window.partitionBy(*CAR_PARK_KEYS).orderBy(unix_date("run_date"))
    trailing_window = date_window.rangeBetween(-6, 0)
    return (
        aggregate_hourly(parking)
        .groupBy(*CAR_PARK_KEYS, clock.hour_index_to_date("hour_no").alias("run_date"))
        .agg(avg("mean_fill").alias("day_fill"))
        .select(
            "*",
            avg("day_fill").over(trailing_window).alias("trailing_fill"),
            count("*").over(trailing_window).cast("int").alias("trailing_days"),
            F.max("day_fill")
            .over(date_window.rangeBetween(-7, -7))
            .alias("week_ago_fill"),
        )
    )


def find_overflow_alternatives(parking: DataFrame) -> DataFrame:
    """Count how often each other public car park had the most vacancies while one was full."""
    sort_key = struct(-col("vacant"), "car_park", "vacant")
    return (
        get_readings_by_period(
            parking.filter(col("car_park") != PRIVATE_LETTER), run_date=run_date()
        )
        .groupBy("centre_id", "run_date", "retrieved_at")
        .agg(
            collect_list(when(is_full(), col("car_park"))).alias("full_letters"),
            F.min(when(~is_full(), sort_key)).alias("roomiest"),
        )
        .select("centre_id", explode("full_letters").alias("full_car_park"), "roomiest")
        .groupBy(
            "centre_id",
            "full_car_park",
            coalesce("roomiest.car_park", lit("none")).alias("alternative"),
        )
        .agg(count("*").alias("n_times"), avg("roomiest.vacant").alias("mean_vacant"))
    )


def _get_readings_with_previous(parking: DataFrame, max_gap_s: int) -> DataFrame:
    """Return readings with a ``previous`` struct, computed in the same task that selects them."""
    timestamp_s = clock.to_seconds("retrieved_at")

    def get_daily_readings(df: DataFrame, day_col: str) -> DataFrame:
        return get_readings_by_period(df, **{day_col: col(day_col)}).withColumn(
            "second", timestamp_s
        )

    timestamped = parking.withColumn("second", timestamp_s)
    return with_previous_row(
        timestamped,
        CAR_PARK_KEYS,
        "second",
        ["occupied", "vacant"],
        max_gap_s,
        get_daily_readings,
    )
