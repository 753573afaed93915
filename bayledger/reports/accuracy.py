"""Accuracy of traffic forecasts compared with observed car park occupancy.

Both histories are reduced before joining. The join key is the centre plus the clock hour or date,
and is unique on one side, so no join fans out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    greatest,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from bayledger.functions import clock
from bayledger.operators.actuals import with_actual, with_actuals
from bayledger.operators.forecasts import (
    get_day_ahead_forecasts,
    forecasts,
    lead_days,
    get_latest_forecasts,
    spell_levels,
    target_hour_no,
)
from bayledger.operators.readings import is_full, get_readings_by_period
from bayledger.schemas import PRIVATE_LETTER

CENTRE_HOUR_KEYS = ["centre_id", "hour_no"]

# Floating-point tolerance: means of equal ratios can differ by this much from summation error.
_EPSILON = 1e-12


def join_snapshots_to_forecasts(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join each parking snapshot to the latest forecast for its hour as of the snapshot time.

    The as-of join uses a window partitioned by centre and hour. Only the latest forecast made
    before the hour is kept, so a partition holds at most 3,600 rows from each side.
    """
    effective_from = greatest("retrieved_at", clock.hour_start(target_hour_no()))
    latest_forecast = struct(
        F.max("retrieved_at").alias("forecast_at"),
        max_by("occupancy", "retrieved_at").alias("occupancy"),
        max_by("level_code", "retrieved_at").alias("level_code"),
    )
    forecast_updates = (
        forecasts(traffic.filter(clock.hour_no("retrieved_at") <= target_hour_no()))
        .groupBy("centre_id", "datestamp", effective_from.alias("at"))
        .agg(latest_forecast.alias("forecast"))
        .drop("datestamp")
    )
    snapshots = parking.groupBy("centre_id", col("retrieved_at").alias("at")).agg(
        F.max("total_occupied").alias("total_occupied")
    )
    as_of_window = Window.partitionBy("centre_id", clock.hour_no("at")).orderBy("at")
    return (
        snapshots.unionByName(forecast_updates, allowMissingColumns=True)
        .withColumn("current", F.max("forecast").over(as_of_window))
        .filter(col("forecast").isNull())
        .select(
            "centre_id", col("at").alias("retrieved_at"), "total_occupied", "current.*"
        )
        .transform(spell_levels, traffic)
    )


def compute_forecast_errors(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute ``error`` (forecast minus actual) for each forecast made before its target hour."""
    advance_forecasts = forecasts(
        traffic.filter(clock.hour_no("retrieved_at") < target_hour_no())
    )
    return (
        advance_forecasts.withColumns(
            {"hour_no": target_hour_no(), "lead_days": lead_days()}
        )
        .transform(with_actual, parking)
        .withColumn("error", col("occupancy") - col("actual"))
    )


def compute_accuracy_by_lead(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per centre and lead time in days."""
    error = col("error")
    return (
        compute_forecast_errors(parking, traffic)
        .groupBy("centre_id", "lead_days")
        .agg(
            count("*").alias("n_pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_error_bands(
    parking: DataFrame, traffic: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute p10, p50 and p90 forecast error per lead time and hour, across all centres.

    Percentiles are approximated with mergeable sketches, with a relative rank error of at most
    ``1 / accuracy``.
    """
    percentiles = percentile_approx("error", [0.1, 0.5, 0.9], accuracy)
    return (
        compute_forecast_errors(parking, traffic)
        .groupBy("lead_days", "hour")
        .agg(
            count("*").alias("n_pairs"),
            percentiles[0].alias("p10_error"),
            percentiles[1].alias("p50_error"),
            percentiles[2].alias("p90_error"),
        )
    )


def compute_alert_outcomes(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute how often a public car park was full, per centre and day-ahead alert level."""
    public_parking = parking.filter(col("car_park") != PRIVATE_LETTER)
    outcomes = (
        get_readings_by_period(public_parking, hour_no=clock.hour_no("retrieved_at"))
        .groupBy(*CENTRE_HOUR_KEYS)
        .agg(bool_or(is_full()).alias("was_full"))
    )
    return (
        get_day_ahead_forecasts(traffic)
        .join(outcomes, CENTRE_HOUR_KEYS)
        .groupBy("centre_id", "level")
        .agg(count("*").alias("n_hours"), count_if("was_full").alias("n_full"))
        .withColumn("full_rate", col("n_full") / col("n_hours"))
    )


def estimate_clock_shift(
    parking: DataFrame, traffic: DataFrame, max_shift: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Cross-correlate each centre's forecasts with observed occupancy over a range of hourly lags.

    A non-zero best shift indicates a clock offset between the forecast hours and the snapshots.
    """

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _EPSILON

    # Spark's built-in corr fails in ANSI mode when either column is constant.
    stddev_product = stddev_pop("occupancy") * stddev_pop("actual")
    pearson = try_divide(covar_pop("occupancy", "actual"), stddev_product)
    rank_window = Window.partitionBy("centre_id").orderBy(
        F.round("correlation", 6).desc(), "shift_hours"
    )
    is_best = col("correlation").isNotNull() & (row_number().over(rank_window) == 1)
    return (
        with_actuals(get_latest_forecasts(traffic), parking, margin=abs(max_shift))
        .withColumn("shift_hours", explode(sequence(lit(-max_shift), lit(max_shift))))
        .withColumn(
            "actual", try_element_at("actuals", col("hour_no") + col("shift_hours"))
        )
        .filter(col("actual").isNotNull())
        .groupBy("centre_id", "shift_hours")
        .agg(
            count("*").alias("n_pairs"),
            when(has_variance("occupancy") & has_variance("actual"), pearson).alias(
                "correlation"
            ),
        )
        .filter(col("n_pairs") >= min_pairs)
        .withColumn("is_best", is_best)
    )
