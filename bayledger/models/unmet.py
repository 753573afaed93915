"""Estimate unmet demand at full car parks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    last,
    log,
    median,
    row_number,
    struct,
    when,
    zeroifnull,
)

from bayledger.functions import clock
from bayledger.operators.forecasts import get_latest_forecasts
from bayledger.operators.readings import (
    FULL_THRESHOLD,
    aggregate_hourly,
    drop_faulty_hours,
)
from bayledger.operators.shuffles import estimate_shuffle_tasks
from bayledger.schemas import CAR_PARK_KEYS

# Added to the fill ratio before the log transform to avoid log(0) for an empty car park.
_FILL_FLOOR = 0.02
# Weight of the prior growth estimate, in days of observations.
_PRIOR_DAYS = 3


def estimate_unmet_demand(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Estimate how many more cars would have parked in each hour that a car park was full.

    Counts are censored at capacity, so demand during a full period is assumed to follow the hourly
    growth observed when spaces are available. The weekday growth estimate is shrunk towards the
    all-days estimate, which is shrunk towards the centre's forecast; fewer observed days mean
    stronger shrinkage. The curve is anchored to the counts just before and after the full period,
    but never across missing hours. A period with neither anchor gets zero unmet demand. The sum of
    ``unmet_cars`` is the unmet demand in vehicle hours.

    The windows run over each car park's hourly means (24 rows per day) and share one shuffle.
    """
    hour_index = col("hour_no")
    growth = col("growth")
    log_fill = col("seen")
    hour = clock.hour_of_day(hour_index)
    weekday = F.weekday(clock.hour_index_to_date(hour_index))
    hourly_window = Window.partitionBy(*CAR_PARK_KEYS).orderBy(hour_index)
    is_full = col("mean_fill") >= FULL_THRESHOLD

    def hourly_diff(value: Column) -> Column:
        is_consecutive = hour_index - lag(hour_index).over(hourly_window) == 1
        return when(is_consecutive, value - lag(value).over(hourly_window))

    def find_anchor(order: Column) -> Column:
        anchor = when(
            ~is_full,
            struct(hour_index, "series", (log_fill - col("curve")).alias("offset")),
        )
        nearest = last(anchor, ignorenulls=True).over(hourly_window.orderBy(order))
        return when(nearest["series"] == col("series"), nearest)

    def shrink_towards(prior: Column, *group_cols: Column) -> Column:
        group_window = Window.partitionBy(*CAR_PARK_KEYS, *group_cols)
        median_growth = median(growth).over(group_window)
        n_days = count(growth).over(group_window)
        weighted_mean = (median_growth * n_days + prior * _PRIOR_DAYS) / (
            n_days + _PRIOR_DAYS
        )
        return coalesce(weighted_mean, median_growth, prior)

    expected_growth = shrink_towards(
        shrink_towards(col("forecast_growth"), hour), hour, weekday
    )
    before, after = col("before"), col("after")
    fraction = (hour_index - before["hour_no"]) / (after["hour_no"] - before["hour_no"])
    interpolated = before["offset"] + (after["offset"] - before["offset"]) * fraction
    fill = (
        exp(col("curve") + coalesce(interpolated, before["offset"], after["offset"]))
        - _FILL_FLOOR
    )
    demand = greatest(fill * col("mean_capacity"), "mean_occupied")

    forecast = get_latest_forecasts(traffic).select("centre_id", "hour_no", "occupancy")
    hourly = aggregate_hourly(parking).join(
        forecast.hint("merge"), ["centre_id", "hour_no"], "left"
    )
    return (
        drop_faulty_hours(
            hourly.repartition(estimate_shuffle_tasks(parking), *CAR_PARK_KEYS)
        )
        .withColumn("seen", when(~is_full, log(col("mean_fill") + _FILL_FLOOR)))
        .withColumns(
            {
                "series": hour_index - row_number().over(hourly_window),
                "growth": hourly_diff(log_fill),
                "forecast_growth": hourly_diff(log(col("occupancy") + _FILL_FLOOR)),
            }
        )
        .withColumn("growth", zeroifnull(expected_growth))
        .withColumn("curve", F.sum(growth).over(hourly_window))
        .withColumns(
            {
                "before": find_anchor(hour_index.asc()),
                "after": find_anchor(hour_index.desc()),
            }
        )
        .filter(is_full)
        .select(
            *CAR_PARK_KEYS,
            clock.hour_start(hour_index).alias("hour_start"),
            col("mean_capacity").alias("capacity"),
            col("mean_occupied").alias("occupied"),
            col("occupancy").alias("forecast_occupancy"),
            demand.alias("estimated_demand"),
            (demand - col("mean_occupied")).alias("unmet_cars"),
        )
    )
