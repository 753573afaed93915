"""Recommendations for when and where to park, trading off fill, variability and crowding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, size, weekday

from bayledger.functions import clock
from bayledger.functions.numbers import floor_percent
from bayledger.operators.forecasts import get_latest_forecasts
from bayledger.operators.readings import get_readings
from bayledger.operators.skyline import compute_skyline
from bayledger.schemas import PRIVATE_LETTER
from bayledger.workspace import materialise

# The first and last hour of day in which a visit may start.
VISITING_HOURS = (9, 20)

_WEEKDAY_KEYS = ["centre_id", "weekday"]
_CRITERIA_COLUMNS = ["fill_pct", "spread_pct", "red_pct"]


def build_visit_options(
    parking: DataFrame, traffic: DataFrame, min_dates: int = 3
) -> DataFrame:
    """Score each public car park, weekday and visiting hour seen on at least ``min_dates`` dates.

    Metrics are integer percentages: ``fill_pct`` is the median fill, ``spread_pct`` the range of
    fills, and ``red_pct`` the share of the centre's latest forecasts for that weekday and hour that
    were RED. Hours with no forecast are excluded. Each median is computed from a frequency table of
    at most 101 values.
    """
    hour = F.hour("retrieved_at")
    eligible_parking = parking.filter(
        (col("car_park") != PRIVATE_LETTER) & hour.between(*VISITING_HOURS)
    )
    retrieval_date = clock.to_date("retrieved_at")
    is_red = col("level") == "RED"
    fill_stats = (
        get_readings(eligible_parking)
        .withColumn("percent", floor_percent(col("occupied"), col("vacant")))
        .groupBy(
            "centre_id", _iso_weekday(retrieval_date), "car_park", hour.alias("hour")
        )
        .agg(
            expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY percent))").alias(
                "fill_pct"
            ),
            (F.max("percent") - F.min("percent")).alias("spread_pct"),
            size(collect_set(retrieval_date)).alias("n_dates"),
        )
        .filter(col("n_dates") >= min_dates)
    )
    red_rates = (
        get_latest_forecasts(traffic.filter(col("hour").between(*VISITING_HOURS)))
        .groupBy("centre_id", _iso_weekday(col("datestamp")), "hour")
        .agg(floor_percent(count_if(is_red), count_if(~is_red)).alias("red_pct"))
    )
    return fill_stats.join(red_rates, [*_WEEKDAY_KEYS, "hour"]).select(
        *_WEEKDAY_KEYS, "car_park", "hour", *_CRITERIA_COLUMNS
    )


def find_pareto_optimal_visits(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return the non-dominated rows of :func:`build_visit_options` per centre and weekday."""
    options = materialise(build_visit_options(parking, traffic), "visit-options")
    return compute_skyline(options, _WEEKDAY_KEYS, _CRITERIA_COLUMNS, cell_size=10)


def _iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday number, where 1 is Monday."""
    return (weekday(date_col) + 1).alias("weekday")
