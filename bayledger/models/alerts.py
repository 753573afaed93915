"""Per-centre alert threshold estimation and forecast calibration for the traffic feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    rint,
    struct,
    when,
)

from bayledger.models.holdout import is_training_date
from bayledger.operators.actuals import with_actual
from bayledger.operators.forecasts import get_day_ahead_forecasts
from bayledger.schemas import ALERT_LEVELS

# Occupancy has six decimal places, so a band of this width has at most 50,000 distinct values.
_BAND_WIDTH = 0.05


def fit_thresholds(traffic: DataFrame) -> DataFrame:
    """Fit the YELLOW and RED occupancy thresholds that best predict each centre's alert levels.

    With both thresholds at 0, every row is classified as RED. Raising ``red_from`` above a value
    makes its YELLOW rows correct and its RED rows wrong; raising ``yellow_from`` above it as well
    makes its GREEN rows correct and its YELLOW rows wrong again. Cumulative sums of these gains,
    first within occupancy bands and then across them, give the exact optimum.
    """
    n_green, n_yellow, n_red = (
        count_if(col("alert_level") == level) for level in ALERT_LEVELS
    )
    occupancy = col("occupancy")
    just_above = greatest(occupancy + 5e-7, occupancy * (1 + 1e-15))
    ranges = (
        traffic.filter((occupancy >= 0) & col("alert_level").isin(*ALERT_LEVELS))
        .groupBy("centre_id", "occupancy")
        .agg(
            count("*").alias("n_examples"),
            n_red.alias("n_red"),
            (n_green - n_yellow).alias("yellow_gain"),
            (n_yellow - n_red).alias("red_gain"),
        )
        .withColumns({"start": occupancy, "band": rint(occupancy / _BAND_WIDTH)})
    )
    zero_gain = lit(0)
    yellow_gain = col("yellow_gain")
    red_gain = col("red_gain")
    ranges = ranges.withColumns(
        {
            "best_yellow": greatest(
                _threshold_struct(zero_gain, occupancy),
                _threshold_struct(yellow_gain, just_above),
            ),
            "best_red": greatest(
                _threshold_struct(zero_gain, occupancy),
                _threshold_struct(red_gain, just_above),
            ),
            "best_pair": greatest(
                _threshold_pair_struct(zero_gain, occupancy, occupancy),
                _threshold_pair_struct(red_gain, occupancy, just_above),
                _threshold_pair_struct(yellow_gain + red_gain, just_above, just_above),
            ),
        }
    )
    return _merge_adjacent_ranges(
        _merge_adjacent_ranges(ranges, "centre_id", "band"), "centre_id"
    ).select(
        "centre_id",
        "n_examples",
        "best_pair.yellow_from",
        "best_pair.red_from",
        ((col("n_red") + col("best_pair.gain")) / col("n_examples")).alias("accuracy"),
    )


def calibrate_forecasts(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Fit a per-centre linear regression of observed occupancy on the day-ahead forecast.

    Also reports the mean absolute error on the held-out dates, before and after calibration.
    """
    centre_window = Window.partitionBy("centre_id")
    forecast = col("occupancy")
    actual = col("actual")
    is_training = col("is_training")
    train_forecast = when(is_training, forecast)

    def holdout_mae(prediction: Column) -> Column:
        return avg(when(~is_training, F.abs(prediction - actual)))

    return (
        with_actual(get_day_ahead_forecasts(traffic), parking)
        .withColumn("is_training", is_training_date(col("datestamp"), parking))
        .withColumns(
            {
                "slope": regr_slope(actual, train_forecast).over(centre_window),
                "intercept": regr_intercept(actual, train_forecast).over(centre_window),
                "varies": F.min(train_forecast).over(centre_window)
                < F.max(train_forecast).over(centre_window),
            }
        )
        .filter("varies")
        .groupBy("centre_id")
        .agg(
            count_if(is_training).alias("n_train"),
            count_if(~is_training).alias("n_test"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            holdout_mae(forecast).alias("raw_mae"),
            holdout_mae(col("intercept") + col("slope") * forecast).alias(
                "calibrated_mae"
            ),
        )
    )


def _threshold_struct(gain: Column, threshold: Column) -> Column:
    return struct(gain.cast("bigint").alias("gain"), threshold.alias("at"))


def _threshold_pair_struct(
    gain: Column, yellow_from: Column, red_from: Column
) -> Column:
    return struct(
        gain.cast("bigint").alias("gain"),
        yellow_from.alias("yellow_from"),
        red_from.alias("red_from"),
    )


def _merge_adjacent_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent occupancy ranges into one range per ``keys`` group.

    Each range stores its total gains and its best yellow threshold, red threshold and pair. The
    best merged pair either lies within one range or takes its yellow threshold from an earlier one.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    yellow = col("best_yellow")
    red = col("best_red")
    pair = col("best_pair")
    prior_yellow_gain = coalesce(F.sum("yellow_gain").over(preceding), lit(0))
    prior_red_gain = coalesce(F.sum("red_gain").over(preceding), lit(0))
    cumulative = ranges.withColumns(
        {
            "best_yellow": _threshold_struct(
                prior_yellow_gain + yellow["gain"], yellow["at"]
            ),
            "best_red": _threshold_struct(prior_red_gain + red["gain"], red["at"]),
            "best_pair": _threshold_pair_struct(
                prior_yellow_gain + prior_red_gain + pair["gain"],
                pair["yellow_from"],
                pair["red_from"],
            ),
        }
    )
    best_prior_yellow = F.max(yellow).over(preceding)
    return (
        cumulative.withColumn(
            "across",
            _threshold_pair_struct(
                best_prior_yellow["gain"] + red["gain"],
                best_prior_yellow["at"],
                red["at"],
            ),
        )
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            *[
                F.sum(name).alias(name)
                for name in ("n_examples", "n_red", "yellow_gain", "red_gain")
            ],
            F.max(yellow).alias("best_yellow"),
            F.max(red).alias("best_red"),
            F.max(greatest(pair, "across")).alias("best_pair"),
        )
    )
