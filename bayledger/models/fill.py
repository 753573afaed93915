"""Car park fill forecasts, scored on the held-out dates.

All models start from one row per car park and clock hour. That is at most 24 rows per car park per
day regardless of the polling frequency, so window partitions are small. All windows share a single
shuffle.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lag,
    lit,
    median,
    struct,
    try_divide,
    weekday,
    when,
)

from bayledger.functions import clock
from bayledger.functions.numbers import clamp
from bayledger.models.holdout import is_training_date
from bayledger.operators.readings import FULL_THRESHOLD, aggregate_hourly
from bayledger.schemas import CAR_PARK_KEYS
from bayledger.workspace import materialise

# Weight of the pooled prior in each hour-of-week mean, in weeks of observations.
_PRIOR_WEEKS = 2.0
# Added to the numerator and denominator of fill ratios, so near-empty nights give ratios near 1.
_LOW_FILL_THRESHOLD = 0.05
# A small ridge penalty keeps the fits well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-5


def compute_hourly_baselines(parking: DataFrame) -> DataFrame:
    """Return hourly rows per car park with baseline statistics from the training dates.

    ``usual_fill`` is the hour-of-week mean, shrunk towards the hour-of-day mean scaled by a weekday
    factor. Training rows are excluded from their own means (leave-one-out) to avoid target leakage,
    which would make them look more predictable than test rows.
    """

    def leave_one_out_sum_and_count(value: Column, *keys: str) -> tuple[Column, Column]:
        row_value = when(col("is_training"), value).otherwise(0.0)
        row_count = col("is_training").cast("int")
        return (
            F.sum(row_value).over(_car_park_window(*keys)) - row_value,
            F.sum(row_count).over(_car_park_window(*keys)) - row_count,
        )

    def training_col(name: str) -> Column:
        return when(col("is_training"), col(name))

    hour_fill = coalesce(
        try_divide(*leave_one_out_sum_and_count(col("mean_fill"), "hour")),
        avg(training_col("mean_fill")).over(_car_park_window()),
    )
    weekday_factor = (
        F.sum(training_col("mean_fill")).over(_car_park_window("weekday")) + 1
    ) / (F.sum(training_col("hour_fill")).over(_car_park_window("weekday")) + 1)
    prior_fill = clamp(col("hour_fill") * coalesce(weekday_factor, lit(1.0)))
    fill_sum, n_weeks = leave_one_out_sum_and_count(col("mean_fill"), "weekday", "hour")
    n_full, n_observed = leave_one_out_sum_and_count(
        col("is_full").cast("double"), "hour"
    )
    return (
        _split_train_test_hours(parking)
        .withColumns({"hour_fill": hour_fill, "full_rate": n_full / (n_observed + 1)})
        .withColumn(
            "usual_fill",
            (fill_sum + _PRIOR_WEEKS * prior_fill) / (n_weeks + _PRIOR_WEEKS),
        )
    )


def week_ahead(parking: DataFrame) -> DataFrame:
    """Forecast every held-out hour from the training dates only, alongside a naive baseline.

    The baseline is the mean reading for that weekday and hour, falling back to the hour-of-day mean
    and then the car park mean. The forecast averages the mean and the median of past weeks; the
    median is robust to an outlier week caused by a sale, a closure or a stuck counter.
    """
    train_fill = when(col("is_training"), col("mean_fill"))
    weight = when(col("is_training"), col("n_readings"))
    weekly = _car_park_window("weekday", "hour")
    daily = _car_park_window("hour")
    overall = _car_park_window()
    baseline = coalesce(
        *[
            F.sum(weight * train_fill).over(w) / F.sum(weight).over(w)
            for w in (weekly, daily, overall)
        ]
    )
    predicted = coalesce(
        (avg(train_fill).over(weekly) + median(train_fill).over(weekly)) / 2,
        median(train_fill).over(daily),
        avg(train_fill).over(overall),
    )
    return (
        _split_train_test_hours(parking)
        .withColumns({"baseline_fill": baseline, "predicted_fill": clamp(predicted)})
        .filter(~col("is_training") & col("baseline_fill").isNotNull())
        .select(
            *CAR_PARK_KEYS,
            "hour_start",
            col("mean_fill").alias("actual_fill"),
            "baseline_fill",
            "predicted_fill",
        )
    )


def build_next_hour_examples(parking: DataFrame) -> DataFrame:
    """Build an example for each hour whose previous hour has readings.

    ``features`` contains values that are available at the start of the hour.
    """
    ordered_window = _car_park_window().orderBy("hour_no")
    trailing_window = ordered_window.rangeBetween(-4, -1)
    fill = col("mean_fill")
    usual_fill = col("usual_fill")
    previous = col("previous")

    def scale_usual_fill(observed: Column, expected: Column) -> Column:
        scaled = (
            (usual_fill + _LOW_FILL_THRESHOLD)
            * (observed + _LOW_FILL_THRESHOLD)
            / (expected + _LOW_FILL_THRESHOLD)
        )
        return coalesce(scaled - _LOW_FILL_THRESHOLD, previous["last_fill"])

    scaled_by_last_hour = scale_usual_fill(
        previous["mean_fill"], previous["usual_fill"]
    )
    scaled_by_recent_hours = scale_usual_fill(col("recent_fill"), col("recent_usual"))
    features = [
        clamp(scaled_by_last_hour),
        clamp(scaled_by_recent_hours),
        clamp(scaled_by_last_hour, 0.8, 1.2),
        previous["mean_fill"],
        previous["last_fill"],
        coalesce(usual_fill, previous["last_fill"]),
        coalesce(previous["usual_fill"], previous["mean_fill"]),
        col("full_rate"),
    ]
    hour_stats = struct("hour_no", "mean_fill", "last_fill", "usual_fill", "is_full")
    return (
        compute_hourly_baselines(parking)
        .withColumns(
            {
                "previous": lag(hour_stats).over(ordered_window),
                "recent_fill": avg(fill).over(trailing_window),
                "recent_usual": avg(usual_fill).over(trailing_window),
            }
        )
        .filter(previous["hour_no"] == col("hour_no") - 1)
        .select(
            *CAR_PARK_KEYS,
            "hour_start",
            "is_training",
            fill.alias("actual_fill"),
            previous["mean_fill"].alias("previous_fill"),
            col("is_full").alias("became_full"),
            previous["is_full"].alias("was_full"),
            array(*features).alias("features"),
        )
    )


def fit_next_hour(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a global linear model of next-hour fill, or return None if there are no training rows."""
    train_df = _vectorise_features(examples.filter("is_training"))
    if train_df.isEmpty():
        return None
    return LinearRegression(
        labelCol="actual_fill", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(train_df)


def fit_full_risk(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a global logistic model of becoming full within the hour.

    Returns None if there are no training rows.
    """
    train_df = _vectorise_features(
        examples.filter(col("is_training") & ~col("was_full"))
    )
    if train_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        train_df.withColumn("label", col("became_full").cast("double"))
    )


def next_hour(parking: DataFrame) -> DataFrame:
    """Predict the fill of each held-out hour, alongside its actual and previous-hour fill."""
    examples = materialise(build_next_hour_examples(parking), "examples")
    model = fit_next_hour(examples)
    test_df = examples.filter(~col("is_training"))
    if model is None:
        scored = test_df.withColumn("prediction", col("previous_fill"))
    else:
        scored = model.transform(_vectorise_features(test_df))
    predicted = clamp(col("prediction")).alias("predicted_fill")
    return scored.select(
        *CAR_PARK_KEYS, "hour_start", "actual_fill", "previous_fill", predicted
    )


def full_risk(parking: DataFrame) -> DataFrame:
    """Predict the probability of becoming full in each held-out hour, alongside the outcome.

    Only hours that follow a non-full hour are scored.
    """
    examples = materialise(
        build_next_hour_examples(parking).filter(~col("was_full")), "examples"
    )
    model = fit_full_risk(examples)
    test_df = examples.filter(~col("is_training"))
    if model is None:
        scored = test_df.withColumn("risk", lit(0.0))
    else:
        risk = vector_to_array(col("probability"))[1]
        scored = model.transform(_vectorise_features(test_df)).withColumn("risk", risk)
    return scored.select(*CAR_PARK_KEYS, "hour_start", "became_full", "risk")


def _split_train_test_hours(parking: DataFrame) -> DataFrame:
    """Return hourly rows per car park with calendar columns and a train/test flag."""
    day = clock.hour_index_to_date("hour_no")
    derived_columns = {
        "hour_start": clock.hour_start("hour_no"),
        "hour": clock.hour_of_day("hour_no"),
        "weekday": weekday(day),
        "is_training": is_training_date(day, parking),
        "is_full": col("max_fill") >= FULL_THRESHOLD,
    }
    return (
        aggregate_hourly(parking)
        .withColumns(derived_columns)
        .repartition(*CAR_PARK_KEYS)
    )


def _car_park_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*CAR_PARK_KEYS, *keys)


def _vectorise_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("features")))
