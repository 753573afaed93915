"""Join observed occupancy to forecasts without reshuffling the forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from bayledger.functions import clock
from bayledger.operators.forecasts import target_hour_no
from bayledger.operators.readings import compute_observed_occupancy
from bayledger.workspace import materialise


def with_actual(predicted: DataFrame, parking: DataFrame) -> DataFrame:
    """Add the ``actual`` occupancy for each forecast hour, dropping hours with no observation."""
    return (
        with_actuals(predicted, parking)
        .withColumn("actual", try_element_at("actuals", target_hour_no()))
        .filter(col("actual").isNotNull())
        .drop("actuals")
    )


def with_actuals(
    predicted: DataFrame, parking: DataFrame, margin: int = 0
) -> DataFrame:
    """Add ``actuals``, a map from ``hour_no`` to observed occupancy.

    The map covers the forecast date plus ``margin`` hours on either side. Forecasts are already
    partitioned by centre and date, so only the observations are shuffled. Dates with no
    observations are dropped.
    """
    hour_index = col("hour_no")
    hourly = compute_observed_occupancy(parking).filter(hour_index.isNotNull())
    if margin:
        first_day, last_day = (
            clock.period_no(hour_index + offset, 24) for offset in (-margin, margin)
        )
        hourly = hourly.withColumn("day_no", explode(sequence(first_day, last_day)))
        hourly = hourly.withColumn(
            "datestamp", clock.hour_index_to_date(col("day_no") * 24)
        )
    daily_actuals = hourly.groupBy("centre_id", "datestamp").agg(
        map_from_entries(collect_list(struct(hour_index, "actual"))).alias("actuals")
    )
    # Materialising drops the output partitioning, so Spark cannot reshuffle the forecasts to match it.
    materialised = materialise(daily_actuals, "observed-dates")
    return predicted.join(materialised.hint("merge"), ["centre_id", "datestamp"])
