"""Helpers shared by the parking and traffic history tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from bayledger.functions import clock
from bayledger.operators.forecasts import is_red
from bayledger.schemas import UNKNOWN_LETTER


def run_date() -> Column:
    """Return the retrieval date, aliased as ``run_date``."""
    return clock.to_date("retrieved_at").alias("run_date")


def month_start() -> Column:
    """Return the first day of the retrieval month, aliased as ``month_start``."""
    return trunc(clock.to_date("retrieved_at"), "month").alias("month_start")


def latest_retrieved_at(history: DataFrame) -> Column:
    """Return the table's maximum ``retrieved_at`` as a scalar subquery."""
    return history.agg(F.max("retrieved_at")).scalar()


def summarise_histories(
    parking: DataFrame, traffic: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate both histories by ``keys``, which must derive from feed, centre_id and retrieved_at.

    ``n_flagged`` counts unknown letters (parking) or RED hours (traffic). ``value_sum`` sums
    occupied spaces (parking) or occupancy (traffic).
    """

    def aggregate_by_retrieval(
        df: DataFrame, feed: str, is_flagged: Column, value_col: str
    ) -> DataFrame:
        return df.groupBy(lit(feed).alias("feed"), "centre_id", "retrieved_at").agg(
            count("*").alias("n_rows"),
            count_if(is_flagged).alias("n_flagged"),
            F.sum(col(value_col).cast("double")).alias("value_sum"),
        )

    return (
        aggregate_by_retrieval(
            parking, "parking", col("car_park") == UNKNOWN_LETTER, "occupied"
        )
        .union(aggregate_by_retrieval(traffic, "traffic", is_red(), "occupancy"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_times"),
            F.sum("n_flagged").alias("n_flagged"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
