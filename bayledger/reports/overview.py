"""Overview report combining mean occupancy and RED hour counts in one table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bayledger.reports.occupancy import mean_occupied
from bayledger.reports.outlook import count_red_hours_by_date


def build_overview(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return ``avg_occupied`` per car park and ``red_hours`` per forecast date for each centre."""

    def to_long_format(df: DataFrame, item_col: str, metric_col: str) -> DataFrame:
        return df.select(
            "centre_id",
            lit(metric_col).alias("report"),
            col(item_col).cast("string").alias("item"),
            col(metric_col).cast("double").alias("amount"),
        )

    means = to_long_format(mean_occupied(parking), "car_park", "avg_occupied")
    return means.union(
        to_long_format(count_red_hours_by_date(traffic), "datestamp", "red_hours")
    )
