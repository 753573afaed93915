"""Live views of the traffic forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from bayledger.functions import clock
from bayledger.functions.numbers import are_valid_counts, occupancy_ratio
from bayledger.jobs.upsert import Upsert
from bayledger.operators.forecasts import (
    FORECAST_HOUR_KEYS,
    is_red,
    has_valid_date_and_hour,
    target_hour_no,
)
from bayledger.streaming.view import LiveView


class CurrentForecast(LiveView):
    """The latest forecast for each hour. Late-arriving older rows never overwrite it."""

    streams = ("traffic_history",)
    upsert = Upsert(
        keys=FORECAST_HOUR_KEYS, split_by="datestamp", measures={"newest": F.max}
    )

    def prepare(self, traffic_history: DataFrame) -> DataFrame:
        return traffic_history.filter(has_valid_date_and_hour()).select(
            *FORECAST_HOUR_KEYS,
            struct("retrieved_at", "occupancy", "alert_level").alias("newest"),
        )

    def read(self) -> DataFrame:
        return self.state().select(*FORECAST_HOUR_KEYS, "newest.*")


class RedNotices(LiveView):
    """One notice per centre and date ever forecast RED, withdrawn if the latest forecast is not RED."""

    streams = ("traffic_history",)
    upsert = Upsert(
        keys=["centre_id", "datestamp"],
        split_by="datestamp",
        measures={
            "newest_at": F.max,
            "first_red_at": F.min,
            "last_red_at": F.max,
            "peak_occupancy": F.max,
        },
    )

    def prepare(self, traffic_history: DataFrame) -> DataFrame:
        red_at = when(is_red(), col("retrieved_at"))
        return traffic_history.filter(col("datestamp").isNotNull()).select(
            *self.upsert.keys,
            col("retrieved_at").alias("newest_at"),
            red_at.alias("first_red_at"),
            red_at.alias("last_red_at"),
            when(is_red(), col("occupancy")).alias("peak_occupancy"),
        )

    def read(self) -> DataFrame:
        is_still_red = col("last_red_at") == col("newest_at")
        return (
            self.state()
            .filter(col("first_red_at").isNotNull())
            .withColumn("status", when(is_still_red, "active").otherwise("withdrawn"))
            .drop("newest_at")
        )


class ForecastMisses(LiveView):
    """Hours whose observed occupancy was well above the latest forecast made 1 to 24 hours ahead.

    Each stream upserts its own column of a shared row per centre and hour, which avoids the
    buffered state of a stream-stream join.
    """

    streams = ("parking_history", "traffic_history")
    upsert = Upsert(
        keys=["centre_id", "hour_no", "hour_date"],
        split_by="hour_date",
        measures={"observed": F.max, "forecast": F.max},
    )
    margin = 0.1

    def prepare(
        self, parking_history: DataFrame, traffic_history: DataFrame
    ) -> DataFrame:
        total_cols = ("total_occupied", "total_vacant")
        observed_df = parking_history.filter(are_valid_counts(*total_cols)).select(
            "centre_id",
            clock.hour_no("retrieved_at").alias("hour_no"),
            occupancy_ratio(*total_cols).alias("observed"),
        )
        hours_ahead = target_hour_no() - clock.hour_no("retrieved_at")
        forecast_df = traffic_history.filter(
            has_valid_date_and_hour()
            & (col("occupancy") >= 0)
            & hours_ahead.between(1, 24)
        ).select(
            "centre_id",
            target_hour_no().alias("hour_no"),
            struct(
                col("retrieved_at").alias("forecast_at"),
                col("occupancy").alias("expected"),
            ).alias("forecast"),
        )
        return observed_df.unionByName(
            forecast_df, allowMissingColumns=True
        ).withColumn("hour_date", clock.hour_index_to_date("hour_no"))

    def read(self) -> DataFrame:
        hour_start = clock.hour_start("hour_no").alias("hour_start")
        return (
            self.state()
            .select("centre_id", hour_start, "forecast.*", "observed")
            .filter(col("observed") - col("expected") > self.margin)
        )
