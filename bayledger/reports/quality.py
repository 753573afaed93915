"""Data quality checks for the histories. Feed data is ingested as is, so errors surface here."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    hour,
    lag,
    least,
    lit,
    median,
    percentile,
    struct,
    when,
)

from bayledger.functions import clock
from bayledger.functions.numbers import occupancy_ratio
from bayledger.operators.forecasts import lead_days
from bayledger.operators.histories import run_date
from bayledger.operators.readings import get_readings
from bayledger.operators.sequences import collapse_consecutive_rows
from bayledger.operators.shuffles import aggregate_by_centre
from bayledger.schemas import (
    ALERT_LEVELS,
    CAR_PARK_KEYS,
    HISTORY_SCHEMAS,
    PRIVATE_LETTER,
    UNKNOWN_LETTER,
)

_COUNT_COLUMNS = ("occupied", "vacant", "total_occupied", "total_vacant")


def run_range_checks(parking: DataFrame, traffic: DataFrame) -> DataFrame:
    """Count the rows that violate each documented validation rule, per feed and centre."""
    parking_checks = {
        "unknown_letter": col("car_park") == UNKNOWN_LETTER,
        "private_letter": col("car_park") == PRIVATE_LETTER,
        "null_count": _has_null_count(),
        "negative_count": least(*_COUNT_COLUMNS) < 0,
        "above_total": col("occupied") > col("total_occupied"),
    }
    traffic_checks = {
        "null_date": col("datestamp").isNull(),
        "outside_week": ~lead_days().between(0, 6),
        "bad_hour": ~col("hour").between(0, 23),
        "negative_occupancy": col("occupancy") < 0,
        "bad_level": ~col("alert_level").isin(*ALERT_LEVELS).eqNullSafe(True),
    }
    return _count_failures(parking, "parking", parking_checks).unionByName(
        _count_failures(traffic, "traffic", traffic_checks)
    )


def reconcile_totals(parking: DataFrame) -> DataFrame:
    """Compare the feed's totals with the sum of its listed car parks, per centre and date.

    A constant surplus of spaces indicates a car park that the feed counts but doesn't list.
    """
    occupied, vacant, total_occupied, total_vacant = (
        col(c).cast("double") for c in _COUNT_COLUMNS
    )
    extra_cars = col("extra_cars")
    extra_spaces = col("extra_spaces")
    return (
        parking.select(*HISTORY_SCHEMAS["parking"].names)
        .distinct()
        .groupBy("centre_id", "retrieved_at", "total_occupied", "total_vacant")
        .agg(
            bool_or(_has_null_count()).alias("incomplete"),
            (total_occupied - F.sum(occupied)).alias("extra_cars"),
            (total_occupied + total_vacant - F.sum(occupied + vacant)).alias(
                "extra_spaces"
            ),
        )
        .filter(~col("incomplete"))
        .groupBy("centre_id", run_date())
        .agg(
            count("*").alias("n_snapshots"),
            count_if((extra_cars == 0) & (extra_spaces == 0)).alias("n_balanced"),
            avg(extra_cars).alias("mean_extra_cars"),
            median(extra_spaces).alias("median_extra_spaces"),
        )
    )


def find_stuck_counters(
    parking: DataFrame,
    min_duration_s: int = 4 * clock.HOUR,
    max_gap_s: int = 90 * clock.MINUTE,
    min_fill: float = 0.1,
) -> DataFrame:
    """Find periods in which a car park kept reporting the same occupied and vacant counts.

    Periods below ``min_fill`` are excluded, because constant counts are normal on a quiet night.
    """
    meets_min_duration = col("last") - col("first") >= min_duration_s
    return collapse_consecutive_rows(
        get_readings(parking),
        keys=CAR_PARK_KEYS,
        position=clock.to_seconds("retrieved_at"),
        state=["occupied", "vacant"],
        bucket=clock.to_date("retrieved_at"),
        max_gap=max_gap_s,
        keep=meets_min_duration & (occupancy_ratio("occupied", "vacant") >= min_fill),
    ).select(
        *CAR_PARK_KEYS,
        clock.from_seconds("first").alias("stuck_from"),
        clock.from_seconds("last").alias("stuck_to"),
        col("n_rows").alias("n_readings"),
        "occupied",
        "vacant",
    )


def find_capacity_changes(parking: DataFrame) -> DataFrame:
    """Find the dates on which a car park's most frequently reported capacity changed."""
    date_window = Window.partitionBy(*CAR_PARK_KEYS).orderBy("run_date")
    return (
        get_readings(parking)
        .groupBy(*CAR_PARK_KEYS, run_date(), "capacity")
        .agg(count("*").alias("n_readings"))
        .groupBy(*CAR_PARK_KEYS, "run_date")
        .agg(F.max(struct("n_readings", "capacity"))["capacity"].alias("capacity"))
        .select(
            *CAR_PARK_KEYS,
            col("run_date").alias("change_date"),
            lag("run_date").over(date_window).alias("previous_date"),
            lag("capacity").over(date_window).alias("old_capacity"),
            col("capacity").alias("new_capacity"),
        )
        .filter(col("old_capacity") != col("new_capacity"))
    )


def find_occupancy_anomalies(
    parking: DataFrame, min_peers: int = 8, threshold: float = 6.0
) -> DataFrame:
    """Find readings more than ``threshold`` median absolute deviations from their peers' median.

    Peers share a car park, hour of day and day type (weekday or weekend). Medians are computed
    from a frequency table of occupied counts, whose size depends on the car park's capacity rather
    than its polling frequency. Only the outlier values are joined back to the readings.
    """
    peer_keys = [*CAR_PARK_KEYS, "hour", "weekend"]
    peer_window = Window.partitionBy(*peer_keys)
    deviation = col("occupied") - col("typical")
    readings = get_readings(parking).select(
        *CAR_PARK_KEYS,
        "retrieved_at",
        "occupied",
        hour("retrieved_at").alias("hour"),
        clock.is_weekend(clock.to_date("retrieved_at")).alias("weekend"),
    )
    outliers = (
        readings.groupBy(*peer_keys, "occupied")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_peers": F.sum("n").over(peer_window),
                "typical": percentile("occupied", 0.5, col("n")).over(peer_window),
            }
        )
        .withColumn(
            "spread", percentile(F.abs(deviation), 0.5, col("n")).over(peer_window)
        )
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter((col("n_peers") >= min_peers) & (F.abs("score") > threshold))
    )
    return readings.join(outliers, [*peer_keys, "occupied"]).select(
        *CAR_PARK_KEYS, "retrieved_at", "occupied", "typical", "spread", "score"
    )


def _has_null_count() -> Column:
    return greatest(*[col(name).isNull() for name in _COUNT_COLUMNS])


def _count_failures(
    history: DataFrame, feed: str, checks: dict[str, Column]
) -> DataFrame:
    row_count = col("count")
    failure_counts = [
        F.sum(when(failed, row_count).otherwise(0)).alias(name)
        for name, failed in checks.items()
    ]
    columns = HISTORY_SCHEMAS[feed].names

    def count_identical_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(F.sum(row_count).alias("count"))

    weighted_rows = history.select(lit(1).alias("count"), *columns)
    return (
        aggregate_by_centre(weighted_rows, ["retrieved_at"], count_identical_rows)
        .groupBy("centre_id")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(row_count - 1).alias("repeated_row"),
            *failure_counts,
        )
        .unpivot(["centre_id", "n_rows"], None, "check_name", "n_bad")
        .select(lit(feed).alias("feed"), "centre_id", "check_name", "n_rows", "n_bad")
    )
