"""Reports on traffic forecasts and their revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    rank,
    rint,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from bayledger.functions import clock
from bayledger.operators.forecasts import (
    FORECAST_HOUR_KEYS,
    forecasts,
    is_red,
    lead_days,
    level,
    get_latest_forecasts,
    spell_levels,
)
from bayledger.operators.histories import latest_retrieved_at
from bayledger.session import get_shuffle_partitions

FORECAST_DATE_KEYS = ("centre_id", "datestamp")


def count_red_hours_by_date(traffic: DataFrame) -> DataFrame:
    """Count RED rows per forecast date across all runs, without deduplicating repeated hours."""
    return (
        traffic.filter(is_red())
        .groupBy(*FORECAST_DATE_KEYS)
        .agg(count("*").alias("red_hours"))
    )


def get_latest_forecast_by_date(
    traffic: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Return all rows of the latest retrieval for each forecast date, unchanged.

    ``as_of``, a wall-clock time such as ``2023-09-18 08:00:00``, excludes later retrievals.

    Rows are first ranked within their input partition, which also prunes them before the shuffle.
    Duplicates among the remaining rows are collapsed to counts for the final ranking, then
    expanded again across many tasks.
    """

    def filter_latest(df: DataFrame, *salt_cols: str) -> DataFrame:
        recency_window = Window.partitionBy(*FORECAST_DATE_KEYS, *salt_cols).orderBy(
            desc("retrieved_at")
        )
        return df.withColumn("_rank", rank().over(recency_window)).filter(
            col("_rank") == 1
        )

    return (
        _filter_as_of(traffic, as_of)
        .withColumn("_salt", spark_partition_id())
        .transform(filter_latest, "_salt")
        .groupBy(*traffic.columns, "_salt")
        .agg(count("*").cast("int").alias("_copies"))
        .transform(filter_latest)
        .repartition(
            get_shuffle_partitions(traffic.sparkSession), *FORECAST_DATE_KEYS, "_salt"
        )
        .withColumn("_copy", explode(array_repeat(lit(True), "_copies")))
        .select(*traffic.columns)
    )


def count_red_hours_this_week(
    traffic: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Count distinct RED hours in the latest forecast for each day of a seven-day period.

    The period starts on the date of ``as_of``, defaulting to each centre's latest retrieval date.
    """
    if as_of is None:
        reference_time = F.max("retrieved_at").over(Window.partitionBy("centre_id"))
    else:
        reference_time = lit(as_of).cast("timestamp_ntz")
    red_hour = when(is_red(), col("hour")).alias("red_hour")
    # An hour is RED in a date's latest retrieval if and only if it was last seen RED at that time.
    return (
        _filter_as_of(traffic, as_of)
        .groupBy(*FORECAST_DATE_KEYS, red_hour)
        .agg(F.max("retrieved_at").alias("retrieved_at"))
        .repartition("centre_id")
        .groupBy(*FORECAST_DATE_KEYS, "retrieved_at")
        .agg(count("red_hour").alias("red_hours"))
        .groupBy(*FORECAST_DATE_KEYS)
        .agg(
            F.max("retrieved_at").alias("retrieved_at"),
            max_by("red_hours", "retrieved_at").alias("red_hours"),
        )
        .withColumn("days_ahead", datediff("datestamp", clock.to_date(reference_time)))
        .filter(col("days_ahead").between(0, 6) & (col("red_hours") > 0))
        .select(*FORECAST_DATE_KEYS, "red_hours")
    )


def get_week_start_forecasts(traffic: DataFrame) -> DataFrame:
    """Summarise each date's forecast as of the start of its week, for weeks that have started."""
    as_of = clock.week_start("datestamp").cast("timestamp_ntz")
    last_retrieved_at = col("last.retrieved_at")
    return (
        traffic.filter(
            (col("retrieved_at") <= as_of) & (as_of <= latest_retrieved_at(traffic))
        )
        .groupBy(*FORECAST_HOUR_KEYS)
        .agg(
            F.max(struct("retrieved_at", "occupancy")).alias("last"),
            F.max(when(is_red(), col("retrieved_at"))).alias("last_red_at"),
        )
        .withColumn(
            "retrieved_at",
            F.max(last_retrieved_at).over(Window.partitionBy(*FORECAST_DATE_KEYS)),
        )
        .filter(last_retrieved_at == col("retrieved_at"))
        .groupBy(*FORECAST_DATE_KEYS, as_of.alias("as_of"), "retrieved_at")
        .agg(
            count("*").alias("n_hours"),
            count_if(col("last_red_at") == last_retrieved_at).alias("red_hours"),
            F.max("last.occupancy").alias("peak_occupancy"),
        )
    )


def find_red_windows(traffic: DataFrame) -> DataFrame:
    """Merge consecutive RED hours in the latest forecasts into periods (gaps and islands)."""
    hour_window = Window.partitionBy("centre_id").orderBy("hour_no")
    return (
        get_latest_forecasts(traffic)
        .filter(col("level") == "RED")
        .withColumn("window_no", col("hour_no") - row_number().over(hour_window))
        .groupBy("centre_id", "window_no")
        .agg(
            clock.hour_start(F.min("hour_no")).alias("starts_at"),
            clock.hour_start(F.max("hour_no") + 1).alias("ends_at"),
            count("*").alias("n_hours"),
            F.max("occupancy").alias("peak_occupancy"),
            count_if(col("occupancy") > 1).alias("over_capacity_hours"),
        )
        .drop("window_no")
    )


def find_quietest_visit_window(
    traffic: DataFrame, n_hours: int = 3, opening_hour: int = 9, closing_hour: int = 21
) -> DataFrame:
    """Find each date's ``n_hours`` consecutive opening hours with the lowest forecast occupancy."""
    visit_window = (
        Window.partitionBy(*FORECAST_DATE_KEYS)
        .orderBy("hour")
        .rangeBetween(0, n_hours - 1)
    )
    # Sum whole millionths to avoid floating-point error, so ties resolve to the earliest start.
    candidate = struct(
        F.sum(rint(col("occupancy") * 1e6)).over(visit_window).alias("millionths"),
        col("hour").alias("start_hour"),
        avg("occupancy").over(visit_window).alias("mean_occupancy"),
        F.min(col("level") == "GREEN").over(visit_window).alias("all_green"),
    )
    return (
        get_latest_forecasts(
            traffic.filter(col("hour").between(opening_hour, closing_hour - 1))
        )
        .withColumns({"candidate": candidate, "n_known": count("*").over(visit_window)})
        .filter(col("n_known") == n_hours)
        .groupBy(*FORECAST_DATE_KEYS)
        .agg(F.min("candidate").alias("best"))
        .select(
            *FORECAST_DATE_KEYS,
            "best.start_hour",
            "best.mean_occupancy",
            "best.all_green",
        )
    )


def build_forecast_versions(traffic: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each forecast hour, with a validity period per revision."""
    retrieval_window = Window.partitionBy(*FORECAST_HOUR_KEYS).orderBy("retrieved_at")
    unbounded_window = retrieval_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct("occupancy", "level_code")
    next_position = coalesce(
        lead("place").over(retrieval_window), col("n_forecasts") + 1
    )
    return (
        forecasts(traffic)
        .withColumns(
            {
                "revised": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(retrieval_window)
                ),
                "place": row_number().over(retrieval_window),
                "n_forecasts": count("*").over(unbounded_window),
            }
        )
        .filter("revised")
        .select(
            *FORECAST_HOUR_KEYS,
            row_number().over(retrieval_window).alias("version_no"),
            col("retrieved_at").alias("valid_from"),
            lead("retrieved_at").over(retrieval_window).alias("valid_to"),
            "occupancy",
            "level_code",
            (next_position - col("place")).alias("n_runs"),
        )
        .transform(spell_levels, traffic)
    )


def compute_alert_transitions(traffic: DataFrame) -> DataFrame:
    """Count level transitions between retrievals by lead days, with the mean occupancy revision."""
    retrieval_window = Window.partitionBy(*FORECAST_HOUR_KEYS).orderBy("retrieved_at")
    from_level_window = Window.partitionBy("lead_days", "from_level")
    return (
        forecasts(traffic)
        .select(
            lead_days().alias("lead_days"),
            lag(level()).over(retrieval_window).alias("from_level"),
            level().alias("to_level"),
            F.abs(col("occupancy") - lag("occupancy").over(retrieval_window)).alias(
                "revision"
            ),
        )
        .filter(col("from_level").isNotNull())
        .groupBy("lead_days", "from_level", "to_level")
        .agg(
            count("*").alias("n_steps"),
            (count("*") / F.sum(count("*")).over(from_level_window)).alias("share"),
            avg("revision").alias("mean_abs_revision"),
        )
    )


def _filter_as_of(traffic: DataFrame, as_of: str | None) -> DataFrame:
    if as_of is None:
        return traffic
    return traffic.filter(col("retrieved_at") <= lit(as_of).cast("timestamp_ntz"))
