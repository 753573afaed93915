"""Add derived columns to captures. All transformations keep one row per run and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, struct, when, zeroifnull

from bayledger.functions import clock, pages, payloads
from bayledger.functions.binding import built_once, with_column_once
from bayledger.functions.json_values import allow_duplicate_keys
from bayledger.schemas import FEEDS


def with_retrieved_at(
    captures: DataFrame, utc_offset_hours: float = clock.UTC_OFFSET_HOURS
) -> DataFrame:
    """Add ``retrieved_at``, the run's local timestamp to the second, shared by both feeds."""
    return captures.withColumn(
        "retrieved_at", clock.to_local_time("captured_at", utc_offset_hours)
    )


def with_start_date(runs: DataFrame) -> DataFrame:
    """Add ``start_date``, the first day of the requested forecast week, from ``retrieved_at``."""
    return runs.withColumn("start_date", clock.to_date("retrieved_at"))


def parse_parking(captures: DataFrame) -> DataFrame:
    """Add ``parking``, the decoded or rejected parking response."""
    return _with_decoded_feed(captures, "parking", payloads.decode_parking)


def parse_traffic(captures: DataFrame) -> DataFrame:
    """Add ``traffic``, the decoded or rejected traffic response."""
    return _with_decoded_feed(captures, "traffic", payloads.decode_traffic)


def parse_page(captures: DataFrame) -> DataFrame:
    """Add ``page_map`` (region id to letter) and ``used_fallback``, true if it is null or empty."""
    page_map = built_once(
        captures.sparkSession.sparkContext, pages.page_map, "page_html"
    )
    with_map = with_column_once(captures, "page_map", page_map)
    return with_map.withColumn("used_fallback", zeroifnull(size("page_map")) <= 0)


def decode_parking_runs(captures: DataFrame) -> DataFrame:
    """Add the columns needed to build the parking history."""
    return parse_page(parse_parking(with_retrieved_at(captures)))


def decode_traffic_runs(captures: DataFrame) -> DataFrame:
    """Add the columns needed to build the traffic history."""
    return parse_traffic(with_retrieved_at(captures))


def decode_runs(captures: DataFrame) -> DataFrame:
    """Decode the page, parking and traffic responses of each capture."""
    return parse_traffic(decode_parking_runs(captures))


def validate_runs(captures: DataFrame) -> DataFrame:
    """Validate the parking and traffic responses of each capture.

    Cheaper than :func:`decode_runs`, because it skips the page and only counts the traffic hours.
    """
    with_parking = parse_parking(with_retrieved_at(captures))
    return _with_decoded_feed(with_parking, "traffic", payloads.judge_traffic)


def drop_accepted_bodies(runs: DataFrame) -> DataFrame:
    """Prepare decoded or validated runs for storage, keeping only the rejected response bodies."""
    rejected_bodies = {
        f"{feed}_body": when(
            col(f"{feed}.reject_reason").isNotNull(), col(f"{feed}_body")
        )
        for feed in FEEDS
    }
    return runs.withColumns(rejected_bodies).drop("page_html")


def capture_order() -> Column:
    """Return a unique sort key for a centre's runs, breaking timestamp ties by ``run_id``."""
    return struct("captured_at", "run_id")


def _with_decoded_feed(
    captures: DataFrame, feed: str, decode: Callable[[Column], Column]
) -> DataFrame:
    spark = captures.sparkSession
    allow_duplicate_keys(spark)
    return with_column_once(
        captures, feed, built_once(spark.sparkContext, decode, f"{feed}_body")
    )
