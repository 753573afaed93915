"""Build each run's map from the parking feed's region ids to car park letters.

A page that lists at least one region is treated as the complete map. The centre's fallback map is
used only for runs without such a page, so it never fills in regions missing from a page.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    posexplode,
    struct,
    when,
    xxhash64,
)

from bayledger.functions import pages
from bayledger.operators.runs import parse_page
from bayledger.schemas import RUN_KEYS


def extract_regions(captures: DataFrame) -> DataFrame:
    """Extract region ids and names from each page, numbered in page order, keeping duplicates."""
    matches = posexplode(pages.region_matches(col("page_html"))).alias("pos", "match")
    return captures.select("run_id", "centre_id", matches).select(
        "run_id", "pos", "centre_id", "match.region_id", "match.region_name"
    )


def extract_page_letters(captures: DataFrame) -> DataFrame:
    """Return one row per run and region id on its page, with the letter of the id's first match."""
    letters = explode(pages.page_map(col("page_html"))).alias("region_id", "car_park")
    return captures.select("run_id", "centre_id", "captured_at", letters)


def region_maps(captures: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Return one row per run and region id in the run's effective map, scanning the pages once.

    As in the letter lookup, rows from a page use a hash of their run as the join key to avoid skew.
    """
    used_fallback = col("used_fallback")
    centre_key = when(used_fallback, col("centre_id")).otherwise(xxhash64(*RUN_KEYS))
    lookup = fallback_regions.select(
        struct("centre_id", "region_id", "car_park").alias("fallback")
    )
    return (
        parse_page(captures)
        .select(*RUN_KEYS, used_fallback, explode_outer("page_map"))
        .join(lookup, used_fallback & (centre_key == col("fallback.centre_id")), "left")
        .select(
            "run_id",
            coalesce("key", "fallback.region_id").alias("region_id"),
            "centre_id",
            coalesce("value", "fallback.car_park").alias("car_park"),
            used_fallback,
        )
        .filter(col("region_id").isNotNull())
    )
