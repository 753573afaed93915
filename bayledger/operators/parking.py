"""Transform parking responses into parking history rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    try_element_at,
    when,
    xxhash64,
)

from bayledger.operators.runs import decode_parking_runs
from bayledger.schemas import PARKING_HISTORY_SCHEMA, RUN_KEYS, UNKNOWN_LETTER

_FALLBACK_COLUMNS = ("fallback_centre", "fallback_region", "fallback_letter")


def flatten_entries(runs: DataFrame, keep_empty_runs: bool = False) -> DataFrame:
    """Explode each accepted response into one row per entry, with its index as ``pos``.

    The totals come from the response and may differ from the sum of its entries. With
    ``keep_empty_runs``, a run without entries produces one row with a null ``pos``.
    """
    explode = posexplode_outer if keep_empty_runs else posexplode
    return (
        runs.select("*", explode("parking.entries").alias("pos", "entry"))
        .select("*", "entry.*", "parking.total_occupied", "parking.total_vacant")
        .drop("entry", "parking")
    )


def look_up_letters(entries: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Add ``car_park``, the letter for the entry's region id in its run's map, or ``?`` if missing.

    The entries are scanned once. To avoid skew, entries with a page map use a hash of their run as
    the join key, which matches nothing and distributes them evenly. Only the few without a usable
    page join on centre and region id.
    """
    lookup = fallback_regions.select("centre_id", "region_id", "car_park").toDF(
        *_FALLBACK_COLUMNS
    )
    used_fallback = col("used_fallback")
    centre_key = when(used_fallback, col("centre_id")).otherwise(xxhash64(*RUN_KEYS))
    region_key = when(used_fallback, col("region_id"))
    join_cond = (centre_key == col("fallback_centre")) & (
        region_key == col("fallback_region")
    )
    page_letter = try_element_at("page_map", "region_id")
    return (
        entries.join(lookup, join_cond, "left")
        .withColumn(
            "car_park", coalesce(page_letter, "fallback_letter", lit(UNKNOWN_LETTER))
        )
        .drop(*_FALLBACK_COLUMNS)
    )


def get_entries_with_letters(runs: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Flatten decoded runs into entries and add each entry's car park letter."""
    return look_up_letters(flatten_entries(runs), fallback_regions)


def snapshots(captures: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Build parking history rows from a batch or streaming DataFrame of captures."""
    entries = get_entries_with_letters(decode_parking_runs(captures), fallback_regions)
    return entries.select("run_id", "pos", *PARKING_HISTORY_SCHEMA.names)


def unknown_ids(entries: DataFrame) -> DataFrame:
    """Return entries whose letter lookup found no match, which suggests a stale region map."""
    return entries.filter(col("car_park") == UNKNOWN_LETTER).select(
        "run_id", "pos", "centre_id", "captured_at", "region_id"
    )
