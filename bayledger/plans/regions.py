"""Plans for mapping region ids to car park letters using directions pages and fallback maps."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.jobs import upkeep
from bayledger.operators import audit, parking, regions, runs
from bayledger.reports import region_ids
from bayledger.sources.tables import TableReader
from bayledger.sources.versioned import overwrite_table
from bayledger.workspace import create_scratch_dir


def region_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all region ids and names from the captured directions pages."""
    return regions.extract_regions(TableReader(spark, data_dir).captures)


def region_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car park letter per page and region id, keeping the first match for each id."""
    letters = regions.extract_page_letters(TableReader(spark, data_dir).captures)
    return letters.select("run_id", "region_id", "centre_id", "car_park")


def region_map_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's region map from its page, defaulting to the centre's full fallback map."""
    tables = TableReader(spark, data_dir)
    return regions.region_maps(tables.captures, tables.fallback_regions)


def car_park_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each parking entry's car park letter in its run's region map."""
    tables = TableReader(spark, data_dir)
    entries = parking.get_entries_with_letters(
        runs.decode_parking_runs(tables.captures), tables.fallback_regions
    )
    return entries.select("run_id", "pos", "centre_id", "region_id", "car_park")


def unknown_car_park_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parking entries whose region id is missing from their run's region map."""
    tables = TableReader(spark, data_dir)
    entries = parking.get_entries_with_letters(
        runs.decode_parking_runs(tables.captures), tables.fallback_regions
    )
    return parking.unknown_ids(entries).drop("captured_at")


def car_park_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid runs whose car park letters do not exactly match the five public letters."""
    tables = TableReader(spark, data_dir)
    return audit.find_letter_mismatches(
        runs.decode_parking_runs(tables.captures), tables.fallback_regions
    )


def fallback_map_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fallback maps refreshed from the latest complete pages and return the changes."""
    tables = TableReader(spark, data_dir)
    table_dir = create_scratch_dir(spark, "fallback-regions")
    return upkeep.refresh_fallback_maps(
        tables.captures, tables.fallback_regions, table_dir
    )


def region_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the effective-dated history of each region id's car park letter."""
    periods = region_ids.build_letter_periods(TableReader(spark, data_dir).captures)
    return overwrite_table(periods, create_scratch_dir(spark, "letter-periods"))


def unknown_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill letters for ``?`` entries from pages captured up to a day before or after."""
    tables = TableReader(spark, data_dir)
    return region_ids.repair_unknown_ids(tables.captures, tables.fallback_regions)


def region_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group region ids that refer to the same physical car park, linked by shared names."""
    return region_ids.build_region_lineages(TableReader(spark, data_dir).captures)
