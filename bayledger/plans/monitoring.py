"""Plans for monitoring collection health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.reports import collection, failures, incidents, quality
from bayledger.sources.tables import TableReader


def forecast_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's requested forecast start date and the response's coverage of that week."""
    return collection.compute_week_coverage(TableReader(spark, data_dir).captures)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in both feeds to detect schema drift."""
    return collection.profile_schema_drift(TableReader(spark, data_dir).captures)


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and warnings per centre and date."""
    tables = TableReader(spark, data_dir)
    return collection.summarise_daily_health(tables.captures, tables.fallback_regions)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed failed for two or more consecutive runs."""
    return collection.find_outages(TableReader(spark, data_dir).captures)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half-hour intervals missing from each centre's parking history."""
    return collection.find_collection_gaps(TableReader(spark, data_dir).parking_history)


def trigger_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and delay metrics for the primary timer and the backup schedule."""
    return collection.compute_trigger_reliability(
        TableReader(spark, data_dir).read("captures")
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both history tables against their documented value ranges."""
    tables = TableReader(spark, data_dir)
    return quality.run_range_checks(tables.parking_history, tables.traffic_history)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's reported totals with the sum over its listed car parks."""
    return quality.reconcile_totals(TableReader(spark, data_dir).parking_history)


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters that reported unchanged values for at least four hours."""
    return quality.find_stuck_counters(TableReader(spark, data_dir).parking_history)


def capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a car park's capacity changed."""
    return quality.find_capacity_changes(TableReader(spark, data_dir).parking_history)


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their car park and time of week."""
    return quality.find_occupancy_anomalies(
        TableReader(spark, data_dir).parking_history
    )


def overlapping_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping outages, stuck counters, RED windows and full episodes per centre."""
    tables = TableReader(spark, data_dir)
    incidents_df = incidents.build_incidents(
        tables.captures, tables.parking_history, tables.traffic_history
    )
    return incidents.find_overlapping_incidents(incidents_df)


def failure_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of centre, trigger, hour, feed and reason with at least five failures."""
    return failures.find_failure_hot_spots(TableReader(spark, data_dir).captures)


def commonest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently repeated response bodies, such as cached responses and error pages."""
    return failures.find_frequent_responses(TableReader(spark, data_dir).captures)
