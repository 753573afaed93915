"""Queries on historical car park occupancy."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.reports import occupancy, summaries, visits
from bayledger.sources.tables import TableReader
from bayledger.sources.versioned import overwrite_table
from bayledger.workspace import create_scratch_dir


def busiest_car_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each centre's car parks by mean occupied spaces over the full history."""
    return occupancy.rank_car_parks_by_occupancy(
        TableReader(spark, data_dir).parking_history
    )


def busiest_car_park_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each centre's busiest car park for every hour of the day."""
    return occupancy.find_busiest_car_park_by_hour(
        TableReader(spark, data_dir).parking_history
    )


def car_park_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the parking history with each car park's documented name."""
    tables = TableReader(spark, data_dir)
    return occupancy.with_car_park_names(tables.parking_history, tables.car_parks)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each centre's five busiest dates."""
    return occupancy.find_busiest_days(TableReader(spark, data_dir).parking_history)


def weekly_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car park's typical fill by weekday and hour."""
    return occupancy.compute_weekly_fill_profile(
        TableReader(spark, data_dir).parking_history
    )


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car park's daily peak and the order in which a centre's car parks filled."""
    return occupancy.compute_daily_peaks(TableReader(spark, data_dir).parking_history)


def half_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular snapshots to exact half-hour intervals."""
    return occupancy.resample_to_half_hours(
        TableReader(spark, data_dir).parking_history
    )


def daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net arrivals, net departures and vehicle hours per car park and date."""
    return occupancy.compute_daily_flow(TableReader(spark, data_dir).parking_history)


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up occupancy by week, centre and car park, with subtotals."""
    return occupancy.compute_occupancy_rollup(
        TableReader(spark, data_dir).parking_history
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car park's daily fill week over week."""
    return occupancy.compute_weekly_trend(TableReader(spark, data_dir).parking_history)


def overflow_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alternatives that most often had space when a public car park was full."""
    return occupancy.find_overflow_alternatives(
        TableReader(spark, data_dir).parking_history
    )


def best_visit_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each weekday's Pareto-optimal car parks and hours by fill, spread and RED risk."""
    tables = TableReader(spark, data_dir)
    return visits.find_pareto_optimal_visits(
        tables.parking_history, tables.traffic_history
    )


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fill histogram per centre and date, then estimate percentiles from the histograms."""
    histograms = summaries.build_daily_fill_histograms(
        TableReader(spark, data_dir).parking_history
    )
    return summaries.estimate_fill_quantiles(
        overwrite_table(histograms, create_scratch_dir(spark, "fill-histograms"))
    )
