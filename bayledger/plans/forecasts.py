"""Queries on traffic forecasts and their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.reports import accuracy, outlook, summaries
from bayledger.sources.tables import TableReader
from bayledger.sources.versioned import COMPACTION_CODEC, overwrite_table
from bayledger.workspace import create_scratch_dir


def red_hours_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RED forecast rows per centre and forecast date, across all runs."""
    return outlook.count_red_hours_by_date(TableReader(spark, data_dir).traffic_history)


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's forecast rows from the latest run that covers it."""
    return outlook.get_latest_forecast_by_date(
        TableReader(spark, data_dir).traffic_history
    )


def red_hours_this_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the RED hours on each of the next seven days, using only the latest forecast."""
    return outlook.count_red_hours_this_week(
        TableReader(spark, data_dir).traffic_history
    )


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's forecast as of the start of its Monday."""
    return outlook.get_week_start_forecasts(
        TableReader(spark, data_dir).traffic_history
    )


def red_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of consecutive RED hours in the current forecast."""
    return outlook.find_red_windows(TableReader(spark, data_dir).traffic_history)


def quietest_visit_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quietest three-hour daytime window for each date."""
    return outlook.find_quietest_visit_window(
        TableReader(spark, data_dir).traffic_history
    )


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alert level transitions and forecast revisions as the forecast date approaches."""
    return outlook.compute_alert_transitions(
        TableReader(spark, data_dir).traffic_history
    )


def forecast_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the forecast history to its revisions, then write and return the result."""
    versions = outlook.build_forecast_versions(
        TableReader(spark, data_dir).traffic_history
    )
    return overwrite_table(
        versions, create_scratch_dir(spark, "forecast-versions"), codec=COMPACTION_CODEC
    )


def approx_distinct_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per centre and week, then estimate distinct forecast value counts."""
    sketches = summaries.build_weekly_hll_sketches(
        TableReader(spark, data_dir).traffic_history
    )
    return summaries.estimate_distinct_values(
        overwrite_table(sketches, create_scratch_dir(spark, "value-sketches"))
    )


def forecast_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a theta sketch per centre and date, then estimate retained, new and dropped values."""
    sketches = summaries.build_daily_theta_sketches(
        TableReader(spark, data_dir).traffic_history
    )
    return summaries.estimate_carry_over(
        overwrite_table(sketches, create_scratch_dir(spark, "daily-sketches"))
    )


def snapshots_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each parking snapshot to the forecast that was available at the time."""
    tables = TableReader(spark, data_dir)
    return accuracy.join_snapshots_to_forecasts(
        tables.parking_history, tables.traffic_history
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each centre's forecast errors by lead time in days."""
    tables = TableReader(spark, data_dir)
    return accuracy.compute_accuracy_by_lead(
        tables.parking_history, tables.traffic_history
    )


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical range of forecast errors by lead time in days and hour of day."""
    tables = TableReader(spark, data_dir)
    return accuracy.compute_error_bands(tables.parking_history, tables.traffic_history)


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each day-ahead alert level was followed by a full car park."""
    tables = TableReader(spark, data_dir)
    return accuracy.compute_alert_outcomes(
        tables.parking_history, tables.traffic_history
    )


def forecast_clock_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset between each centre's forecast hours and its snapshots."""
    tables = TableReader(spark, data_dir)
    return accuracy.estimate_clock_shift(tables.parking_history, tables.traffic_history)
