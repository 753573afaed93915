"""Queries that fit models to the parking and traffic histories."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.models import alerts, demand, fill, letters, profiles, shifts, unmet
from bayledger.sources.tables import TableReader


def similar_car_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each car park's five nearest neighbours at other centres by fill profile."""
    return profiles.find_similar_car_parks(TableReader(spark, data_dir).parking_history)


def car_park_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all car parks into four clusters by daily fill profile."""
    return profiles.cluster_car_parks(TableReader(spark, data_dir).parking_history)


def daily_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a demand index per centre and date, adjusted for missing hours."""
    return demand.compute_daily_index(TableReader(spark, data_dir).parking_history)


def seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car park's expected fill by hour of day, weighted towards recent days."""
    return demand.fit_seasonal_smoothing(TableReader(spark, data_dir).parking_history)


def demand_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points, the dates of lasting shifts in a car park's baseline demand."""
    return shifts.detect_demand_shifts(TableReader(spark, data_dir).parking_history)


def archive_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lasting demand shifts across the archive and history combined (about six months)."""
    tables = TableReader(spark, data_dir)
    archive = tables.parking_archive
    return shifts.detect_demand_shifts(
        archive.union(tables.parking_history.select(archive.columns))
    )


def unmet_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many more cars would have parked during the hours when a car park was full."""
    tables = TableReader(spark, data_dir)
    return unmet.estimate_unmet_demand(tables.parking_history, tables.traffic_history)


def alert_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each centre's unpublished occupancy thresholds for YELLOW and RED alerts."""
    return alerts.fit_thresholds(TableReader(spark, data_dir).traffic_history)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration of each centre's day-ahead forecast, evaluated on the last week."""
    tables = TableReader(spark, data_dir)
    return alerts.calibrate_forecasts(tables.parking_history, tables.traffic_history)


def next_hour_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each car park's fill one hour ahead, over the last week."""
    return fill.next_hour(TableReader(spark, data_dir).parking_history)


def week_ahead_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each car park's hourly fill for the last week, using only earlier data."""
    return fill.week_ahead(TableReader(spark, data_dir).parking_history)


def full_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a non-full car park fills within an hour, over the last week."""
    return fill.full_risk(TableReader(spark, data_dir).parking_history)


def unknown_letter_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict car park letters from counts, for ``?`` rows and the last week's labelled rows."""
    return letters.predict_letters(TableReader(spark, data_dir).parking_history)
