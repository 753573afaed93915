"""Plans that build each live view by replaying stored tables through its streaming query."""

from pyspark.sql import DataFrame, SparkSession

from bayledger.sources.tables import TableReader
from bayledger.streaming import car_parks, collection, forecasts
from bayledger.streaming.bursts import PollingBursts
from bayledger.streaming.replay import replay
from bayledger.streaming.silence import SilentCentres
from bayledger.streaming.view import LiveView
from bayledger.workspace import create_scratch_dir


def stream_availability_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of available spaces in each public car park."""
    return _replay_stream(spark, data_dir, car_parks.AvailabilityBoard)


def stream_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw captures into hourly occupancy metrics per car park."""
    return _replay_stream(spark, data_dir, car_parks.HourlyOccupancy)


def stream_full_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes during which a car park stayed full."""
    return _replay_stream(spark, data_dir, car_parks.FullEpisodes)


def stream_run_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs to one per centre and half hour."""
    return _replay_stream(spark, data_dir, collection.KeptRuns)


def stream_fetch_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hour windows in which at least half of a centre's fetches failed."""
    return _replay_stream(spark, data_dir, collection.FetchAlarms)


def stream_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late runs that arrived after a run more than an hour newer."""
    return _replay_stream(spark, data_dir, collection.LateRuns)


def stream_silent_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alarms for centres with no runs received for 75 minutes."""
    return _replay_stream(spark, data_dir, SilentCentres)


def stream_polling_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts in which a centre was polled repeatedly within 15 minutes."""
    return _replay_stream(spark, data_dir, PollingBursts)


def latest_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming forecasts and return the latest one for each hour."""
    return _replay_stream(spark, data_dir, forecasts.CurrentForecast)


def stream_red_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice, active or withdrawn, for each date with a RED forecast."""
    return _replay_stream(spark, data_dir, forecasts.RedNotices)


def stream_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which actual occupancy was well above the forecast."""
    return _replay_stream(spark, data_dir, forecasts.ForecastMisses)


def _replay_stream(
    spark: SparkSession, data_dir: str, view_type: type[LiveView]
) -> DataFrame:
    """Replay stored tables through a view, restarting from the checkpoint between batches."""
    tables = TableReader(spark, data_dir)
    work_dir = create_scratch_dir(spark, "live-view")
    lookups = {name: tables.read(name) for name in view_type.lookups}
    view = view_type(spark, f"{work_dir}/view", **lookups)
    for input_dirs in replay(
        {name: tables.read(name) for name in view.streams}, f"{work_dir}/inbox"
    ):
        view.update(input_dirs)
    return view.read()
