"""Test live views with out-of-order input and recovery from a failure before commit."""

from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import floor, rand

from bayledger.plans.catalogue import load_duckdb_sql
from bayledger.sources.tables import TableReader
from bayledger.sources.versioned import WriteId
from bayledger.streaming import car_parks, collection, forecasts
from bayledger.streaming.bursts import PollingBursts
from bayledger.streaming.silence import SilentCentres
from tests.builders import local_ts, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql
from tests.restarts import delete_last_commit

VIEWS = {
    "stream_availability_board": car_parks.AvailabilityBoard,
    "stream_hourly_occupancy": car_parks.HourlyOccupancy,
    "stream_full_episodes": car_parks.FullEpisodes,
    "stream_run_dedup": collection.KeptRuns,
    "stream_fetch_alarm": collection.FetchAlarms,
    "stream_late_runs": collection.LateRuns,
    "stream_silent_centres": SilentCentres,
    "stream_polling_bursts": PollingBursts,
    "latest_forecast_upsert": forecasts.CurrentForecast,
    "stream_red_notices": forecasts.RedNotices,
    "stream_forecast_misses": forecasts.ForecastMisses,
}


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_regardless_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    tables = TableReader(spark, awkward_dir)
    lookups = {lookup: tables.read(lookup) for lookup in VIEWS[name].lookups}
    view = VIEWS[name](spark, str(tmp_path / "view"), **lookups)
    input_dirs = {stream: str(tmp_path / stream) for stream in view.streams}

    for batch_index in range(3):
        for stream, input_dir in input_dirs.items():
            batch_df = tables.read(stream).filter(
                floor(rand(seed=7) * 3) == batch_index
            )
            batch_df.write.parquet(input_dir, "append")
        view.update(input_dirs)
        if batch_index == 1:
            delete_last_commit(tmp_path / "view" / "checkpoint")
    view.update(input_dirs)

    assert_same_rows(view.read(), run_sql(awkward_dir, load_duckdb_sql()[name]))


def test_late_readings_can_merge_and_shorten_episodes(spark, tmp_path):
    view = car_parks.FullEpisodes(spark, str(tmp_path / "view"))
    start_ts = local_ts("2024-01-01 23:20")
    mid_ts = local_ts("2024-01-01 23:50")
    end_ts = local_ts("2024-01-02 00:20")

    def update_and_collect_episodes(*readings: tuple) -> list[tuple]:
        rows = [(1, ts, "A", *counts, None, None) for ts, *counts in readings]
        table(spark, "parking_history", rows).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        view.update({"parking_history": str(tmp_path / "inbox")})
        return collect_sorted_rows(
            view.read(), "started_at", "last_full_at", "n_readings"
        )

    assert update_and_collect_episodes((start_ts, 99, 1), (end_ts, 99, 1)) == [
        (start_ts, start_ts, 1),
        (end_ts, end_ts, 1),
    ]
    assert update_and_collect_episodes((mid_ts, 99, 1)) == [(start_ts, end_ts, 3)]
    assert update_and_collect_episodes((end_ts, 100, 100)) == [(start_ts, mid_ts, 2)]


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(
    spark, awkward_dir, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    TableReader(spark, awkward_dir).captures.repartition(3).write.parquet(input_dir)
    view = collection.KeptRuns(spark, str(tmp_path / "view"))

    view.update({"captures": input_dir}, max_bytes_per_batch=1)

    assert len(list(tmp_path.glob("view/checkpoint/commits/[0-9]*"))) == 3
    assert_same_rows(
        view.read(), run_sql(awkward_dir, load_duckdb_sql()["stream_run_dedup"])
    )


def count_rows_per_file(folder) -> dict:
    return {file: pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")}


def test_small_late_batch_appends_changes_without_rewriting_files(spark, tmp_path):
    view = car_parks.FullEpisodes(spark, str(tmp_path))
    timestamps = [local_ts("2024-01-01") + timedelta(minutes=30 * i) for i in range(48)]
    initial_rows = [
        (centre, ts, "A", 99, 1, None, None)
        for centre in range(20)
        for ts in timestamps
    ]
    late_rows = [(3, timestamps[20], "A", 100, 100, None, None)]

    view.write_batch(
        view.prepare(table(spark, "parking_history", initial_rows)),
        WriteId("stream", 0),
    )
    before = count_rows_per_file(tmp_path)
    view.write_batch(
        view.prepare(table(spark, "parking_history", late_rows)), WriteId("stream", 1)
    )

    after = count_rows_per_file(tmp_path)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) == 2
    assert collect_sorted_rows(view.read().filter("centre_id = 3"), "n_readings") == [
        (20,),
        (27,),
    ]


def test_span_is_retracted_when_partially_written_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    view = car_parks.FullEpisodes(spark, str(tmp_path))
    view.upsert = replace(view.upsert, max_layers=1)

    def write_readings(batch_id: int, *readings: tuple) -> None:
        rows = [(1, local_ts(ts), "A", *counts, None, None) for ts, *counts in readings]
        batch_df = view.prepare(table(spark, "parking_history", rows))
        view.write_batch(batch_df, WriteId("stream", batch_id))

    def fail(*args: object) -> None:
        raise OSError("made up for the test")

    write_readings(0, ("2024-01-01 09:00", 99, 1), ("2024-01-01 15:00", 5, 95))
    assert sum(count_rows_per_file(tmp_path / "spans").values()) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(view, "spans", SimpleNamespace(apply=fail))
        write_readings(1, ("2024-01-01 09:00", 100, 100))
    write_readings(1, ("2024-01-01 09:00", 100, 100))

    assert view.read().isEmpty()
    assert sum(count_rows_per_file(tmp_path / "state").values()) == 2


def test_availability_board_file_count_does_not_grow_when_upserting_same_keys(
    spark, tmp_path
):
    car_park_names = table(spark, "car_parks", [(1, "A", "North")])
    view = car_parks.AvailabilityBoard(spark, str(tmp_path), car_parks=car_park_names)
    reading = table(
        spark, "parking_history", [(1, local_ts("2024-01-01"), "A", 5, 5, None, None)]
    )
    batch_df = view.prepare(reading).coalesce(1).cache()
    path_counts = []
    for batch_id in range(20):
        view.write_batch(batch_df, WriteId("stream", batch_id))
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert max(path_counts) == path_counts[0]
    assert collect_sorted_rows(view.read(), "car_park_name", "vacant") == [("North", 5)]


def test_upsert_compacts_at_max_layers(spark, tmp_path):
    view = car_parks.FullEpisodes(spark, str(tmp_path))
    upsert = replace(view.upsert, max_layers=2)
    reading = table(
        spark, "parking_history", [(1, local_ts("2024-01-01"), "A", 5, 5, None, None)]
    )
    row_counts = []
    for batch_id in range(5):
        upsert.apply(view.prepare(reading), str(tmp_path), WriteId("stream", batch_id))
        row_counts.append(sum(count_rows_per_file(tmp_path).values()))
    assert row_counts == [1, 2, 1, 2, 1]


def test_upsert_evaluates_each_batch_once(spark, awkward_dir, tmp_path):
    captures = TableReader(spark, awkward_dir).captures
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    view = collection.KeptRuns(spark, str(tmp_path))
    batch_df = view.prepare(captures.mapInArrow(count_rows, captures.schema))
    for batch_id in (0, 1, 1):
        view.write_batch(batch_df, WriteId("stream", batch_id))
    assert rows_read.value == 2 * captures.count()
