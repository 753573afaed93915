"""Test inactivity alarms for centres across successive batches, using synthetic runs."""

from datetime import timedelta

import pyarrow as pa
import pytest

from bayledger.streaming import silence
from tests.builders import local_ts, make_capture, collect_sorted_rows, table, utc_ts
from tests.restarts import delete_last_commit

SILENCE_THRESHOLD_S = 75 * 60


def wall_clock(second: int | None):
    return (
        None
        if second is None
        else local_ts("2024-01-01 23:00") + timedelta(seconds=second)
    )


def make_silence_row(centre_id: int, start_s: int, end_s: int | None = None) -> tuple:
    silent_s = None if end_s is None else end_s - start_s
    return (
        centre_id,
        *map(wall_clock, (start_s, start_s + SILENCE_THRESHOLD_S, end_s)),
        silent_s,
    )


@pytest.fixture
def alarms_after(spark, tmp_path):
    """Return a helper that appends (centre, second) arrivals, restarts the stream and reads the view."""

    def process_arrivals(*arrivals: tuple) -> list[tuple]:
        runs = [
            make_capture(
                0,
                centre_id=centre_id,
                landed_at=utc_ts("2024-01-01 13:00") + timedelta(seconds=offset_s),
            )
            for centre_id, offset_s in arrivals
        ]
        table(spark, "captures", runs).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        view = silence.SilentCentres(spark, str(tmp_path / "view"))
        view.update({"captures": str(tmp_path / "inbox")})
        return collect_sorted_rows(view.read())

    return process_arrivals


def test_alarm_fires_without_new_rows_for_centre_and_survives_restarts(
    spark, tmp_path, alarms_after
):
    checkpoint = tmp_path / "view" / "checkpoint"
    assert alarms_after((1, 0.9), (2, 10), (2, SILENCE_THRESHOLD_S + 0.5)) == []
    assert alarms_after(
        (3, SILENCE_THRESHOLD_S + 0.7), (2, SILENCE_THRESHOLD_S + 1)
    ) == [make_silence_row(1, 0)]
    delete_last_commit(checkpoint)

    assert alarms_after(
        *((1, 2 * SILENCE_THRESHOLD_S + 1 + n / 1000) for n in range(500))
    ) == [
        make_silence_row(1, 0, 2 * SILENCE_THRESHOLD_S + 1),
        make_silence_row(3, SILENCE_THRESHOLD_S),
    ]
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 3


def test_out_of_order_arrivals_split_retract_and_add_silence_intervals(alarms_after):
    assert alarms_after((1, 0), (1, 20_000), (2, 14_000)) == [
        make_silence_row(1, 0, 20_000),
        make_silence_row(2, 14_000),
    ]
    assert alarms_after(
        (1, -9000), (1, 0), (1, 6000), (1, 9000), (2, 16_000), (3, 5)
    ) == [
        make_silence_row(1, -9000, 0),
        make_silence_row(1, 0, 6000),
        make_silence_row(1, 9000, 20_000),
        make_silence_row(3, 5),
    ]


def test_frequent_arrivals_are_reduced_to_first_and_last_per_slot():
    seconds = range(2 * SILENCE_THRESHOLD_S)
    slots = [second // SILENCE_THRESHOLD_S for second in seconds]
    batch = pa.record_batch(
        {"centre_id": [1] * len(slots), "slot": slots, "second": seconds}
    )
    bounds = pa.Table.from_batches(silence._extract_slot_bounds([batch]))
    assert sorted(bounds["second"].to_pylist()) == [
        0,
        SILENCE_THRESHOLD_S - 1,
        SILENCE_THRESHOLD_S,
        *[2 * SILENCE_THRESHOLD_S - 1] * 2,
    ]
    assert bounds["sets_clock"].to_pylist().count(True) == 1
