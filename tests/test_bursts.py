"""Test polling burst detection across micro-batches of synthetic capture runs."""

from datetime import timedelta
from itertools import count

import pytest

from bayledger.sources.versioned import WriteId
from bayledger.streaming.bursts import OPEN_SESSION_DATE, PollingBursts
from tests.builders import local_ts, make_capture, collect_sorted_rows, table, utc_ts

DAY, MICROSECOND = 24 * 60, 1 / 60e6


@pytest.fixture
def view(spark, tmp_path) -> PollingBursts:
    return PollingBursts(spark, str(tmp_path))


@pytest.fixture
def bursts_after(spark, view):
    """Return a function that writes a batch of runs and lists bursts as (start, end, run count).

    Input and output times are minute offsets from local midnight on 2024-01-01.
    """
    batch_ids = count()

    def process_batch(*minutes: float) -> list[tuple]:
        times = [
            utc_ts("2023-12-31 14:00") + timedelta(minutes=minute) for minute in minutes
        ]
        runs_df = table(
            spark,
            "captures",
            [make_capture(0) | {"captured_at": time} for time in times],
        )
        view.write_batch(
            view.prepare(runs_df.coalesce(1)), WriteId("stream", next(batch_ids))
        )
        return [
            (
                *(
                    (time - local_ts("2024-01-01")) // timedelta(minutes=1)
                    for time in bounds
                ),
                n_runs,
            )
            for *bounds, n_runs in collect_sorted_rows(
                view.read(), "started_at", "last_run_at", "n_runs"
            )
        ]

    return process_batch


def test_session_gap_has_microsecond_precision_and_duplicate_timestamps_are_counted(
    bursts_after,
):
    assert bursts_after(7, 22, 100, 115 - MICROSECOND, 200, 200) == [
        (100, 114, 2),
        (200, 200, 2),
    ]


def test_late_runs_create_extend_and_merge_bursts_in_affected_partitions_only(
    view, bursts_after
):
    def get_closed_session_files() -> set:
        return {
            file
            for file in view.state().inputFiles()
            if str(OPEN_SESSION_DATE) not in file
        }

    multi_day_runs = range(3 * DAY, 5 * DAY + 1, 10)
    assert bursts_after(
        600, DAY - 15, DAY - 10, DAY + 10, *multi_day_runs, 7 * DAY, 9 * DAY
    ) == [
        (DAY - 15, DAY - 10, 2),
        (3 * DAY, 5 * DAY, len(multi_day_runs)),
    ]
    files_before = get_closed_session_files()

    assert bursts_after(9 * DAY + 1)[-1] == (9 * DAY, 9 * DAY + 1, 2)
    assert get_closed_session_files() == files_before

    assert bursts_after(601, DAY, 3 * DAY - 5)[:-1] == [
        (600, 601, 2),
        (DAY - 15, DAY + 10, 4),
        (3 * DAY - 5, 5 * DAY, len(multi_day_runs) + 1),
    ]
    assert [
        file.split("/")[-2] for file in files_before & get_closed_session_files()
    ] == ["ended_on=2024-01-08"]


def test_compacts_partition_layers_and_keeps_one_session_open(view, bursts_after):
    view.max_layers = 2
    for minute in range(0, 400, 100):
        bursts = bursts_after(minute, minute + 1)
    assert bursts == [(minute, minute + 1, 2) for minute in range(0, 400, 100)]
    assert len(view.state().inputFiles()) == 2
    assert [day for (day,) in collect_sorted_rows(view.state(), "ended_on")].count(
        OPEN_SESSION_DATE
    ) == 1
