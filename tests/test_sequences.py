"""Test that bucketed sequence operators match a plain Python loop regardless of bucket width."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, floor

from bayledger.operators import sequences
from tests.builders import collect_sorted_rows

BUCKET_WIDTHS = [1, 7, 1000]


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, int | None]]]:
    rng = random.Random(4)
    return {
        key: [
            (p, rng.choice([1, 1, 1, 1, 2, None]))
            for p in sorted(rng.sample(range(-90, 90), n))
        ]
        for key, n in enumerate([1, 12, 150])
    }


@pytest.fixture(scope="module")
def frame(spark, series):
    rows = [(key, *row) for key, items in series.items() for row in items]
    return spark.createDataFrame(rows, "key INT, position BIGINT, value INT")


def position_bucket(width: int):
    return floor(col("position") / width)


@pytest.mark.parametrize("width", [*BUCKET_WIDTHS, None])
@pytest.mark.parametrize("max_gap", [None, 2])
def test_collapse_consecutive_rows(frame, series, width, max_gap):
    expected = []
    for key, items in series.items():
        groups = []
        for position, value in items:
            within_gap = groups and (
                max_gap is None or position - groups[-1][-1][0] <= max_gap
            )
            if not (within_gap and groups[-1][-1][1] == value):
                groups.append([])
            groups[-1].append((position, value))
        for group, next_group in itertools.zip_longest(groups, groups[1:]):
            if len(group) != 2:
                next_position = next_group[0][0] if next_group else None
                expected.append(
                    (key, group[0][0], group[-1][0], next_position, len(group))
                )

    result = sequences.collapse_consecutive_rows(
        frame,
        ["key"],
        col("position"),
        ["value"],
        bucket=None if width is None else position_bucket(width),
        max_gap=max_gap,
        keep=col("n_rows") != 2,
    )
    assert (
        collect_sorted_rows(result, "key", "first", "last", "next", "n_rows")
        == expected
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_extremes_and_row_numbers(frame, series, width):
    expected = [
        (
            key,
            i + 1,
            max((p * v for p, v in items[:i] if v), default=None),
            min((p * v for p, v in items[i + 1 :] if v), default=None),
        )
        for key, items in series.items()
        for i in range(len(items))
    ]
    df = frame.withColumn("value", col("position") * col("value"))
    df = sequences.with_running_extremes(
        df, ["key"], position_bucket(width), "position", "value"
    )
    df = sequences.with_row_number(df, "n", ["key"], position_bucket(width), "position")
    assert collect_sorted_rows(df, "key", "n", "before", "after") == expected


@pytest.mark.parametrize("within_hours", [1, 3, 60])
def test_previous_rows_are_found_across_midnight(frame, series, within_hours):
    expected = [
        (
            key,
            current,
            (
                previous
                if previous is not None and current - previous <= within_hours
                else None
            ),
        )
        for key, items in series.items()
        for previous, current in itertools.pairwise(
            [None, *(position for position, _ in items)]
        )
    ]
    df = frame.withColumn("second", col("position") * 3600)
    result = sequences.with_previous_row(
        df, ["key"], "second", ["position"], within_hours * 3600
    )
    result = result.withColumn("before", col("previous.position"))
    assert collect_sorted_rows(result, "key", "position", "before") == expected
