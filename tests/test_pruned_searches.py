"""Test the iceberg cube, skyline and frequent items operators against brute-force results."""

import random
from collections import Counter
from operator import le

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bayledger.functions.numbers import floor_percent
from bayledger.operators import frequent
from bayledger.operators.cubes import iceberg_cube
from bayledger.operators.skyline import compute_skyline
from bayledger.reports import failures, visits
from tests.builders import (
    local_ts,
    make_capture,
    parse_date,
    parking_body,
    collect_sorted_rows,
    table,
    traffic_body,
)


def make_df(spark, rows: list[tuple], column_names: str):
    return spark.createDataFrame(
        pa.table([*map(list, zip(*rows))], column_names.split())
    )


@pytest.mark.parametrize("min_support", [0, 12, 10**6])
def test_iceberg_cube_matches_filtered_full_cube(spark, min_support):
    rng = random.Random(0)
    rows = [
        [int(rng.expovariate(1 / mean)) for mean in (8, 3, 1, 1)] for _ in range(2000)
    ]
    df = make_df(spark, rows, "a b c n").withColumn("all", lit(1))

    result = iceberg_cube(df, ["a", "b", "c"], ["n", "all"], "n", min_support)

    full_cube = df.cube("a", "b", "c").agg(
        F.sum("n").alias("n"), F.sum("all").alias("all")
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        full_cube.filter(col("n") >= min_support)
    )


def test_hot_spot_attempts_include_successes_and_other_failures(spark):
    bodies = [None] * 5 + ["{"] * 4 + [parking_body()]
    runs = [
        make_capture(i, parking_body=body, traffic_body=traffic_body())
        for i, body in enumerate(bodies)
    ]

    result = collect_sorted_rows(
        failures.find_failure_hot_spots(table(spark, "captures", runs))
    )

    assert len(result) == 2**5
    assert result[0] == (None, None, None, None, None, 9, 20, 0.45)
    assert result[-1] == (1, "other", 0, "parking", "fetch_failed", 5, 10, 0.5)


@pytest.mark.parametrize("cell_size", [1, 4, 1000])
def test_skyline_matches_pairwise_comparison_including_ties(spark, cell_size):
    rng, points = random.Random(1), []
    for _ in range(900):
        group = rng.randrange(3)
        x = rng.randint(-9, 9)
        y = rng.randint(-9, 9)
        points.append((group, x, y, (group - 1) * (x + y) + rng.randrange(4)))
    df = make_df(
        spark, [*points, (None, -99, -99, -99), (0, None, -99, -99)], "key x y z"
    )

    def is_dominated(point: tuple) -> bool:
        return any(
            other[0] == point[0] and other != point and all(map(le, other, point))
            for other in points
        )

    expected = sorted(point for point in points if not is_dominated(point))
    assert len(set(expected)) < len(expected) < len(points)
    assert (
        collect_sorted_rows(compute_skyline(df, ["key"], ["x", "y", "z"], cell_size))
        == expected
    )


def test_visit_metrics_round_down_and_use_lower_median(spark):
    mondays = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-15"]
    occupied = {
        "A": [29, 57, 58, 90],
        "B": [60] * 4,
        "C": [61] * 4,
        "D": [1] * 4,
        "E": [1, 1],
    }
    parking = [
        (1, local_ts(f"{day} 09:0{minute}"), letter, count, 100 - count, None, None)
        for letter, counts in occupied.items()
        for minute, (day, count) in enumerate(zip(mondays, counts))
    ]
    levels = zip(mondays, ["RED", "RED", None])
    traffic = [
        (1, local_ts("2024-01-01"), parse_date(day), 9, 0.5, level)
        for day, level in levels
    ]

    result = visits.find_pareto_optimal_visits(
        table(spark, "parking_history", parking),
        table(spark, "traffic_history", traffic),
    )

    assert collect_sorted_rows(result) == [
        (1, 1, "A", 9, 57, 61, 66),
        (1, 1, "B", 9, 60, 0, 66),
    ]
    assert spark.range(1).select(floor_percent(lit(2**63 - 1), lit(1))).first()[0] == 99


@pytest.mark.parametrize("max_candidates", [0, 1000])
def test_finds_items_at_threshold_when_cardinality_exceeds_summary_size(
    spark, monkeypatch, max_candidates
):
    monkeypatch.setattr(frequent, "_MAX_CANDIDATES", max_candidates)
    items = [0] * 20_000 + [*range(1, 11)] * 1200 + [*range(11, 21)] * 1199
    items += range(100, 100 + 60_000 - len(items))
    random.Random(2).shuffle(items)
    df = make_df(spark, [("big", item) for item in items] + [("small", 77)], "key item")

    result = frequent.find_frequent_items(df, ["key"], ["item"], 50)

    expected = [
        ("big", i, n, 60_000) for i, n in sorted(Counter(items).items()) if n >= 1200
    ]
    assert (
        collect_sorted_rows(result) == [*expected, ("small", 77, 1, 1)]
        and len(expected) == 11
    )
    summaries = frequent.find_frequent_candidates(df, ["key"], ["item"], 50).collect()
    assert max(len(row.candidates) for row in summaries) <= 100


def test_frequent_responses_match_exactly_and_shuffle_only_digests(spark):
    bodies = ["", "", "é", "é", "é", "É", "é ", None]
    runs = [
        make_capture(i, centre_id=i % 2, parking_body=body)
        for i, body in enumerate(bodies)
    ]

    result = failures.find_frequent_responses(table(spark, "captures", runs))

    assert [row[:6] for row in collect_sorted_rows(result)] == [
        ("parking", 0, 0, 2, 2, 2 / 7),
        ("parking", 2, 2, 2, 2, 2 / 7),
    ]
    assert "body" not in result._jdf.queryExecution().executedPlan().toString()
