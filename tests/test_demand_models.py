"""Test demand models using reference implementations, injected shifts and censored demand."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, least

from bayledger.functions import clock
from bayledger.models.demand import compute_daily_index
from bayledger.models.shifts import detect_demand_shifts
from bayledger.models.unmet import estimate_unmet_demand
from bayledger.operators.readings import FULL_THRESHOLD, aggregate_hourly
from bayledger.plans import estimates
from bayledger.sources.tables import TableReader
from tests.builders import local_ts, parse_date, collect_sorted_rows, table
from tests.comparison import run_sql


def load_hourly_data(folder: str) -> pd.DataFrame:
    return run_sql(folder, "SELECT * FROM {{hourly}} ORDER BY hour_start").to_pandas()


def test_daily_index_matches_ten_iterations_of_proportional_fitting(spark, folder):
    def compute_group_ratio(
        cells: pd.DataFrame, keys: list[str], divisor: str
    ) -> pd.Series:
        sums = cells.groupby(keys)[["mean_occupied", divisor]].transform("sum")
        return (sums.mean_occupied / sums[divisor]).where(sums[divisor] != 0, 0.0)

    cells = load_hourly_data(folder)
    cells = cells.assign(
        day=cells.hour_start.dt.date, hour=cells.hour_start.dt.hour, factor=1.0
    )
    for _ in range(10):
        cells["level"] = compute_group_ratio(
            cells, ["centre_id", "car_park", "hour"], "factor"
        )
        cells["factor"] = compute_group_ratio(cells, ["centre_id", "day"], "level")
    daily_factors = cells.groupby(["centre_id", "day"]).factor
    expected = daily_factors.first() / daily_factors.first().groupby(
        "centre_id"
    ).transform("mean")

    actual = collect_sorted_rows(estimates.daily_demand_index(spark, folder))

    assert [row[:3] for row in actual] == [
        (*key, n) for key, n in daily_factors.size().items()
    ]
    np.testing.assert_allclose([row[3] for row in actual], expected, rtol=1e-9)


def test_daily_index_is_zero_for_always_empty_centre(spark):
    history_df = table(
        spark, "parking_history", [(1, local_ts("2024-01-01"), "A", 0, 9, None, None)]
    )
    assert collect_sorted_rows(compute_daily_index(history_df)) == [
        (1, parse_date("2024-01-01"), 1, 0.0)
    ]


def test_seasonal_smoothing_matches_reference_recurrence(spark, folder):
    expected = []
    for key, hours in load_hourly_data(folder).groupby(["centre_id", "car_park"]):
        level = hours.mean_fill.iloc[0]
        offsets = defaultdict(float)
        for hour, fill in zip(hours.hour_start.dt.hour, hours.mean_fill):
            error = fill - level - offsets[hour]
            level, offsets[hour] = level + 0.05 * error, offsets[hour] + 0.3 * error
        for hour, n in sorted(Counter(hours.hour_start.dt.hour).items()):
            expected.append(
                (*key, hour, n, pytest.approx(min(max(level + offsets[hour], 0), 1)))
            )
    assert collect_sorted_rows(estimates.seasonal_smoothing(spark, folder)) == expected


def make_history_df(spark, scenarios: list, n_days: int = 42):
    """Build a synthetic parking history with one car park per scenario.

    Each scenario maps a day index to (demand multiplier, capacity). A multiplier of None
    simulates a stuck occupancy count.
    """
    rng = random.Random(9)
    rows = [(0, local_ts("2024-02-01 12:30"), "A", 65535, 1, None, None)]
    for centre, scenario in enumerate(scenarios):
        for day in range(n_days):
            demand, capacity = scenario(day)
            for hour in rng.sample(range(8, 22), 11):
                baseline = (300 if day % 7 >= 5 else 200) * math.sin(
                    (hour - 7) * math.pi / 15
                )
                count = int(baseline * demand * rng.gauss(1, 0.05)) if demand else 450
                time = local_ts("2024-01-01") + timedelta(days=day, hours=hour)
                rows.append((centre, time, "A", count, capacity - count, None, None))
    return table(spark, "parking_history", rows)


def test_detects_only_sustained_demand_shifts(spark):
    scenarios = {
        "steady": lambda day: (1, 700),
        "rises": lambda day: (1.4 if day >= 20 else 1, 700),
        "falls": lambda day: (0.6 if day >= 12 else 1, 700),
        "sale": lambda day: (1.8 if 30 <= day < 34 else 1, 700),
        "works": lambda day: (0.5 if 10 <= day < 28 else 1, 700),
        "works just ended": lambda day: (0.5 if 10 <= day < 39 else 1, 700),
        "frozen": lambda day: (None if day >= 25 else 1, 700),
        "too recent": lambda day: (0.6 if day >= 36 else 1, 700),
    }

    shifts_df = detect_demand_shifts(make_history_df(spark, list(scenarios.values())))

    assert collect_sorted_rows(
        shifts_df, "centre_id", "shift_date", "direction", "change"
    ) == [
        (1, parse_date("2024-01-21"), "up", pytest.approx(0.4, abs=0.03)),
        (2, parse_date("2024-01-13"), "down", pytest.approx(-0.4, abs=0.03)),
    ]


def test_reports_resize_only_when_sustained_with_matching_occupancy_change(spark):
    scenarios = {
        "cars follow": lambda day: (0.6, 420) if day >= 15 else (1, 700),
        "cars stay": lambda day: (1, 420 if day >= 15 else 700),
        "undone": lambda day: (0.7, 490) if 10 <= day < 26 else (1, 700),
        "undone on the last day": lambda day: (
            (0.7, 490) if 10 <= day < 41 else (1, 700)
        ),
        "too recent": lambda day: (0.6, 420) if day >= 37 else (1, 700),
        "busier though smaller": lambda day: (1.4, 600) if day >= 15 else (1, 700),
    }

    shifts_df = detect_demand_shifts(make_history_df(spark, list(scenarios.values())))

    columns = ("centre_id", "shift_date", "cause", "capacity_after", "fill_change")
    assert collect_sorted_rows(shifts_df, *columns) == [
        (0, parse_date("2024-01-16"), "resize", 420, pytest.approx(0, abs=0.03)),
        (5, parse_date("2024-01-16"), "demand", 600, pytest.approx(0.63, abs=0.04)),
    ]


def test_detects_two_shifts_separated_by_temporary_dip(spark):
    def scenario(day: int) -> tuple:
        return (
            1 if day < 20 else 0.9 if 40 <= day < 44 else 1.4 if day < 70 else 2
        ), 900

    shifts_df = detect_demand_shifts(make_history_df(spark, [scenario], n_days=100))
    assert collect_sorted_rows(shifts_df, "shift_date") == [
        (parse_date("2024-01-21"),),
        (parse_date("2024-03-11"),),
    ]


def test_unmet_demand_uses_uncensored_days_with_forecast_fallback(spark):
    def make_day_rows(centre: int, day: str, counts: list[int]) -> list[tuple]:
        times = [local_ts(f"{day} {10 + i}:00") for i in range(len(counts))]
        return [
            (centre, time, "A", n, 100 - n, None, None)
            for time, n in zip(times, counts)
        ]

    parking = [
        *make_day_rows(1, "2024-01-01", [38, 78, 38]),
        *make_day_rows(1, "2024-01-02", [78, 100, 78]),
        *make_day_rows(2, "2024-01-02", [78, 100, 78]),
        *make_day_rows(3, "2024-01-02", [100]),
    ]
    ratios = {10: 0.58, 11: 1.18, 12: 0.58}
    traffic = [
        (2, local_ts("2024-01-01"), parse_date("2024-01-02"), *item, None)
        for item in ratios.items()
    ]

    result_df = estimate_unmet_demand(
        table(spark, "parking_history", parking),
        table(spark, "traffic_history", traffic),
    )

    assert collect_sorted_rows(result_df, "centre_id", "unmet_cars") == [
        (1, pytest.approx(58)),
        (2, pytest.approx(58)),
        (3, 0),
    ]


def test_unmet_demand_recovers_occupancy_censored_by_reduced_capacity(spark, data_dir):
    tables = TableReader(spark, data_dir)
    parking_df = tables.parking_history.where("occupied >= 0 AND vacant >= 0")
    capacity = floor((col("occupied") + col("vacant")) * 0.8)
    occupied = least("occupied", capacity)
    censored_df = parking_df.withColumns(
        {"occupied": occupied, "vacant": capacity - occupied}
    )

    ground_truth = (
        aggregate_hourly(parking_df)
        .withColumn("hour_start", clock.hour_start("hour_no"))
        .toPandas()
    )
    rows = (
        estimate_unmet_demand(censored_df, tables.traffic_history)
        .toPandas()
        .merge(ground_truth)
    )

    assert (rows.unmet_cars >= 0).all()
    # Exclude hours that were also full at the original capacity, as true demand is unknown.
    uncensored = rows[rows.mean_fill < FULL_THRESHOLD]
    true_unmet = uncensored.mean_occupied - uncensored.occupied
    assert (uncensored.unmet_cars - true_unmet).abs().mean() < 0.75 * true_unmet.mean()
    true_unmet = rows.mean_occupied - rows.occupied
    estimated_unmet = (
        rows.estimated_demand.clip(upper=rows.mean_capacity) - rows.occupied
    )
    assert (estimated_unmet - true_unmet).abs().mean() < 0.5 * true_unmet.mean()
