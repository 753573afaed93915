"""Change point detection for sustained shifts in car park demand.

Spark aggregates the history to one row per car park and day, so each series is bounded by the date
range. Each series is then split into segments of constant demand, and the change points between
them are tested for sustained shifts.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, try_divide

from bayledger.functions import clock
from bayledger.operators.readings import (
    PROFILE_HOURS,
    aggregate_hourly,
    drop_faulty_hours,
)
from bayledger.schemas import CAR_PARK_KEYS

_SHIFTS_SCHEMA = """
    centre_id BIGINT, car_park STRING, shift_date DATE, direction STRING, cause STRING,
    change DOUBLE, fill_change DOUBLE, occupied_before DOUBLE, occupied_after DOUBLE,
    capacity_before DOUBLE, capacity_after DOUBLE, days_before INT, days_after INT"""

# Minimum opening hours with data per day; polling every two hours still meets this.
_MIN_HOURS = 4
# Capacities within this ratio of each other are treated as equal.
_CAPACITY_TOLERANCE_RATIO = 1.03
# Demand levels are fitted on a log-scale grid with one percent spacing.
_LEVEL_GRID_STEP = 0.01
# In units of day-to-day noise: the cap on one outlier day's loss, and the penalty per change point.
_OUTLIER_COST = 4.0
_CHANGE_POINT_PENALTY = 7.0
_MIN_NOISE = 0.02


class _Segment(NamedTuple):
    """Rows ``start`` to ``stop`` (exclusive) of a series, with their median log demand."""

    start: int
    stop: int
    level: float


def detect_demand_shifts(
    parking: DataFrame, min_ratio: float = 1.2, min_days: int = 7
) -> DataFrame:
    """Find the dates from which a car park's demand stayed ``min_ratio`` times higher or lower.

    Change points are located first, on the weekday-adjusted series and with no minimum segment
    length, so a recent change is never backdated. A change point counts as a shift if both levels
    were observed on at least ``min_days`` days and demand never settles halfway back before the
    data ends. Sale days, closures and completed works are not reported, and a car park may have
    multiple shifts.

    ``change`` is the relative change in occupied spaces, and ``fill_change`` the relative change in
    fill. ``cause`` is ``resize`` if capacity moved in the same direction around the same date, and
    ``demand`` otherwise.
    """

    def detect_group_shifts(daily: pd.DataFrame) -> pd.DataFrame:
        daily = daily.sort_values("day", ignore_index=True)
        shifts = _find_sustained_shifts(
            _fit_segments(daily), math.log(min_ratio), min_days
        )
        return pd.DataFrame(
            filter(
                None, (_build_shift_row(daily, *shift, min_days) for shift in shifts)
            )
        )

    return (
        _compute_daily_demand(parking)
        .groupBy(*CAR_PARK_KEYS)
        .applyInPandas(detect_group_shifts, _SHIFTS_SCHEMA)
    )


def _fit_segments(daily: pd.DataFrame) -> list[_Segment]:
    """Segment the series by alternately fitting weekday effects and a piecewise-constant level."""
    log_demand = np.log1p(daily["demand"])
    weekday = daily["day"] % 7
    levels = log_demand.rolling(7, center=True, min_periods=1).median()
    for _ in range(3):
        weekday_effects = (log_demand - levels).groupby(weekday).median()
        deseasonalised = (
            log_demand - weekday.map(weekday_effects - weekday_effects.mean())
        ).to_numpy()
        levels = _fit_piecewise_levels(deseasonalised)
    boundaries = [0, *(np.flatnonzero(np.diff(levels)) + 1), len(daily)]
    return [
        _Segment(a, b, np.median(deseasonalised[a:b]))
        for a, b in zip(boundaries, boundaries[1:])
    ]


def _fit_piecewise_levels(values: np.ndarray) -> np.ndarray:
    """Fit a level per value by dynamic programming, minimising loss plus change point penalties."""
    noise = max(np.median(np.abs(np.diff(values, prepend=values[0]))), _MIN_NOISE)
    grid = np.arange(values.min(), values.max() + _LEVEL_GRID_STEP, _LEVEL_GRID_STEP)
    costs, backpointers = np.zeros(len(grid)), []
    for value in values:
        switch_cost = costs.min() + _CHANGE_POINT_PENALTY
        backpointers.append(
            np.where(costs <= switch_cost, np.arange(len(grid)), costs.argmin())
        )
        loss = np.minimum(np.abs(grid - value) / noise, _OUTLIER_COST)
        costs = np.minimum(costs, switch_cost) + loss
    path = [costs.argmin()]
    for predecessors in backpointers[:0:-1]:
        path.append(predecessors[path[-1]])
    return grid[path[::-1]]


def _find_sustained_shifts(
    segments: list[_Segment], min_log_change: float, min_days: int
) -> Iterator[tuple[_Segment, _Segment]]:
    """Yield the latest baseline segment and the new segment for each sustained shift.

    The new level must also differ from the longest segment since the last shift; otherwise the
    recovery from a shallow dip would be reported as a shift.
    """
    stable_segments = [
        segment for segment in segments if segment.stop - segment.start >= min_days
    ]
    baseline_segments = stable_segments[:1]
    for i, segment in enumerate(stable_segments):
        latest, longest = baseline_segments[-1], max(
            baseline_segments, key=lambda s: s.stop - s.start
        )
        log_change = segment.level - latest.level
        deltas = [
            later.level - latest.level for later in [*stable_segments[i:], segments[-1]]
        ]
        if abs(log_change) < min_log_change:
            baseline_segments.append(segment)
        elif all(
            delta / log_change > 0.5
            for delta in [*deltas, segment.level - longest.level]
        ):
            yield latest, segment
            baseline_segments = [segment]


def _build_shift_row(
    daily: pd.DataFrame, old: _Segment, new: _Segment, min_days: int
) -> dict | None:
    """Build the output row for a shift, or return None for a too-recent or reverted resize."""
    log_change, start = new.level - old.level, new.start
    capacity = (
        daily["capacity"]
        .rolling(3, center=True)
        .median()
        .fillna(daily["capacity"])
        .to_numpy()
    )
    is_same_direction = np.diff(np.log(capacity)) * np.sign(log_change) > math.log(
        _CAPACITY_TOLERANCE_RATIO
    )
    resize_indices = [
        i for i in np.flatnonzero(is_same_direction) + 1 if abs(i - start) <= min_days
    ]
    # Capacity is noise-free, so it dates a resize more accurately than occupancy does.
    start = min(resize_indices, key=lambda i: abs(i - new.start), default=start)
    capacity_before = capacity[start - 1 if resize_indices else old.stop - 1]
    capacity_after = capacity[start]
    log_capacity_change = math.log(capacity_after / capacity_before)
    if resize_indices and (
        len(daily) - start < min_days
        or math.log(capacity[-1] / capacity_before) / log_capacity_change < 0.5
    ):
        return None
    return {
        **{key: daily[key][0] for key in CAR_PARK_KEYS},
        "shift_date": pd.Timestamp(daily["day"][start], unit="D").date(),
        "direction": "up" if log_change > 0 else "down",
        "cause": "resize" if resize_indices else "demand",
        "change": math.expm1(log_change),
        "fill_change": math.expm1(log_change - log_capacity_change),
        "occupied_before": math.expm1(old.level),
        "occupied_after": math.expm1(new.level),
        "capacity_before": capacity_before,
        "capacity_after": capacity_after,
        "days_before": old.stop - old.start,
        "days_after": new.stop - start,
    }


def _compute_daily_demand(parking: DataFrame) -> DataFrame:
    """Compute capacity and mean occupied spaces during opening hours per car park and ``day``.

    Demand is adjusted for missing hours using each hour's typical share of daily demand.
    """
    hour = clock.hour_of_day("hour_no")
    avg_occupied = avg("mean_occupied")
    weight = try_divide(
        avg_occupied.over(Window.partitionBy(*CAR_PARK_KEYS, hour)),
        avg_occupied.over(Window.partitionBy(*CAR_PARK_KEYS)),
    )
    return (
        drop_faulty_hours(aggregate_hourly(parking))
        .where(hour.between(PROFILE_HOURS[0], PROFILE_HOURS[-1]))
        .withColumn("weight", weight)
        .groupBy(
            *CAR_PARK_KEYS, clock.period_no("hour_no", 24).cast("int").alias("day")
        )
        .agg(
            try_divide(F.sum("mean_occupied"), F.sum("weight")).alias("demand"),
            median("mean_capacity").alias("capacity"),
            count("*").alias("n_hours"),
        )
        .where((col("n_hours") >= _MIN_HOURS) & col("demand").isNotNull())
    )
