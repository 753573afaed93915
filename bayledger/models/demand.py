"""Demand models: a daily demand index and hour-of-day seasonality.

Both algorithms are inherently sequential, so they run in NumPy, one centre or car park per group.
They take only hourly means as input, so a centre has at most 144 rows per day regardless of the
polling frequency.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions import clock
from bayledger.operators.readings import aggregate_hourly
from bayledger.schemas import CAR_PARK_KEYS


def compute_daily_index(parking: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Compute each date's demand relative to the centre average, adjusting for missing hours.

    Occupied spaces are modelled as the level of a slot (a car park and hour of day) times the
    index of the date. The two factors are estimated by iterative proportional fitting.
    """
    cells = aggregate_hourly(parking).select(
        "centre_id",
        clock.hour_index_to_date("hour_no").alias("run_date"),
        (F.ascii("car_park") * 24 + clock.hour_of_day("hour_no")).alias("slot"),
        "mean_occupied",
    )
    return cells.groupBy("centre_id").applyInArrow(
        lambda group: _fit_centre_index(group, n_iterations),
        "centre_id BIGINT, run_date DATE, n_cells BIGINT, demand_index DOUBLE",
    )


def fit_seasonal_smoothing(
    parking: DataFrame, level_rate: float = 0.05, seasonal_rate: float = 0.3
) -> DataFrame:
    """Estimate each car park's fill by hour of day using seasonal exponential smoothing."""
    hourly = aggregate_hourly(parking).select(*CAR_PARK_KEYS, "hour_no", "mean_fill")
    return hourly.groupBy(*CAR_PARK_KEYS).applyInArrow(
        lambda group: _smooth_car_park_fill(group, level_rate, seasonal_rate),
        "centre_id BIGINT, car_park STRING, hour INT, n_updates BIGINT, expected_fill DOUBLE",
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    zeros = np.zeros_like(numerators)
    return np.divide(numerators, denominators, out=zeros, where=denominators != 0)


def _fit_centre_index(cells: pa.Table, n_iterations: int) -> pa.Table:
    dates, date_codes = np.unique(cells["run_date"].to_numpy(), return_inverse=True)
    slot_codes = np.unique(cells["slot"].to_numpy(), return_inverse=True)[1]
    sum_by_date = partial(np.bincount, date_codes)
    sum_by_slot = partial(np.bincount, slot_codes)
    occupied = cells["mean_occupied"].to_numpy()
    demand_index = np.ones(len(dates))
    for _ in range(n_iterations):
        slot_levels = _safe_divide(
            sum_by_slot(occupied), sum_by_slot(demand_index[date_codes])
        )
        demand_index = _safe_divide(
            sum_by_date(occupied), sum_by_date(slot_levels[slot_codes])
        )
    return pa.table(
        {
            "centre_id": pa.repeat(cells["centre_id"][0], len(dates)),
            "run_date": dates,
            "n_cells": sum_by_date(),
            "demand_index": _safe_divide(demand_index, demand_index.mean()),
        }
    )


def _smooth_car_park_fill(
    hourly: pa.Table, level_rate: float, seasonal_rate: float
) -> pa.Table:
    hourly = hourly.sort_by("hour_no")
    hours_of_day = hourly["hour_no"].to_numpy() % 24
    fills = hourly["mean_fill"].to_numpy().tolist()
    level, seasonal = fills[0], [0.0] * 24
    for hour, fill in zip(hours_of_day.tolist(), fills):
        error = fill - level - seasonal[hour]
        level += level_rate * error
        seasonal[hour] += seasonal_rate * error
    observed_hours, n_updates = np.unique(hours_of_day, return_counts=True)
    return pa.table(
        {
            **{
                key: pa.repeat(hourly[key][0], len(observed_hours))
                for key in CAR_PARK_KEYS
            },
            "hour": observed_hours.astype("int32"),
            "n_updates": n_updates,
            "expected_fill": np.clip(level + np.array(seasonal)[observed_hours], 0, 1),
        }
    )
