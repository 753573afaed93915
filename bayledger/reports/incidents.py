"""Find overlapping incidents to distinguish real congestion from data faults.

A full episode during a RED window indicates congestion. One that occurs while the car park's
counter is stuck does not.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from bayledger.functions import clock
from bayledger.operators import readings
from bayledger.operators.intervals import merge_intervals, overlap_join
from bayledger.reports.collection import find_outages
from bayledger.reports.outlook import find_red_windows
from bayledger.reports.quality import find_stuck_counters
from bayledger.schemas import CAR_PARK_KEYS
from bayledger.workspace import materialise, run_concurrently


def find_full_episodes(parking: DataFrame) -> DataFrame:
    """Find episodes when a car park stayed full, with ``first`` and ``last`` bounds in seconds."""
    retrieved_seconds = clock.to_seconds("retrieved_at")
    slots = (
        readings.get_readings(parking)
        .filter(readings.is_full())
        .groupBy(
            *CAR_PARK_KEYS,
            clock.period_no(retrieved_seconds, readings.EPISODE_MAX_GAP_S).alias(
                "slot"
            ),
        )
        .agg(
            F.min(retrieved_seconds).alias("first"),
            F.max(retrieved_seconds).alias("last"),
        )
    )
    return merge_intervals(slots, CAR_PARK_KEYS, readings.EPISODE_MAX_GAP_S - 1)


def build_incidents(
    captures: DataFrame, parking: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Materialise incidents as ``centre_id, kind, subject, first, last``, with bounds in seconds.

    The kinds are a feed ``outage``, a ``stuck`` counter, a ``full`` episode and a ``red`` window.
    """

    def materialise_incidents(
        df: DataFrame, kind: str, subject: Column | str, *bounds: Column | str
    ) -> DataFrame:
        incidents = df.select("centre_id", lit(kind), subject, *bounds)
        return materialise(
            incidents.toDF("centre_id", "kind", "subject", "first", "last"), kind
        )

    def materialise_outages() -> DataFrame:
        return materialise_incidents(
            find_outages(captures),
            "outage",
            "feed",
            to_seconds("started_at"),
            to_seconds("last_failed_at"),
        )

    to_seconds = clock.to_seconds
    stuck_df = find_stuck_counters(parking)
    full_df = find_full_episodes(parking)
    red_df = find_red_windows(traffic)
    incident_dfs = run_concurrently(
        captures.sparkSession,
        materialise_outages,
        partial(
            materialise_incidents,
            stuck_df,
            "stuck",
            "car_park",
            to_seconds("stuck_from"),
            to_seconds("stuck_to"),
        ),
        partial(materialise_incidents, full_df, "full", "car_park", "first", "last"),
        partial(
            materialise_incidents,
            red_df,
            "red",
            lit("centre"),
            to_seconds("starts_at"),
            to_seconds("ends_at") - 1,
        ),
    )
    return reduce(DataFrame.union, incident_dfs)


def find_overlapping_incidents(incidents: DataFrame) -> DataFrame:
    """Find pairs of incidents at the same centre that overlap and differ in kind or subject.

    Interval bounds are inclusive. Incident ``a`` is the one that sorts first by kind, then subject.
    """

    def get_incident_columns(side: str, suffix: str) -> list[Column]:
        label_cols = [
            col(side)[name].alias(f"{name}_{suffix}") for name in ("kind", "subject")
        ]
        return [
            *label_cols,
            clock.from_seconds(f"{side}.first").alias(f"start_{suffix}"),
        ]

    overlap_start = greatest("left.first", "right.first")
    overlap_end = least("left.last", "right.last")
    return (
        overlap_join(incidents, incidents, ["centre_id"])
        .filter(
            struct("left.kind", "left.subject") < struct("right.kind", "right.subject")
        )
        .select(
            "centre_id",
            *get_incident_columns("left", "a"),
            *get_incident_columns("right", "b"),
            clock.from_seconds(overlap_start).alias("overlap_from"),
            clock.from_seconds(overlap_end).alias("overlap_to"),
            (overlap_end - overlap_start).alias("overlap_s"),
        )
    )
