"""Merge and join intervals, given as rows with inclusive bigint bounds ``first`` and ``last``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    log2,
    make_interval,
    sequence,
    session_window,
    struct,
    timestamp_micros,
)

from bayledger.functions.clock import MICROS_PER_SECOND
from bayledger.operators.groups import salted_join

# Bins at each level are 2**4 times as wide as those one level below, up to a width of 2**60.
_LEVEL_BITS, _TOP_LEVEL = 4, 15


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Uses Spark session windows with a dynamic gap of the interval's length plus ``max_gap``. Merging
    in stages gives the same result as merging all at once, so pre-aggregate a hot key with a plain
    aggregation over buckets no wider than ``max_gap``.
    """
    if max_gap < 1:
        raise ValueError("the reach must be at least 1")
    first, last = col("first"), col("last")
    session_gap = make_interval(
        secs=(last - first + max_gap).cast("decimal(18)") / MICROS_PER_SECOND
    )
    return (
        intervals.groupBy(*keys, session_window(timestamp_micros(first), session_gap))
        .agg(F.min(first).alias("first"), F.max(last).alias("last"), *aggregates)
        .drop("session_window")
    )


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join overlapping intervals with equal ``keys``, returning the keys, ``left`` and ``right``.

    Two intervals overlap if and only if the later start lies within the other interval. Intervals
    are therefore exploded into the bins they cover and probed by start points, each of which falls
    in one bin. Each pair matches once in an equi-join, so no deduplication is needed.

    Bins are hierarchical, and each interval uses the widest bin size that does not exceed its
    length. Any interval covers at most 17 bins and is compared only with start points within its
    own length of it. A hot key is spread across its bins, and a hot bin is salted across all tasks.

    Rows with a null key or bound, or with ``last < first``, match nothing. Both sides are evaluated
    several times, so they should be materialised tables or cheap views of them.
    """
    left, right = (
        side.filter(col("first") <= col("last")).select(*keys, struct("*").alias(name))
        for name, side in (("left", left), ("right", right))
    )
    right_starts_in_left = _join_on_contained_start(right, "right", left, "left", keys)
    left_starts_in_right = _join_on_contained_start(left, "left", right, "right", keys)
    return right_starts_in_left.union(
        left_starts_in_right.filter(col("left.first") > col("right.first"))
    )


def _join_on_contained_start(
    probes: DataFrame,
    probe_col: str,
    ranges: DataFrame,
    range_col: str,
    keys: Sequence[str],
) -> DataFrame:
    def bin_index(point: Column) -> Column:
        return call_function("shiftright", point, col("level") * _LEVEL_BITS)

    start = col(f"{probe_col}.first")
    first = col(f"{range_col}.first")
    last = col(f"{range_col}.last")
    level = floor(log2(last.cast("double") - first + 1) / _LEVEL_BITS)
    ranges = ranges.withColumn("level", least(level, lit(_TOP_LEVEL)).cast("int"))
    levels = ranges.agg(collect_set("level")).first()[0]
    range_bins = ranges.withColumn(
        "bin", explode(sequence(bin_index(first), bin_index(last)))
    )
    probe_bins = probes.withColumn("level", explode(lit(levels).cast("array<int>")))
    probe_bins = probe_bins.withColumn("bin", bin_index(start))
    # Force a sort-merge join: Spark would size both sides from the small pre-explode files and broadcast.
    probe_bins = probe_bins.hint("merge")
    range_bins = range_bins.hint("merge")
    return (
        salted_join(
            probe_bins, range_bins, [*keys, "level", "bin"], spread_by=[probe_col]
        )
        .filter(start.between(first, last))
        .select(*keys, "left", "right")
    )
