"""Skew-resistant window operations for series that may be too large for a single task.

A plain window sends a whole series to one task. These operators split each series into buckets,
which are ranges of its sort order such as days or minutes. Windows run within a bucket, and only a
constant number of rows per bucket is merged across bucket boundaries, so results stay exact.

Key columns must not be null, and ``bucket`` must be non-decreasing in ``position``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    nullif,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from bayledger.functions import clock
from bayledger.workspace import materialise


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    max_gap_s: int,
    shuffle: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``time_col`` and ``value_cols``.

    It is null unless that row is at most ``max_gap_s`` seconds earlier. Rows are bucketed by day,
    and those near the end of a day are replicated into the next, so the table is read and shuffled
    once. ``time_col`` is in seconds and must be unique within a series.

    ``shuffle``, if given, takes the DataFrame and the name of its day column and performs that
    shuffle. It may also deduplicate rows, in which case ``time_col`` need only be unique afterwards.
    """
    row_time = col(time_col)
    row_day = clock.period_no(row_time, clock.DAY)
    target_days = sequence(row_day, clock.period_no(row_time + max_gap_s, clock.DAY))
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    previous = col("previous")
    by_day = df.withColumn("_day", explode(target_days))
    if shuffle is not None:
        by_day = shuffle(by_day, "_day")
    return (
        by_day.withColumn(
            "previous", lag(struct(time_col, *value_cols)).over(day_window)
        )
        .filter(col("_day") == row_day)
        .withColumn(
            "previous", when(row_time - previous[time_col] <= max_gap_s, previous)
        )
        .drop("_day")
    )


def with_running_extremes(
    df: DataFrame, keys: Sequence[str], bucket: Column, position: str, value: str
) -> DataFrame:
    """Add ``before``, the max ``value`` of preceding rows, and ``after``, the min of following rows.

    Null values are ignored. If ``value`` is a struct whose first field is the position, these are
    the nearest values on either side, giving a backward and forward as-of join. ``position`` must
    be unique within a series. ``df`` is read twice.
    """
    df = df.withColumn("_bucket", bucket)
    series_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    cross_bucket_extremes = df.groupBy(*keys, "_bucket").agg(
        F.max(F.max(value)).over(series_window.orderBy("_bucket")).alias("before"),
        F.min(F.min(value)).over(series_window.orderBy(desc("_bucket"))).alias("after"),
    )
    bucket_window = series_window.partitionBy(*keys, "_bucket")
    max_before = F.max(value).over(bucket_window.orderBy(position))
    min_after = F.min(value).over(bucket_window.orderBy(desc(position)))
    return (
        df.join(cross_bucket_extremes, [*keys, "_bucket"])
        .withColumns(
            {
                "before": greatest("before", max_before),
                "after": least("after", min_after),
            }
        )
        .drop("_bucket")
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], bucket: Column, position: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each series. ``df`` is read twice."""
    df = df.withColumn("_bucket", bucket)
    running_count = F.sum(count("*")).over(Window.partitionBy(*keys).orderBy("_bucket"))
    offsets = df.groupBy(*keys, "_bucket").agg(
        (running_count - count("*")).alias("_offset")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(position)
    return (
        df.join(offsets, [*keys, "_bucket"])
        .withColumn(output_col, col("_offset") + row_number().over(bucket_window))
        .drop("_bucket", "_offset")
    )


def collapse_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    state: Sequence[str],
    *,
    bucket: Column | None = None,
    max_gap: int | None = None,
    sums: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal ``state`` into one row per segment (gaps and islands).

    Returns the keys, the state, the ``first`` and ``last`` position, the ``next`` position in the
    series, ``n_rows`` and the totals of ``sums``. With ``max_gap``, a larger gap between numeric
    positions also ends a segment. ``keep`` is a predicate on the result columns, applied as soon as
    a segment is known to be complete. Positions must be unique within a series.

    Pass a ``bucket`` if its size is bounded. Otherwise the data is range-partitioned into buckets
    of equal size, which costs an extra pass. The result includes each segment's starting ``bucket``.
    """
    keep = lit(True) if keep is None else keep

    def merge_segments(
        segments: DataFrame, partition_key: Column, can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, "_lane").orderBy("first")
        extends_previous = can_merge & (
            lag(struct(*state)).over(window) == struct(*state)
        )
        if max_gap is not None:
            extends_previous &= col("first") - lag("last").over(window) <= max_gap
        return (
            segments.withColumn("_lane", partition_key)
            .withColumns(
                {
                    "_starts": when(extends_previous, 0).otherwise(1),
                    "next": coalesce("next", lead("first").over(window)),
                }
            )
            .withColumn("_no", F.sum("_starts").over(window))
            .groupBy(*keys, "_lane", "_no", *state)
            .agg(
                F.min("bucket").alias("bucket"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                max_by("next", "last").alias("next"),
                *[F.sum(name).alias(name) for name in ("n_rows", *sums)],
            )
        )

    columns = [*keys, *state, *sums, position.alias("first")]
    if bucket is None:
        df = _with_range_buckets(df.select(columns), *keys, "first")
    else:
        df = df.select(*columns, bucket.alias("bucket"))
    first = col("first")
    row_segments = df.withColumns(
        {"last": first, "next": nullif(first, first), "n_rows": lit(1)}
    )

    # Only a bucket's first and last segments can cross a bucket boundary. Those share one window
    # partition per series, while the complete interior segments stay partitioned by bucket.
    is_first_in_bucket = col("_no") == 1
    is_boundary = is_first_in_bucket | col("next").isNull()
    segments = merge_segments(row_segments, col("bucket"), can_merge=lit(True)).filter(
        is_boundary | keep
    )
    merged = merge_segments(
        segments, when(~is_boundary, col("bucket")), can_merge=is_first_in_bucket
    )
    return merged.filter(keep).drop("_lane", "_no")


def _with_range_buckets(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add ``bucket``, the row's range partition id.

    The input is materialised first, because range partitioning reads it an extra time to sample it.
    """
    partitioned = materialise(df, "series").repartitionByRange(*sort_cols)
    return partitioned.withColumn("bucket", spark_partition_id())
