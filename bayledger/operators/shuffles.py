"""Shuffle a full history once, minimising shuffle bytes and keeping task size stable as it grows.

A history has few duplicates. Map-side aggregation would hold a whole split in memory, remove almost
nothing, and scatter the rows of a run, which compress well when adjacent.
"""

import math
import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    rint,
    shiftleft,
    shiftright,
    struct,
    when,
)

ROWS_PER_TASK = 750_000
ROWS_PER_SPLIT = 2_000_000

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_min_partitions_lock = threading.Lock()

# A centre is skewed if it has more than 1 / _SKEW_SHARE_DIVISOR of all rows.
_SKEW_SHARE_DIVISOR = 100

_HOUR_BITS, _LABEL_BITS = 5, 3

type Step = Callable[[DataFrame], DataFrame]


class CategoricalColumn(NamedTuple):
    """A low-cardinality column that nearly always holds one of up to seven ``usual`` literals."""

    name: str
    usual: Sequence[Column]


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Return the shuffle task count for ``df``, based on row count as file size is a poor proxy.

    Also adjusts the session's scan splits to match; see :func:`configure_shuffle`.
    """
    return configure_shuffle(df.sparkSession, df.count())


def aggregate_by_centre(
    df: DataFrame,
    periods: Sequence[str],
    deduplicate: Step,
    label: CategoricalColumn | None = None,
) -> DataFrame:
    """Return ``deduplicate(df)``, partitioned by ``centre_id`` and the ``periods`` columns.

    Aggregations and windows whose keys include those columns need no further shuffle.
    ``deduplicate`` must be such an aggregation, preserve all columns and be idempotent.
    A skewed centre's duplicates could overload a task, so they are also merged before the shuffle.

    ``df`` is read three times, so it should be a materialised table or a cheap view of one.
    """
    counts = (
        df.groupBy("centre_id")
        .count()
        .rollup("centre_id")
        .agg(F.sum("count").alias("n"))
    )
    top_counts = counts.orderBy(desc("n")).take(_SKEW_SHARE_DIVISOR)
    n_rows = top_counts[0]["n"] if top_counts else 0
    skewed_centres = [
        centre for centre, n in top_counts if n * _SKEW_SHARE_DIVISOR > n_rows
    ]
    is_skewed = col("centre_id").isin(
        [centre for centre in skewed_centres if centre is not None]
    )
    unskewed_df = df.filter(~is_skewed | col("centre_id").isNull())
    combined_df = unskewed_df.unionByName(deduplicate(df.filter(is_skewed)))
    n_tasks = configure_shuffle(df.sparkSession, n_rows)
    shuffled_df = shuffle_packed(
        combined_df,
        lambda packed_df: packed_df.repartition(n_tasks, "centre_id", *periods),
        label,
    )
    return deduplicate(shuffled_df)


def shuffle_packed(
    df: DataFrame, shuffle: Step, label: CategoricalColumn | None = None
) -> DataFrame:
    """Apply ``shuffle`` with ``hour``, ``occupancy`` and ``label`` bit-packed into one long.

    Doubles compress poorly, so occupancy is encoded as integer millionths, after which adjacent
    forecasts differ in only four bytes. Values that would not round-trip exactly are shuffled
    unpacked, as are tables without ``hour`` and ``occupancy``.
    """
    if not {"hour", "occupancy"} <= set(df.columns):
        return shuffle(df)
    hour = col("hour")
    occupancy = col("occupancy")
    packed = col("_packed")
    low_bits = _HOUR_BITS + _LABEL_BITS
    millionths = rint(occupancy * 1e6)
    can_pack = (
        hour.between(0, 23)
        & millionths.between(1, 2**40)
        & (millionths / 1e6 == occupancy)
    )
    encoded = when(can_pack, shiftleft(millionths.cast("bigint"), low_bits) + hour)
    unpacked = {
        "hour": (packed % 2**_HOUR_BITS).cast("int"),
        "occupancy": shiftright(packed, low_bits) / 1e6,
    }
    if label:
        codes = list(zip(range(1, 2**_LABEL_BITS), label.usual, strict=False))
        label_code = coalesce(
            *(when(col(label.name) == value, n) for n, value in codes)
        )
        encoded += shiftleft(label_code, _HOUR_BITS)
        unpacked_code = shiftright(packed, _HOUR_BITS) % 2**_LABEL_BITS
        unpacked[label.name] = coalesce(
            *(when(unpacked_code == n, value) for n, value in codes)
        )
    packed_df = (
        df.withColumn("_packed", encoded)
        .withColumn("_plain", when(packed.isNull(), struct(*unpacked)))
        .drop(*unpacked)
    )
    restored = {
        name: coalesce(value, f"_plain.{name}") for name, value in unpacked.items()
    }
    return shuffle(packed_df).withColumns(restored).select(*df.columns)


def configure_shuffle(spark: SparkSession, n_rows: int) -> int:
    """Size scan splits for a shuffle of ``n_rows`` and return the number of reduce tasks.

    With more than 200 reducers, a map task buffers all its rows, and spilled data is written twice.
    A default 128 MB split can contain 80 million forecasts, so the session's minimum split count is
    raised as needed. It is never lowered or restored, because the plan is executed lazily.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = math.ceil(n_rows / ROWS_PER_SPLIT)
    with _min_partitions_lock:
        if n_splits > int(spark.conf.get(_MIN_PARTITIONS_KEY, None) or n_cores):
            spark.conf.set(_MIN_PARTITIONS_KEY, n_splits)
    return max(math.ceil(n_rows / ROWS_PER_TASK), n_cores)
