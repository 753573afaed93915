"""Find the exact frequent items (heavy hitters) in each group without counting every item."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
)

from bayledger.functions.numbers import row_hash
from bayledger.session import get_shuffle_partitions
from bayledger.workspace import materialise

_MAX_CANDIDATES = 1_000_000


def find_frequent_candidates(
    df: DataFrame, keys: Sequence[str], item_cols: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return each group's ``n_total`` and ``candidates``, a superset of its frequent items' hashes.

    Each task builds Misra-Gries style sketches, which are merged in two stages. With 16 counters
    per potentially frequent item, the count error is less than a quarter of the threshold. A
    frequent item is therefore never dropped, and fewer than ``2 * inverse_support`` items can rank
    above it.
    """
    n_counters = 16 * inverse_support
    n_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    sketch = call_function(
        "approx_top_k_accumulate", row_hash(*item_cols), lit(n_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(n_counters)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("summary"), lit(2 * inverse_support)
    )
    return (
        df.withColumn("_lane", spark_partition_id() % n_buckets)
        .groupBy(*keys, "_lane")
        .agg(count("*").alias("n_total"), sketch.alias("summary"))
        .groupBy(*keys)
        .agg(F.sum("n_total").alias("n_total"), merged_sketch.alias("summary"))
        .select(*keys, "n_total", top_k["item"].alias("candidates"))
    )


def find_frequent_items(
    df: DataFrame,
    keys: Sequence[str],
    item_cols: Sequence[str],
    inverse_support: int,
    *aggregates: Column,
) -> DataFrame:
    """Find the ``item_cols`` values that occur in at least ``1 / inverse_support`` of a group's rows.

    Returns the keys, the item, its exact ``n_rows``, its ``aggregates`` and its group's ``n_total``.
    A second pass over ``df`` counts only the candidates from the first pass, or all items if there
    are too many groups to broadcast the candidates. Rows with a null key are dropped.
    """
    groups = materialise(
        find_frequent_candidates(df, keys, item_cols, inverse_support), "candidates"
    )
    candidates = groups.select(*keys, explode("candidates").alias("_item"))
    if candidates.count() <= _MAX_CANDIDATES:
        hashed = df.withColumn("_item", row_hash(*item_cols))
        df = hashed.join(broadcast(candidates), [*keys, "_item"], "left_semi")
    return (
        df.groupBy(*keys, *item_cols)
        .agg(count("*").alias("n_rows"), *aggregates)
        .join(groups.drop("candidates"), list(keys))
        .filter(col("n_rows") * inverse_support >= col("n_total"))
    )
