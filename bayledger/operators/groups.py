"""Skew-tolerant joins and group aggregates, for tables where one key may hold much of the data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from bayledger.session import get_shuffle_partitions

# An aggregate function that can be reapplied to its partial results (e.g. min or sum), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def _salt(df: DataFrame, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic salt less than the number of shuffle partitions."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return pmod(xxhash64(*columns), lit(n_partitions)).cast("int")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that a join on its grouping keys can use skew join optimisation.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate that is
    already partitioned by the join keys would skip that shuffle, so this forces one.
    """
    return aggregated.hint("rebalance")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` as a window over ``keys`` would, without sending a whole group to one task."""
    return df.join(
        prepare_for_skew_join(df.groupBy(*keys).agg(*aggregates)), list(keys)
    )


def with_salted_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_specs: Mapping[str, AggregateSpec],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add the group aggregates in ``agg_specs`` to each row, keeping groups that satisfy ``having``.

    Each group is salted across all partitions by the ``spread_by`` columns. Each salt bucket is
    partially aggregated to one row, those rows are combined, and the totals are joined back to the
    buckets. A hot key never lands in a single task, and small groups are not replicated. Rows with
    a null key are dropped. ``df`` is evaluated twice, so it should be a materialised table or a
    cheap view of one.
    """
    salted = df.withColumn("_salt", _salt(df, *spread_by))
    group_window = Window.partitionBy(*keys)
    totals = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items())
        )
        .withColumns(
            {
                name: agg_fn(col(name)).over(group_window)
                for name, (agg_fn, _) in agg_specs.items()
            }
        )
    )
    filtered_totals = totals if having is None else totals.filter(having)
    return salted.join(filtered_totals, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, salting each key of ``df`` across all partitions.

    Each ``lookup`` row is replicated only to the salt buckets in which its key occurs. ``df`` is
    evaluated twice, so it should be a materialised table or a cheap view of one.
    """
    salted = df.withColumn("_salt", _salt(df, *spread_by))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
