"""Compute the skyline (Pareto front) of each group over multiple criteria."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    floor,
    sort_array,
    struct,
    when,
)

from bayledger.functions.binding import let
from bayledger.operators.groups import salted_join


def compute_skyline(
    df: DataFrame, keys: Sequence[str], criteria: Sequence[str], cell_size: int
) -> DataFrame:
    """Return the rows that are not dominated by another row in their group.

    A row dominates another if it is lower in at least one criterion and higher in none. Tied rows
    are kept or dropped together. Rows with a null key or criterion are excluded.

    The criteria must be integers and are binned into a grid of ``cell_size``. A cell is pruned
    without comparing its points if a non-empty cell is lower in every criterion. Each remaining
    cell computes a local skyline, and only those are merged. Task memory is bounded by the grid,
    not the row count. ``df`` is evaluated several times, so it should be a materialised table.
    """

    def compare_all(compare: Callable, left: Column, right: Column) -> Column:
        return reduce(and_, (compare(left[name], right[name]) for name in criteria))

    def pareto_front(distinct_points: Column) -> Column:
        """Scan in sorted order, where a point need only be checked against the front so far."""

        def add_point(acc: Column, point: Column) -> Column:
            is_dominated = exists(acc, lambda other: compare_all(le, other, point))
            return when(is_dominated, acc).otherwise(array_append(acc, point))

        return let(
            sort_array(distinct_points),
            lambda arr: aggregate(arr, F.slice(arr, 1, 0), add_point),
        )

    def prune_cells(cells: Column, front: Column) -> Column:
        return F.filter(
            cells,
            lambda cell: ~exists(front, lambda other: compare_all(lt, other, cell)),
        )

    cell_coords = [floor(col(name) / cell_size).alias(name) for name in criteria]
    binned_df = df.dropna(subset=list(criteria)).withColumns(
        {"_point": struct(*criteria), "_cell": struct(*cell_coords)}
    )
    cells, points = col("_cells"), col("_points")
    candidate_cells = (
        binned_df.groupBy(*keys)
        .agg(collect_set("_cell").alias("_cells"))
        .select(
            *keys,
            explode(
                let(pareto_front(cells), lambda front: prune_cells(cells, front))
            ).alias("_cell")
        )
    )
    skyline_df = (
        binned_df.groupBy(*keys, "_cell")
        .agg(collect_set("_point").alias("_points"))
        .join(candidate_cells, [*keys, "_cell"])
        .groupBy(*keys)
        .agg(flatten(collect_list(pareto_front(points))).alias("_points"))
        .select(*keys, explode(pareto_front(points)).alias("_point"))
    )
    return salted_join(binned_df, skyline_df, [*keys, "_point"], df.columns).select(
        *df.columns
    )
