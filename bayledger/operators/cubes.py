"""Iceberg cubes: compute only the groups of a data cube that meet a minimum support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    support_col: str,
    min_support: int,
) -> DataFrame:
    """Return the groups of ``df.cube(*dimensions)`` whose ``support_col`` sum is at least ``min_support``.

    All ``measures`` are summed. ``support_col`` must be one of them and must be non-negative.
    Dimensions must not be null, since null marks a rolled-up dimension in the result.

    Based on Beyer and Ramakrishnan's bottom-up computation (BUC, 1999), one dimension per level.
    Each cell is emitted with that dimension rolled up, and also with its value retained if the group
    formed by the dimensions so far meets the minimum support. Otherwise no finer group can meet it,
    so those groups are pruned without being generated.

    Put the highest-cardinality dimension first. Rows are pre-aggregated to cells before any shuffle,
    and a window partition holds at most one cell per combination of the later dimensions.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    cells = df.groupBy(*dimensions).agg(*sum_exprs)
    for level, dimension in enumerate(dimensions, 1):
        has_min_support = (
            F.sum(support_col).over(Window.partitionBy(*dimensions[:level]))
            >= min_support
        )
        grouping_values = array(lit(None), dimension)
        cells = (
            cells.withColumn("_n_ways", when(has_min_support, 2).otherwise(1))
            .withColumn(dimension, explode(F.slice(grouping_values, 1, col("_n_ways"))))
            .groupBy(*dimensions)
            .agg(*sum_exprs)
        )
    return cells.filter(col(support_col) >= min_support)
