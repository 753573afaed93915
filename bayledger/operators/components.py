"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is one
aggregation and one join over the edges. The edge count never grows, and long chains shrink
geometrically. A node's neighbours are never collected into a single row or task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from bayledger.operators.groups import with_salted_totals
from bayledger.workspace import ScratchSpace


def find_connected_components(edges: DataFrame, *scope_cols: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` must have the columns ``node`` and ``root``, with ``root < node``, plus any
    ``scope_cols``. Each combination of ``scope_cols`` values is treated as a separate graph.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(
            edges.select(*scope_cols, "node", "root").distinct(), "edges"
        )
        while not _has_converged(edges, scope_cols):
            edges = scratch.table(
                _small_star(_large_star(edges, scope_cols), scope_cols), "edges"
            )
        return scratch.result(edges, "roots")


def _symmetrise_edges(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return edges.union(edges.select(*scope_cols, "root", "node")).toDF(
        *scope_cols, "node", "other"
    )


def _with_min_neighbour(
    edges: DataFrame, scope_cols: Sequence[str], neighbour_col: str
) -> DataFrame:
    agg_specs = {"least": (F.min, col(neighbour_col))}
    return with_salted_totals(
        edges, [*scope_cols, "node"], agg_specs, spread_by=[neighbour_col]
    )


def _has_converged(edges: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every component is a star: any node with a smaller neighbour has degree 1."""
    has_smaller_neighbour = F.min("other") < col("node")
    return (
        _symmetrise_edges(edges, scope_cols)
        .groupBy(*scope_cols, "node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges, scope_cols), scope_cols, "other")
        .filter(col("other") > col("node"))
        .select(
            *scope_cols,
            col("other").alias("node"),
            least("least", "node").alias("root")
        )
        .distinct()
    )


def _small_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    root = col("root")
    min_neighbour = col("least")
    source_node = when(root == min_neighbour, col("node")).otherwise(root)
    return (
        _with_min_neighbour(edges, scope_cols, "root")
        .select(*scope_cols, source_node.alias("node"), min_neighbour.alias("root"))
        .distinct()
    )
