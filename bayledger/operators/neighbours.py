"""k-nearest-neighbour search over vectors without an all-pairs comparison.

The space is partitioned into cells with roughly equal point counts. Each point first searches its
own cell to get a search radius, then only the other cells that intersect that radius (based on
Arya et al., "An optimal algorithm for approximate nearest neighbor searching", 1998). Queries and
candidates are equi-joined on cell, and oversized cells are split into blocks to bound the work
per call.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from bayledger.operators.cell_trees import (
    as_matrix,
    assign_child_cells,
    build_tree_levels,
    assign_root_cell,
)
from bayledger.operators.groups import with_group_aggregates
from bayledger.workspace import ScratchSpace


def find_nearest_neighbours(
    points: DataFrame, k: int, slack: float = 1.0, cell_size: int = 512
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in other groups.

    ``points`` must have a unique ``id``, a numeric ``group`` and a ``vector``. Returns ``id``,
    ``rank``, ``peer`` and ``distance``. ``slack`` is the approximation factor: each distance is at
    most ``slack`` times that of the true neighbour of the same rank. Higher values visit fewer cells.
    """
    id_type = points.schema["id"].dataType
    result_schema = (
        StructType().add("id", id_type).add("peer", id_type).add("distance", "double")
    )

    def assign_cells(queries: DataFrame, radius: Column) -> DataFrame:
        for trees in levels:
            queries = scratch.table(
                assign_child_cells(queries, trees, radius, spread_by="id"), "seekers"
            )
        return queries

    def search(queries: DataFrame) -> DataFrame:
        block_pairs = _group_into_blocks(queries, "seekers", cell_size).join(
            candidates, "cell"
        )
        return block_pairs.mapInArrow(partial(_search_blocks, k), result_schema)

    with ScratchSpace(points.sparkSession) as scratch:
        points = scratch.table(
            assign_root_cell(points).withColumn("to_beat", lit(math.inf)), "points"
        )
        levels = build_tree_levels(points, cell_size, scratch)
        assigned = assign_cells(points, lit(0.0))
        candidates = scratch.table(
            _group_into_blocks(
                _limit_duplicate_vectors(assigned, k), "candidates", cell_size
            ),
            "candidates",
        )
        local_top_k = scratch.table(_keep_top_k(search(assigned), k), "near")
        kth_distance = local_top_k.filter(col("rank") == k).select("id", "distance")
        with_radius = (
            assigned.withColumnRenamed("cell", "home")
            .join(kth_distance, "id", "left")
            .withColumn("to_beat", least("to_beat", "distance"))
        )
        probes = assign_cells(
            scratch.table(assign_root_cell(with_radius), "radii"),
            col("to_beat") / slack,
        )
        cross_cell = probes.filter(col("cell") != col("home"))
        return scratch.result(
            _keep_top_k(local_top_k.drop("rank").unionByName(search(cross_cell)), k),
            "neighbours",
        )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "peer"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _limit_duplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep only the first ``k + 1`` groups for each distinct vector.

    No tree split can separate identical vectors, and ``k + 1`` groups are enough for any query.
    """
    group_rank = dense_rank().over(Window.partitionBy("vector").orderBy("group"))
    return (
        points.withColumn("place", group_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _group_into_blocks(points: DataFrame, output_col: str, cell_size: int) -> DataFrame:
    """Hash-bucket each cell's points into arrays of at most about ``2 * cell_size`` elements."""
    n_blocks = ceil(count("*") / (2 * cell_size)).alias("n_blocks")
    return (
        with_group_aggregates(points, ["cell"], n_blocks)
        .groupBy("cell", pmod(xxhash64("id"), "n_blocks"))
        .agg(
            sort_array(collect_list(struct("id", "group", "vector", "to_beat"))).alias(
                output_col
            )
        )
        .select("cell", output_col)
    )


def _search_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, candidates in zip(batch["seekers"], batch["candidates"]):
            yield _search_block(k, queries.values, candidates.values)


def _search_block(
    k: int, queries: pa.StructArray, candidates: pa.StructArray
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates in other groups, within its ``to_beat`` distance."""
    ids, groups, vectors, max_distances = queries.flatten()
    peer_ids, peer_groups, peer_vectors, _ = candidates.flatten()
    # A query q ranks candidates c by |c|^2 - 2 q.c. Recentre first, as this is most precise near the origin.
    origin = as_matrix(peer_vectors)[0]
    query_matrix = as_matrix(vectors) - origin
    peer_matrix = as_matrix(peer_vectors) - origin
    scores = query_matrix @ (-2 * peer_matrix.T)
    scores += (peer_matrix**2).sum(axis=1)
    scores[groups.to_numpy()[:, None] == peer_groups.to_numpy()] = np.inf

    nearest = scores.argpartition(min(k, len(peer_matrix)) - 1, axis=1)[:, :k]
    distances = np.linalg.norm(query_matrix[:, None] - peer_matrix[nearest], axis=2)
    is_other_group = np.isfinite(np.take_along_axis(scores, nearest, axis=1))
    is_match = is_other_group & (distances <= max_distances.to_numpy()[:, None])
    return pa.record_batch(
        {
            "id": ids.take(is_match.nonzero()[0]),
            "peer": peer_ids.take(nearest[is_match]),
            "distance": distances[is_match],
        }
    )
