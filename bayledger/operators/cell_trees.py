"""Partition a vector space into cells of bounded size, for any number of vectors.

Each oversized cell is split by a small k-d tree, which one task fits to a sample of that cell. The
trees are stored as rows, one table per level, and points are assigned to child cells by joining
with them. Levels are added until no cell is oversized. Nothing is collected to the driver.
"""

import math
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    pmod,
    when,
    xxhash64,
)

from bayledger.operators.groups import salted_join, with_salted_totals
from bayledger.workspace import ScratchSpace

# Each level splits a cell into at most 2 ** _TREE_DEPTH children, sampling about _SAMPLE_SIZE vectors.
_TREE_DEPTH = 6
_SAMPLE_SIZE = 2048


class _KDTree(NamedTuple):
    """A full k-d tree over the principal axes. Node ``n`` has children ``2n`` and ``2n+1``."""

    depth: int
    rotation: np.ndarray
    axis: np.ndarray
    #: Each node's lower bound, split value and upper bound along its split axis.
    extent: np.ndarray


def build_tree_levels(
    points: DataFrame, cell_size: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Build one ``cell, tree`` table per level until no cell exceeds ``cell_size`` distinct vectors.

    The root cell is always split, so small and large inputs take the same code path. A cell can
    stay oversized only if its vectors are indistinguishable at floating-point precision.
    """

    def fit_cell_tree(sample: pa.Table) -> pa.Table:
        n_cells = sample["n_vectors"][0].as_py() / cell_size
        depth = min(max(math.ceil(math.log2(n_cells)) + 1, 1), _TREE_DEPTH)
        vectors = as_matrix(sample["vector"].combine_chunks())
        tree = _fit_tree(vectors[np.lexsort(vectors.T)], depth)
        return pa.table(
            {"cell": sample["cell"][:1], "tree": [pickle.dumps(tuple(tree))]}
        )

    levels: list[DataFrame] = []
    n_vectors = col("n_vectors")
    assigned = assign_root_cell(points.select("vector").distinct()).withColumn(
        "n_before", lit(math.inf)
    )
    while True:
        oversized = with_salted_totals(
            scratch.table(assigned, "placed"),
            ["cell"],
            {"n_vectors": (F.sum, lit(1))},
            ["vector"],
        ).filter(
            (n_vectors > (cell_size if levels else 0)) & (n_vectors < col("n_before"))
        )
        oversized = scratch.table(oversized, "crowded")
        if oversized.isEmpty():
            return levels
        sample = oversized.filter(
            pmod(xxhash64("cell", "vector"), n_vectors) < _SAMPLE_SIZE
        )
        trees = sample.groupBy("cell").applyInArrow(
            fit_cell_tree, "cell BIGINT, tree BINARY"
        )
        levels.append(scratch.table(trees, "trees"))
        assigned = assign_child_cells(
            oversized, levels[-1], lit(0.0), spread_by="vector"
        ).select("vector", "cell", n_vectors.cast("double").alias("n_before"))


def assign_root_cell(points: DataFrame) -> DataFrame:
    """Assign ``points`` to the root ``cell``, which covers the whole space."""
    return points.withColumn("cell", lit(0).cast("bigint"))


def assign_child_cells(
    points: DataFrame, trees: DataFrame, radius: Column, spread_by: str
) -> DataFrame:
    """Assign each point to the child cell containing it and to every child closer than ``radius``."""

    @arrow_udf("array<int>")
    def find_leaves(trees: pa.Array, vectors: pa.Array, radii: pa.Array) -> pa.Array:
        return _find_leaves_per_vector(trees, as_matrix(vectors), radii.to_numpy())

    child_cell = when(col("part").isNotNull(), xxhash64("cell", "part"))
    return (
        salted_join(points, trees, ["cell"], [spread_by], "left")
        .withColumn("part", explode_outer(find_leaves("tree", "vector", radius)))
        .withColumn("cell", coalesce(child_cell, "cell"))
        .select(points.columns)
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rotate_vectors(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate vectors without a matrix product, whose rounding can vary from batch to batch."""
    return sum(column[:, None] * row for column, row in zip(vectors.T, rotation))


def _fit_tree(sample: np.ndarray, depth: int) -> _KDTree:
    rotation = np.linalg.eigh(np.atleast_2d(np.cov(sample.T, bias=True))).eigenvectors
    axis = np.zeros(2**depth, int)
    extent = np.zeros((2**depth, 3))
    unbounded = np.full(len(rotation), np.inf)
    stack = [(1, _rotate_vectors(sample, rotation), -unbounded, unbounded)]
    while stack:
        node, node_vectors, low, high = stack.pop()
        if node >= 2**depth:
            continue
        split_axis = axis[node] = node_vectors.var(axis=0).argmax()
        values = np.unique(node_vectors[:, split_axis])
        split_value = values[(len(values) - 1) // 2]
        is_right = node_vectors[:, split_axis] > split_value
        extent[node] = low[split_axis], split_value, high[split_axis]
        axis_mask = np.arange(len(rotation)) == split_axis
        right_vectors = node_vectors[is_right] if is_right.any() else node_vectors
        stack.append(
            (
                2 * node,
                node_vectors[~is_right],
                low,
                np.where(axis_mask, split_value, high),
            )
        )
        stack.append(
            (2 * node + 1, right_vectors, np.where(axis_mask, split_value, low), high)
        )
    return _KDTree(depth, rotation, axis, extent)


def _find_leaves_per_vector(
    trees: pa.Array, vectors: np.ndarray, radii: np.ndarray
) -> pa.Array:
    """Return the leaves within each vector's radius, or an empty list if its tree is null."""
    trees = trees.dictionary_encode()
    tree_ids = trees.indices.fill_null(-1).to_numpy()
    rows = [np.empty(0, int)]
    leaves = [np.empty(0, int)]
    for tree_id, pickled in enumerate(trees.dictionary.to_pylist()):
        indices = np.flatnonzero(tree_ids == tree_id)
        row, leaf = _find_leaves_in_radius(
            _KDTree(*pickle.loads(pickled)), vectors[indices], radii[indices]
        )
        rows.append(indices[row])
        leaves.append(leaf)
    row = np.concatenate(rows)
    leaf = np.concatenate(leaves)
    order = row.argsort()
    offsets = np.searchsorted(row[order], np.arange(len(vectors) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype("int32"), leaf[order].astype("int32")
    )


def _find_leaves_in_radius(
    tree: _KDTree, vectors: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row = np.arange(len(vectors))
    node = np.ones(len(vectors), int)
    rotated = _rotate_vectors(vectors, tree.rotation)
    remaining_sq = radii**2
    for _ in range(tree.depth):
        x = rotated[row, tree.axis[node]]
        low, split_value, high = tree.extent[node].T
        far_remaining_sq = (
            remaining_sq + (x - x.clip(low, high)) ** 2 - (x - split_value) ** 2
        )
        crosses_split = far_remaining_sq > 0
        near_child = 2 * node + (x > split_value)
        row = np.concatenate([row, row[crosses_split]])
        node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
        remaining_sq = np.concatenate([remaining_sq, far_remaining_sq[crosses_split]])
    return row, node
