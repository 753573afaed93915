"""Exact top-k inner product search that prunes candidates using a table of pivot distances.

Based on Micó, Oncina and Vidal's LAESA (1994). Every vector's distance to each pivot is stored. By
the triangle inequality, the largest difference between a query's and a candidate's pivot distances
is a lower bound on their distance. Combined with their norms, this gives an upper bound on their
inner product. Candidates are scored in descending order of that bound until none can reach the
k-th best score.

Candidates are never shuffled. They are stored in blocks clustered by nearest pivot, and queries
are broadcast in batches of bounded size. Each task keeps a running top-k per query across blocks,
so an entire block is skipped when its min/max distances rule it out.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    col,
    count,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bayledger.functions.binding import with_column_once
from bayledger.llm.arrays import parent_indices, to_list_array, to_padded_matrix
from bayledger.llm.tasks import BroadcastModel
from bayledger.workspace import freeing_shuffles, materialise, create_scratch_dir

_INITIAL_CANDIDATE_COUNT = 64
_QUERY_BATCH_BYTES = 64 << 20
_EMPTY_RESULT = (np.empty(0, np.int64),) * 2
# Replaces any score below the int64 range. This is only an error if it ends up in a query's top k.
_SCORE_SENTINEL = -(2**63)
_OVERFLOW_MESSAGE = "two vectors are too long for their score to fit in 64 bits"
_RESULT_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
# Conservative margin for float32 rounding error in a bound, relative to the squared magnitudes.
_ROUNDING_TOLERANCE = 1e-6


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id, vector``, quantising each ``embedding`` component to ``floor(scale * x)``.

    Rows with a null id, a null embedding or a null or non-finite component are dropped.
    """
    embedding = col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null component makes the whole predicate null.
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(embedding, lambda x: floor(x * scale)).alias("vector"),
    )


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = vectors - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = _euclidean_distances(sample, pivots[0])
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _euclidean_distances(sample, pivots[-1])
        )
    return np.array(pivots)


def _store_with_distances(
    vectors: DataFrame, pivots: np.ndarray, label: str
) -> DataFrame:
    """Materialise the vectors with their pivot ``distances``, sorting each file by nearest pivot."""

    @arrow_udf("ARRAY<DOUBLE>")
    def compute_pivot_distances(vector_array: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vector_array, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(pivots, [(0, 0), (0, matrix.shape[1] - pivots.shape[1])])
        distances = np.column_stack(
            [_euclidean_distances(matrix, pivot) for pivot in padded_pivots]
        )
        return to_list_array(distances.ravel(), np.full(len(matrix), len(pivots)))

    min_distance = array_min(F.slice("distances", 2, len(pivots)))
    distances_df = with_column_once(
        vectors.select("vec_id", "vector"),
        "distances",
        compute_pivot_distances("vector"),
    )
    sorted_df = distances_df.sortWithinPartitions(
        array_position("distances", min_distance), min_distance
    )
    return materialise(sorted_df, label)


class CandidateBlock:
    """A block of int64 vectors and their pivot distances. ``n_scored`` counts computed scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors_as = cache(vectors.astype)
        self._by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self._gaps = np.empty_like(self._by_pivot)
        self._squares = distances[:, 0] ** 2
        self._lows = distances.min(axis=0)
        self._highs = distances.max(axis=0)
        self.n_scored = 0

    def top(
        self,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        so_far: tuple[np.ndarray, np.ndarray] = _EMPTY_RESULT,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge this block into the running top ``k`` in ``so_far`` and return the ids and scores.

        Candidates with ``excluded_id`` are skipped. Ties are broken by lowest id.
        """
        ids, scores = so_far
        threshold = scores[-1] if len(scores) == k else -math.inf
        tolerance = _ROUNDING_TOLERANCE * (self._highs.max() + distances.max()) ** 2

        def score_upper_bound(
            squared_norms: np.ndarray, min_distance: np.ndarray
        ) -> np.ndarray:
            return (distances[0] ** 2 + squared_norms - min_distance**2) / 2 + tolerance

        min_block_distance = np.maximum(
            self._lows - distances, distances - self._highs
        ).max(initial=0)
        if score_upper_bound(self._highs[0] ** 2, min_block_distance) < threshold:
            return so_far
        diffs = np.subtract(
            self._by_pivot, distances.astype(np.float32)[:, None], out=self._gaps
        )
        upper_bounds = score_upper_bound(
            self._squares, np.abs(diffs, out=diffs).max(axis=0).astype(float)
        )
        pending = np.flatnonzero(
            (upper_bounds >= threshold) & (self._ids != excluded_id)
        )
        pending = pending[np.argsort(-upper_bounds[pending])]

        vectors = self._vectors_as(_select_exact_dtype(self._highs[0] * distances[0]))[
            :, : len(vector)
        ]
        vector = vector[: vectors.shape[1]].astype(vectors.dtype)
        batch_size = max(k, _INITIAL_CANDIDATE_COUNT)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_scores = _to_int64(
                np.einsum("ij,j->i", vectors.take(batch, 0), vector)
            )
            self.n_scored += len(batch)
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            pending = pending[upper_bounds[pending] >= scores[-1]]
            batch_size *= 2
        return ids, scores


@dataclass(frozen=True)
class PivotTable:
    """Search index holding the pivots and a materialised table of vectors with pivot distances."""

    pivots: np.ndarray
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_own: bool = True,
        query_block: int = 65_536,
        candidate_block: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

        ``queries`` must be in the format returned by ``quantise``. With ``exclude_own``, candidates
        with the same id as the query are skipped. Ties are broken by lowest ``vec_id``, and all
        candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded.
        Duplicate candidate rows are ranked separately, query rows are deduplicated, and the result
        is empty if either input is. The search fails only if a score in the result overflows
        64 bits.
        """
        spark = queries.sparkSession
        queries = queries.select("vec_id", "vector").distinct()
        queries = _store_with_distances(queries, self.pivots, "queries")
        n_queries, width = queries.agg(
            count("*"), zeroifnull(F.max(size("vector")))
        ).first()
        max_batch_rows = max(
            1, _QUERY_BATCH_BYTES // (8 * (width + len(self.pivots) + 2 * k))
        )
        n_batches = max(1, math.ceil(n_queries / min(query_block, max_batch_rows)))
        batch_id_col = pmod(xxhash64("vec_id", "vector"), lit(n_batches))

        score = col("score")
        output_path = create_scratch_dir(spark, "neighbours")
        rank = row_number().over(
            Window.partitionBy("query").orderBy(score.desc(), "vec_id")
        )
        checked_score = when(score > _SCORE_SENTINEL, score).otherwise(
            raise_error(_OVERFLOW_MESSAGE)
        )
        for batch_id in range(n_batches):
            broadcast_queries = BroadcastModel(
                spark, queries.filter(batch_id_col == batch_id).toArrow()
            )
            search_fn = partial(
                _search_partition, broadcast_queries, k, exclude_own, candidate_block
            )
            top_k_df = (
                self.rows.mapInArrow(search_fn, _RESULT_SCHEMA)
                .withColumn("rank", rank)
                .filter(col("rank") <= k)
                .select("query_id", "rank", "vec_id", checked_score.alias("score"))
            )
            with freeing_shuffles(spark):
                top_k_df.write.parquet(output_path, "append")
            broadcast_queries.release()
        return spark.read.schema(top_k_df.schema).parquet(output_path)


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = 32, sample_size: int = 2048
) -> PivotTable:
    """Index every row of ``vectors``, which must be in the format returned by ``quantise``.

    Pivots are selected from the ``sample_size`` rows with the lowest id hash. The choice of pivots
    affects only how much is pruned, never the results.
    """
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots = _select_farthest_first_pivots(
        to_padded_matrix(sample["vector"]).astype(float), n_pivots
    )
    return PivotTable(pivots, _store_with_distances(vectors, pivots, "pivot-table"))


def _select_exact_dtype(norm_product: float) -> type:
    """Return the fastest dtype that keeps an inner product's partial sums exact for these norms."""
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
    return next(
        (dtype for dtype, limit in limits.items() if norm_product < limit), object
    )


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        if scores.max() >= 2**63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        scores = np.maximum(scores, _SCORE_SENTINEL)
    return scores.astype(np.int64)


def _search_partition(
    shared: BroadcastModel,
    k: int,
    exclude_own: bool,
    block_size: int,
    candidates: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches within one partition of candidates."""

    def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return (
            table["vec_id"].to_numpy(),
            to_padded_matrix(table["vector"]),
            to_padded_matrix(table["distances"]),
        )

    query_ids, vectors, distances = to_numpy_columns(shared.value)
    top_k = [_EMPTY_RESULT] * len(query_ids)
    for batch in candidates:
        for start in range(0, len(batch), block_size):
            block = CandidateBlock(*to_numpy_columns(batch.slice(start, block_size)))
            for i, query_id in enumerate(query_ids):
                excluded_id = query_id if exclude_own else None
                top_k[i] = block.top(vectors[i], distances[i], k, excluded_id, top_k[i])
    if top_k:
        query_indices = parent_indices([len(ids) for ids, _ in top_k])
        columns = [
            query_indices,
            query_ids[query_indices],
            *map(np.concatenate, zip(*top_k)),
        ]
        yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])
