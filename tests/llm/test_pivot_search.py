"""Tests for exact top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from bayledger.llm.pivot_search import CandidateBlock, build_pivot_table, quantise
from tests.builders import collect_sorted_rows
from tests.llm.samples import add_conflicting_columns


def make_vectors_df(spark, rows: list[tuple]):
    embeddings = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    return quantise(add_conflicting_columns(embeddings.coalesce(2)))


def test_handles_ties_duplicates_and_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-3, 4, (600, 5)) * rng.choice([1, 1, 40, 9000], (600, 1))
    points[::3], points[5] = points[0], 0
    vectors = make_vectors_df(spark, list(enumerate((points / 1024).tolist())))

    table = build_pivot_table(vectors, n_pivots=8, sample_size=50)
    result_df = table.search(
        vectors.filter("vec_id % 5 = 0"), 7, query_block=50, candidate_block=250
    )

    expected = []
    for query_id in range(0, 600, 5):
        scores = points @ points[query_id]
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(4)
    centroids = rng.normal(0, 300, (40, 32))
    points = (
        centroids[rng.integers(0, 40, 5000)] + rng.normal(0, 10, (5000, 32))
    ).astype(np.int64)
    pivots = np.vstack([np.zeros(32), points[:31]])
    distances = np.linalg.norm(points[:, None] - pivots, axis=2)
    block = CandidateBlock(np.arange(5000), points, distances)

    for query_id in range(100, 150):
        scores = points @ points[query_id]
        top_ids = np.argsort(-scores, kind="stable")[:10]
        actual_ids, actual_scores = block.top(points[query_id], distances[query_id], 10)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            top_ids.tolist(),
            scores[top_ids].tolist(),
        )
    assert block.n_scored < 0.2 * 50 * 5000


@pytest.mark.parametrize("size", [1400, 3000, 2**24, 2**29])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(spark, size):
    points = np.column_stack([np.full((200, 4), size - 1), np.arange(200) % 37 + 1])
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(200), "vector": points.tolist()})
    )

    result_df = build_pivot_table(vectors).search(vectors.filter("vec_id = 0"))

    scores = points @ points[0]
    top_ids = np.argsort(-scores, kind="stable")[:10]
    assert collect_sorted_rows(result_df) == [
        (0, rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(top_ids, 1)
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 7.0]),
    ]
    vectors = make_vectors_df(spark, valid_rows + invalid_rows)
    table = build_pivot_table(vectors, sample_size=2)

    assert collect_sorted_rows(table.search(vectors.filter("vec_id < 3"))) == [
        (1, 1, 2, 1024 * 512),
        (1, 2, 2, 1024 * 512),
        (1, 3, 3, 0),
        (1, 4, 4, -1024),
        (2, 1, 1, 1024 * 512),
        (2, 2, 3, 0),
        (2, 3, 4, 0),
    ]
    assert table.search(vectors.limit(0)).collect() == []


def test_duplicate_rows_are_ranked_individually(spark):
    vectors = make_vectors_df(
        spark, [(0, [2.0])] * 100 + [(i, [1.0]) for i in range(1, 201)]
    )
    table = build_pivot_table(vectors)

    result_df = table.search(vectors.filter("vec_id = 1"), 101, candidate_block=30)

    assert [
        vec_id for _, vec_id in collect_sorted_rows(result_df, "rank", "vec_id")
    ] == [0] * 100 + [2]


def test_returns_no_rows_without_candidates(spark):
    table = build_pivot_table(make_vectors_df(spark, []))
    assert table.search(make_vectors_df(spark, [(1, [1.0])])).collect() == []


def test_prunes_block_that_cannot_improve_current_top_k():
    points = np.array([[1000, 0], [990, 5], [-1000, 0], [-990, 5]])
    distances = np.linalg.norm(points[:, None] - [[0, 0], [1000, 0]], axis=2)
    ids = np.arange(4).reshape(2, 2)
    near_block, far_block = (
        CandidateBlock(block_ids, points[block_ids], distances[block_ids])
        for block_ids in ids
    )

    top_k = near_block.top(points[0], distances[0], 2)

    assert (
        far_block.top(points[0], distances[0], 2, so_far=top_k) is top_k
        and far_block.n_scored == 0
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    large_component = 3_000_000 * 1024
    vectors = make_vectors_df(spark, [(1, [3e6]), (2, [1.0]), (3, [-4e6]), (4, [2e6])])
    table = build_pivot_table(vectors)
    query_df = vectors.filter("vec_id = 1")

    assert collect_sorted_rows(table.search(query_df, 2)) == [
        (1, 1, 4, large_component**2 * 2 // 3),
        (1, 2, 2, large_component * 1024),
    ]
    for options in ({"k": 3}, {"k": 1, "exclude_own": False}):
        with pytest.raises(Exception, match="too long"):
            table.search(query_df, **options)
