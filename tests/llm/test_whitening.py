"""Test whitening against LAPACK and exact-arithmetic reference results."""

import math

import numpy as np
import pytest

from bayledger.llm import queries
from bayledger.llm.moments import Moments
from bayledger.llm.qdwh import eigenpairs, polar_factor
from bayledger.llm.whitening import (
    fit_whitening,
    identity_error,
    filter_valid_vectors,
    whiten,
)
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    inject_task_failures,
    get_executed_plan,
    add_conflicting_columns,
)

SPECTRA = {
    "one": [3.0],
    "even": np.linspace(-1, 1, 41),
    "graded": 10.0 ** -np.arange(0, 18, 0.5),
    "repeated": [5.0] * 10 + [2.0] * 11 + [0.0] * 10,
    "almost equal": 1 + 1e-14 * np.arange(30),
    "one outlier": [1e150] + [1e140] * 20,
    "all zero": [0.0] * 4,
}


def make_embeddings_df(spark, rows: list[tuple], element_type: str = "DOUBLE"):
    return add_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(30, 30))
    left, _, right = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), left @ right, atol=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_for_edge_case_spectra(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    size = len(spectrum)
    tolerance = 2e-13 * np.abs(spectrum).max()
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q
    matrix = rotation * spectrum @ rotation.T

    values, vectors = eigenpairs((matrix + matrix.T) / 2)

    np.testing.assert_allclose(values, spectrum, rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)


def test_eigenpairs_handles_shift_equal_to_eigenvalue():
    rng = np.random.default_rng(2)
    for size in rng.integers(2, 7, 300):
        base = rng.integers(-1, 2, (size, size))
        matrix = (base + base.T).astype(float)
        values, vectors = eigenpairs(matrix)
        np.testing.assert_allclose(vectors * values @ vectors.T, matrix, atol=1e-13)


def test_moments_merge_exactly_with_large_offset():
    base_rows = np.random.default_rng(3).integers(-9, 10, (500, 4))
    rows = base_rows + 2**60
    merged = Moments.of(rows[:1]) + Moments.of(rows[1:1]) + Moments.of(rows[1:])

    sums = rows.astype(object).sum(axis=0)
    assert (merged.n, merged.sums) == (500, tuple(sums))
    np.testing.assert_allclose(
        merged.covariance, np.cov(base_rows.T, bias=True), rtol=1e-12
    )
    exact = ((500 * rows.astype(object) - sums) ** 2).sum(axis=1)
    assert merged.scaled_deviations(rows).to_pylist() == exact.tolist()
    assert merged.scaled_deviations(rows[:1] + 2**23).to_pylist() == [None]


def test_whitened_vectors_have_identity_covariance_despite_task_failures(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 12)) + 1e6
    points[::3] = points[0]
    vectors_df = filter_valid_vectors(
        make_embeddings_df(spark, list(enumerate(points.tolist())))
    )

    whitened_df = whiten(
        vectors_df, fit_whitening(inject_task_failures(vectors_df), n_components=5)
    )

    actual = np.array(
        [row[1] for row in collect_sorted_rows(whitened_df, "vec_id", "whitened")]
    )
    variances, components = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :-6:-1
    ]
    np.testing.assert_allclose(
        actual * np.sign(actual[1] * expected[1]), expected, atol=1e-7
    )
    assert identity_error(whitened_df) < 1e-9
    assert "Exchange" not in get_executed_plan(whitened_df)


def test_handles_malformed_vectors_and_zero_variance_components(spark):
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [math.nan]), (8, [-math.inf])]
    rows = [(1, [2.0, 0.0, 0.0]), (1, [2.0]), (2, []), (None, [0.0, 0.0])]
    vectors_df = filter_valid_vectors(
        make_embeddings_df(spark, rows + invalid_rows, "FLOAT")
    )
    model = fit_whitening(vectors_df)

    assert model.explained.tolist() == [1]
    expected = [(None, [-1]), (1, [1]), (1, [1]), (2, [-1])]
    assert (
        collect_sorted_rows(whiten(vectors_df, model), "vec_id", "whitened") == expected
    )
    higher_dim_df = filter_valid_vectors(
        make_embeddings_df(spark, [(9, [4, 7, 7, 7])], "INT")
    )
    assert collect_sorted_rows(whiten(higher_dim_df, model), "whitened") == [([3],)]


def test_whitens_components_with_equal_variance(spark):
    corners = [(0, [1, 1]), (1, [1, -1]), (2, [-1, 1]), (3, [-1, -1])]
    vectors_df = filter_valid_vectors(make_embeddings_df(spark, corners, "INT"))
    model = fit_whitening(vectors_df)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(vectors_df, model)) < 1e-14


@pytest.mark.parametrize(
    ("rows", "n_results"),
    [([], 0), ([(1, [0.5, 0.25])] * 3, 0), ([(1, [3e38]), (2, [-3e38])], 2)],
    ids=["no rows", "copies", "huge"],
)
def test_query_handles_degenerate_tables(spark, tmp_path, rows, n_results):
    make_embeddings_df(spark, rows, "FLOAT").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert (
        collect_sorted_rows(result_df, "deviation", "explained")
        == [(None, 1)] * n_results
    )
    assert dict(result_df.dtypes)["explained"] == "double"


def test_whitened_sample_embeddings_match_lapack(spark, data_dir):
    rows = collect_sorted_rows(
        queries.read(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    x = (
        np.floor(64 * np.array([vector for _, vector in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled = len(x) * x - x.sum(axis=0)
    variances, components = np.linalg.eigh(
        (scaled / len(x)).T @ (scaled / len(x)) / len(x)
    )
    expected = (scaled / len(x) @ components / np.sqrt(variances))[:, :-33:-1]

    actual = queries.whitened_embeddings(spark, data_dir).toPandas()

    pivoted = actual.pivot(index="vec_id", columns="component")
    whitened = pivoted["whitened"].to_numpy()
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        pivoted["explained"].iloc[0], variances[:-33:-1] / variances.sum()
    )
    assert pivoted["deviation"][32].tolist() == (scaled**2).sum(axis=1).tolist()
    assert set(actual.n) == {len(x)} and actual.identity_error.max() < 1e-12
