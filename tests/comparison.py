"""Helpers for comparing Spark results against DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bayledger.plans.catalogue import expand_sql
from bayledger.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str, **path_overrides: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``, expanding any shared subqueries.

    ``path_overrides`` maps table names to alternative Parquet files.
    """
    paths = {
        name: f"{data_dir}/{name}.parquet" for name in TABLE_SCHEMAS
    } | path_overrides
    with duckdb.connect() as connection:
        for name, path in paths.items():
            connection.read_parquet(path).create_view(name)
        return connection.sql(expand_sql(sql)).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} != {expected_row}"
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-11,
            err_msg=name,
        )
