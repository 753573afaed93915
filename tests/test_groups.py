"""Test salted aggregations and joins on skewed data where one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from bayledger.operators.groups import salted_join, with_salted_totals
from tests.test_plans import as_if_large


@pytest.fixture
def rows(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_rows_per_task(result) -> int:
    return result.groupby("task").size().max()


def test_salted_totals_are_correct_and_spread_hot_key_across_tasks(spark, rows):
    aggregations = {"last": (F.max, col("id")), "n": (F.sum, lit(1))}
    with as_if_large(spark):
        duplicates_df = with_salted_totals(
            rows, ["key"], aggregations, ["id"], having=col("n") > 1
        )
        result = duplicates_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(0, 30_000, 3))
    assert set(zip(result["last"], result.n)) == {(29_997, 10_000)}
    assert max_rows_per_task(result) < 2_000


@pytest.mark.parametrize(("how", "n_rows"), [("inner", 10_002), ("left", 30_000)])
def test_salted_join_preserves_join_semantics(spark, rows, how, n_rows):
    lookup_df = spark.range(3).selectExpr("id AS key", "id + 1 AS value")
    with as_if_large(spark):
        joined_df = salted_join(rows, lookup_df, ["key"], ["id"], how)
        result = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == n_rows
    assert result.value.sum() == 10_000 + 2 + 3
    assert max_rows_per_task(result) < 2_000
