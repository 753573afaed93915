"""Test interval joins and merging against brute-force reference implementations."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import count, spark_partition_id

from bayledger.operators.intervals import merge_intervals, overlap_join
from bayledger.reports.incidents import find_overlapping_incidents
from tests.builders import collect_sorted_rows
from tests.test_plans import as_if_large, get_executed_plan


def make_intervals_df(spark, rows: list[tuple]):
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, ["key", "first", "last"]))


def random_intervals(
    rng: random.Random, n_rows: int, lengths: list[int]
) -> list[tuple]:
    starts = [
        rng.choice([0, 255, 256, rng.randint(-3000, 3000)]) for _ in range(n_rows)
    ]
    return [
        (rng.choice([1, 1, 2, 3]), start, start + rng.choice(lengths))
        for start in starts
    ]


def test_overlap_join_matches_nested_loop_for_any_interval_length(spark):
    rng = random.Random(0)
    lengths = [0, 0, 1, 14, 15, 16, 255, 256, 4000, 10**15]
    edge_cases = [(1, -(2**63), 2**63 - 1), (1, 2**63 - 1, 2**63 - 1), (1, 5, 4)]
    left, right = (
        random_intervals(rng, n_rows, lengths) + edge_cases for n_rows in (200, 150)
    )
    null_rows = [(None, 0, 9), (1, None, 9), (1, 0, None)]

    joined = overlap_join(
        *(make_intervals_df(spark, side + null_rows) for side in (left, right)), ["key"]
    )

    expected = [
        (a, b)
        for a, b in product(left, right)
        if a[0] == b[0] and max(a, b)[1] <= min(a[2], b[2])
    ]
    assert collect_sorted_rows(joined, "left", "right") == sorted(expected)
    assert not re.search("CartesianProduct|NestedLoopJoin", get_executed_plan(joined))


def test_overlap_join_splits_skewed_key_with_long_interval_across_tasks(spark):
    short_intervals = spark.range(30_000).selectExpr(
        "0L AS key", "3 * id AS first", "3 * id + 1 AS last"
    )
    with as_if_large(spark, n_partitions=16):
        joined = overlap_join(
            make_intervals_df(spark, [(0, -1, 10**12)]), short_intervals, ["key"]
        )
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_intervals_in_small_files_are_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "intervals")
    spark.range(500).selectExpr(
        "id AS key", "0L AS first", "200L AS last"
    ).write.parquet(path)
    joined = overlap_join(spark.read.parquet(path), spark.read.parquet(path), ["key"])
    assert len(joined.collect()) == 500
    assert "Broadcast" not in get_executed_plan(joined)


def test_merge_intervals_matches_sweep_line_reference(spark):
    rows = random_intervals(random.Random(1), 3000, [0, 0, 1, 2, 30])
    expected = []
    for key, first, last in sorted(rows):
        if expected and expected[-1][0] == key and first - expected[-1][2] <= 7:
            _, first, prev_last, n_rows = expected.pop()
            expected.append((key, first, max(prev_last, last), n_rows + 1))
        else:
            expected.append((key, first, last, 1))
    assert (
        collect_sorted_rows(
            merge_intervals(
                make_intervals_df(spark, rows), ["key"], 7, count("*").alias("n")
            )
        )
        == expected
    )


def test_incident_overlaps_include_shared_endpoints_and_exclude_same_series(spark):
    rows = [
        (1, "stuck", "A", 0, 100),
        (1, "full", "A", 100, 200),
        (1, "red", "centre", 201, 300),
        *[(1, "outage", "parking", 300, 300)] * 2,
        (2, "full", "B", 0, 300),
    ]
    schema = "centre_id BIGINT, kind STRING, subject STRING, first BIGINT, last BIGINT"
    overlaps = find_overlapping_incidents(
        spark.createDataFrame(rows, schema).coalesce(1)
    )
    assert collect_sorted_rows(overlaps, "kind_a", "kind_b", "overlap_s") == [
        ("full", "stuck", 0),
        *[("outage", "red", 0)] * 2,
    ]
