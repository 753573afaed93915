"""Test the physical plan properties that the jobs rely on to scale on a large cluster."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from bayledger.operators import forecasts, parking, regions
from bayledger.operators.groups import with_group_aggregates
from bayledger.operators.readings import get_readings
from bayledger.plans import car_parks
from bayledger.plans import forecasts as forecast_plans
from bayledger.plans.catalogue import get_named_queries
from bayledger.reports import occupancy, region_ids
from bayledger.sources.tables import TableReader

REPORT_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__.rpartition(".")[2] in ("car_parks", "forecasts", "monitoring")
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def as_if_large(spark, n_partitions: int = 64):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, name):
    plan = get_executed_plan(REPORT_QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize("operator", [parking.snapshots, regions.region_maps])
def test_page_html_is_scanned_and_parsed_once_and_never_shuffled(
    spark, data_dir, operator
):
    tables = TableReader(spark, data_dir)
    with as_if_large(spark):
        plan = get_executed_plan(operator(tables.captures, tables.fallback_regions))
    assert plan.count("FileScan") == 2
    assert plan.count("(page_html") == 1 and plan.count("parseJson") <= 1
    assert "page_html" not in plan.partition("Exchange")[0]
    assert "traffic_body" not in plan


def test_run_summary_prunes_page_html_column(spark, data_dir):
    assert "page_html" not in get_executed_plan(
        get_named_queries()["run_summary"](spark, data_dir)
    )


def test_latest_forecast_applies_window_group_limit_before_first_shuffle(
    spark, data_dir
):
    with as_if_large(spark):
        plan = get_executed_plan(forecast_plans.latest_forecast(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    red_hours_plan = get_executed_plan(
        forecast_plans.red_hours_by_date(spark, data_dir)
    )
    assert (
        "EqualTo(alert_level,RED)" in red_hours_plan
        and "occupancy" not in red_hours_plan
    )
    busiest_plan = get_executed_plan(car_parks.busiest_car_parks(spark, data_dir))
    assert "struct<centre_id:bigint,car_park:string,occupied:bigint>" in busiest_plan
    assert "partial_avg" in busiest_plan


def test_deduplication_uses_partial_aggregation_before_first_shuffle(spark, data_dir):
    tables = TableReader(spark, data_dir)
    for result in (
        get_readings(tables.parking_history),
        forecasts.forecasts(tables.traffic_history),
    ):
        assert "partial_max" in get_executed_plan(result).rpartition("Exchange")[2]
        assert "Sort" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "join",
    [
        lambda df: region_ids.filter_by_regions(df, df),
        lambda df: with_group_aggregates(df, ["centre_id"], count("*")),
        lambda df: occupancy.with_car_park_names(
            df,
            df.filter("id < 3").selectExpr(
                "centre_id", "car_park", "'x' AS car_park_name"
            ),
        ),
    ],
)
@pytest.mark.parametrize("n_partitions", [64, 8192])
def test_aqe_splits_skewed_join_key_across_tasks(spark, join, n_partitions):
    skewed_df = spark.range(90_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS centre_id",
        "string(id div 90000) AS car_park",
        "string(id div 90000) AS region_id",
    )
    with as_if_large(spark, n_partitions):
        result = join(skewed_df)
        assert result.toArrow().num_rows == 90_000
        assert "skew=true" in get_executed_plan(result)
