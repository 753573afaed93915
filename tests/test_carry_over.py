"""Test Theta sketch estimates for forecast values against exact set counts."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from bayledger.plans.forecasts import forecast_carry_over
from bayledger.reports import summaries
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql

COUNT_COLUMNS = ["n_kept", "n_new", "n_gone"]


def test_estimate_error_is_within_three_percent_of_union_size(spark, folder):
    join_keys = ["centre_id", "from_date", "to_date"]
    exact = run_sql(folder, "FROM {{carried_values}}").to_pandas()
    estimated = forecast_carry_over(spark, folder).toPandas()

    joined = exact.merge(
        estimated, on=join_keys, suffixes=("", "_found"), validate="1:1"
    )
    assert len(joined) == len(exact) == len(estimated) > 0 and list(estimated) == list(
        exact
    )
    for name in COUNT_COLUMNS:
        assert (
            abs(joined[f"{name}_found"] - joined[name])
            <= 0.03 * joined[COUNT_COLUMNS].sum(axis=1)
        ).all()


def test_partial_sketches_of_high_cardinality_sets_merge_accurately(spark):
    def make_forecasts_df(day: int, start: int, stop: int):
        return spark.range(start, stop).selectExpr(
            "1L AS centre_id",
            f"TIMESTAMP_NTZ '2024-01-0{day} 12:00:00' AS retrieved_at",
            "CAST(NULL AS DATE) AS datestamp",
            "0 AS hour",
            "id / 1e6 AS occupancy",
            "'RED' AS alert_level",
        )

    on_time_df = make_forecasts_df(1, 0, 600_000).union(
        make_forecasts_df(7, 200_000, 800_000)
    )
    late_df = make_forecasts_df(7, 700_000, 1_000_000).union(make_forecasts_df(8, 0, 1))
    sketches_df = summaries.build_daily_theta_sketches(on_time_df).union(
        summaries.build_daily_theta_sketches(late_df)
    )

    actual = collect_sorted_rows(
        summaries.estimate_carry_over(sketches_df.cache()).where("centre_id = 1"),
        *COUNT_COLUMNS,
    )

    expected = [(0, 1, 800_000), (400_000, 400_000, 200_000)]
    np.testing.assert_allclose(actual, expected, atol=0.02 * 800_000)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 132_000
