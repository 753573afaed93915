"""Test the fill models for scoring coverage, accuracy and look-ahead leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from bayledger.models import fill
from bayledger.plans import estimates
from bayledger.sources.tables import TableReader
from tests.builders import local_ts, table
from tests.comparison import assert_same_rows, run_sql

TEST_HOURS_SQL = """
WITH hours AS {{hourly}},
first_test AS (SELECT max(retrieved_at)::DATE - 6 AS day FROM parking_history),
test AS (SELECT * FROM hours WHERE hour_start >= (SELECT day FROM first_test)),
steps AS (
    SELECT test.*, before.mean_fill AS previous_fill, before.is_full AS was_full
    FROM test JOIN hours AS before USING (centre_id, car_park)
    WHERE before.hour_start + INTERVAL 1 HOUR = test.hour_start
)
"""


def mean_absolute_error(rows, column: str) -> float:
    return (rows[column] - rows.actual_fill).abs().mean()


def test_next_hour_outperforms_persistence_baseline(spark, data_dir):
    result_df = estimates.next_hour_fill_model(spark, data_dir)
    sql = """SELECT centre_id, car_park, hour_start, mean_fill AS actual_fill, previous_fill
             FROM steps"""
    assert_same_rows(
        result_df.drop("predicted_fill"), run_sql(data_dir, TEST_HOURS_SQL + sql)
    )
    rows = result_df.toPandas()
    assert rows.predicted_fill.between(0, 1).all()
    assert mean_absolute_error(rows, "predicted_fill") <= 0.7 * mean_absolute_error(
        rows, "previous_fill"
    )


def test_week_ahead_error_is_within_tolerance_of_weekly_mean_baseline(spark, data_dir):
    result_df = estimates.week_ahead_fill_forecast(spark, data_dir)
    sql = """,
    past AS (SELECT * FROM {{readings}} WHERE retrieved_at < (SELECT day FROM first_test))
    SELECT centre_id, car_park, hour_start, mean_fill AS actual_fill,
           coalesce(weekly.fill, daily.fill, overall.fill) AS baseline_fill
    FROM (SELECT *, hour(hour_start) AS h, isodow(hour_start) AS d FROM test)
    JOIN (SELECT centre_id, car_park, avg(fill) AS fill FROM past GROUP BY ALL) AS overall
        USING (centre_id, car_park)
    LEFT JOIN (SELECT centre_id, car_park, hour(retrieved_at) AS h, avg(fill) AS fill
               FROM past GROUP BY ALL) AS daily USING (centre_id, car_park, h)
    LEFT JOIN (SELECT centre_id, car_park, hour(retrieved_at) AS h, isodow(retrieved_at) AS d,
                      avg(fill) AS fill
               FROM past GROUP BY ALL) AS weekly USING (centre_id, car_park, h, d)
    """
    assert_same_rows(
        result_df.drop("predicted_fill"), run_sql(data_dir, TEST_HOURS_SQL + sql)
    )
    rows = result_df.toPandas()
    assert rows.predicted_fill.between(0, 1).all()
    assert mean_absolute_error(rows, "predicted_fill") <= 1.05 * mean_absolute_error(
        rows, "baseline_fill"
    )


def test_full_risk_outperforms_best_constant_baseline(spark, data_dir):
    result_df = estimates.full_risk_model(spark, data_dir)
    sql = """SELECT centre_id, car_park, hour_start, is_full AS became_full
             FROM steps WHERE NOT was_full"""
    assert_same_rows(result_df.drop("risk"), run_sql(data_dir, TEST_HOURS_SQL + sql))
    rows = result_df.toPandas()
    outcome = rows.became_full.astype(float)
    assert rows.risk.between(0, 1).all()
    assert ((rows.risk - outcome) ** 2).mean() <= 0.8 * outcome.var(ddof=0)


@pytest.mark.parametrize(
    ("model", "column", "changed_from", "compared_until"),
    [
        (
            fill.next_hour,
            "predicted_fill",
            "2023-09-29 12:00:00",
            "2023-09-29 12:00:00",
        ),
        (fill.full_risk, "risk", "2023-09-29 12:00:00", "2023-09-29 12:00:00"),
        (
            fill.week_ahead,
            "predicted_fill",
            "2023-09-26 00:00:00",
            "2023-10-03 00:00:00",
        ),
    ],
)
def test_predictions_have_no_lookahead_leakage(
    spark, awkward_dir, model, column, changed_from, compared_until
):
    history_df = TableReader(spark, awkward_dir).parking_history
    is_future = col("retrieved_at") >= lit(changed_from).cast("timestamp_ntz")
    perturbed_df = history_df.withColumn(
        "vacant", col("vacant") * when(is_future, 9).otherwise(1)
    )

    def get_predictions(parking_df):
        rows = (
            model(parking_df)
            .toPandas()
            .sort_values(["centre_id", "car_park", "hour_start"])
        )
        return rows[rows.hour_start <= local_ts(compared_until)][column].to_numpy()

    expected = get_predictions(history_df)
    assert len(expected) > 100
    np.testing.assert_allclose(get_predictions(perturbed_df), expected, atol=1e-6)


def test_models_handle_history_shorter_than_test_week(spark):
    rows = [
        (1, local_ts(f"2024-01-01 {hour}:10:00"), "A", hour, 80, None, None)
        for hour in (10, 11, 12)
    ]
    history_df = table(spark, "parking_history", rows)
    assert all(
        row.predicted_fill == row.previous_fill
        for row in fill.next_hour(history_df).collect()
    )
    assert [row.risk for row in fill.full_risk(history_df).collect()] == [0.0, 0.0]
    assert fill.week_ahead(history_df).isEmpty()


def test_constant_occupancy_yields_constant_predictions(spark):
    times = [
        local_ts(f"2024-01-{day:02} {hour}:00:00")
        for day in range(1, 11)
        for hour in (10, 11, 12)
    ]
    history_df = table(
        spark, "parking_history", [(1, t, "A", 30, 70, None, None) for t in times]
    )
    np.testing.assert_allclose(
        fill.next_hour(history_df).toPandas().predicted_fill, 0.3, atol=1e-6
    )
    np.testing.assert_allclose(
        fill.week_ahead(history_df).toPandas().predicted_fill, 0.3
    )
    np.testing.assert_allclose(fill.full_risk(history_df).toPandas().risk, 0.0)
