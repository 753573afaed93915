"""Test fitted alert thresholds and predicted car park letters against exhaustive search."""

import numpy as np
import pytest

from bayledger.models.alerts import fit_thresholds
from bayledger.models.letters import predict_letters
from bayledger.plans import estimates
from bayledger.schemas import ALERT_LEVELS
from tests.builders import local_ts, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql


def compute_accuracy(
    occupancy: np.ndarray, level: np.ndarray, yellow_from, red_from
) -> float:
    conditions = [occupancy >= red_from, occupancy >= yellow_from]
    return (np.select(conditions, ["RED", "YELLOW"], "GREEN") == level).mean()


def test_thresholds_are_optimal_and_report_correct_accuracy(spark, folder):
    examples = run_sql(
        folder,
        """SELECT centre_id, occupancy, alert_level FROM traffic_history
           WHERE occupancy >= 0 AND alert_level IN ('GREEN', 'YELLOW', 'RED')""",
    ).to_pandas()
    fits = {
        row.centre_id: row
        for row in estimates.alert_threshold_fit(spark, folder).collect()
    }

    assert set(fits) == set(examples.centre_id)
    for centre, rows in examples.groupby("centre_id"):
        fit = fits[centre]
        counts = (
            rows.value_counts(["occupancy", "alert_level"])
            .unstack(fill_value=0)
            .sort_index()
        )
        green_score = yellow_score = red_score = 0
        for n_green, n_yellow, n_red in (
            counts.reindex(columns=ALERT_LEVELS).fillna(0).values
        ):
            red_score = max(green_score, yellow_score, red_score) + n_red
            yellow_score = max(green_score, yellow_score) + n_yellow
            green_score += n_green
        assert fit.n_examples == len(rows)
        assert fit.yellow_from <= fit.red_from
        assert fit.accuracy == pytest.approx(
            max(green_score, yellow_score, red_score) / len(rows)
        )
        assert fit.accuracy == pytest.approx(
            compute_accuracy(
                rows.occupancy, rows.alert_level, fit.yellow_from, fit.red_from
            )
        )


def test_thresholds_match_grid_search_on_noisy_labels(spark):
    rng = np.random.default_rng(2)
    level_sets = [["GREEN"], ["RED"], ["YELLOW"], ["GREEN", "RED"]] + [
        ALERT_LEVELS
    ] * 30
    centres = [
        (rng.integers(0, 30, 25) / 100, rng.choice(levels, 25)) for levels in level_sets
    ]
    rows = [
        (centre, local_ts("2024-01-01"), None, 0, float(occupancy), str(level))
        for centre, examples in enumerate(centres)
        for occupancy, level in zip(*examples)
    ]
    thresholds = np.arange(31) / 100
    for fit in fit_thresholds(table(spark, "traffic_history", rows)).collect():
        examples = centres[fit.centre_id]
        best_accuracy = max(
            compute_accuracy(*examples, low, high)
            for low in thresholds
            for high in thresholds[thresholds >= low]
        )
        assert fit.accuracy == pytest.approx(best_accuracy)
        assert compute_accuracy(
            *examples, fit.yellow_from, fit.red_from
        ) == pytest.approx(best_accuracy)


def test_predicted_letters_match_nearest_neighbour_by_capacity(spark, folder):
    sql = """
    WITH examples AS (
        SELECT DISTINCT centre_id, retrieved_at, car_park, occupied, vacant,
               occupied + vacant AS capacity, car_park <> '?' AND retrieved_at < (
                   SELECT max(retrieved_at)::DATE - 6 FROM parking_history) AS trains
        FROM parking_history WHERE occupied >= 0 AND vacant >= 0 AND occupied + vacant > 0
    ), votes AS (
        SELECT centre_id, capacity AS size, car_park AS letter, count(*) AS n
        FROM examples WHERE trains GROUP BY ALL
    )
    SELECT centre_id, retrieved_at, car_park, occupied, vacant,
           first(letter ORDER BY abs(size - capacity), size, n DESC, letter) AS predicted_car_park
    FROM examples LEFT JOIN votes USING (centre_id) WHERE NOT trains GROUP BY ALL
    """
    assert_same_rows(
        estimates.unknown_letter_model(spark, folder), run_sql(folder, sql)
    )


def test_letter_prediction_requires_training_rows_and_ignores_actual_label(spark):
    train_ts = local_ts("2024-01-01 09:00:00")
    test_ts = local_ts("2024-01-20 09:00:00")
    rows = [
        (1, train_ts, "A", 10, 90),
        (1, train_ts, "B", 10, 50_090),
        (1, train_ts, "?", 100, 25_000),
        (1, test_ts, "A", 1, 2**63 - 1),
        (2, test_ts, "C", 5, 5),
    ]
    history_df = table(spark, "parking_history", [(*row, None, None) for row in rows])
    assert collect_sorted_rows(
        predict_letters(history_df), "centre_id", "car_park", "predicted_car_park"
    ) == [
        (1, "?", "A"),
        (1, "A", "B"),
        (2, "C", None),
    ]
