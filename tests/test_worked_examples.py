"""Reports on a few made-up rows, against results worked out by hand at each rule's boundary."""

from datetime import timedelta, timezone

import pytest
from pytest import approx

from bayledger.models import alerts
from bayledger.operators import audit
from bayledger.operators.readings import get_readings
from bayledger.operators.runs import validate_runs
from bayledger.reports import (
    accuracy,
    collection,
    occupancy,
    outlook,
    quality,
    region_ids,
)
from bayledger.sources.versioned import WriteId
from bayledger.streaming.car_parks import AvailabilityBoard, HourlyOccupancy
from bayledger.streaming.collection import FetchAlarms, KeptRuns, LateRuns
from bayledger.streaming.forecasts import CurrentForecast, ForecastMisses, RedNotices
from tests.builders import (
    local_ts,
    parse_date,
    page,
    parking_body,
    collect_sorted_rows,
    table,
    traffic_body,
)

MONDAY = parse_date("2024-01-01")
TUESDAY = parse_date("2024-01-02")


def make_timestamp(text: str, day: int = 0):
    """A time of day, ``day`` days after Monday."""
    return local_ts(f"2024-01-01 {text}") + timedelta(days=day)


@pytest.fixture
def parking(spark):
    """Centre 1's rows from (time, letter, occupied, vacant), and perhaps the two totals."""
    return lambda *rows: table(
        spark, "parking_history", [(1, *r, None, None)[:7] for r in rows]
    )


@pytest.fixture
def traffic(spark):
    """Centre 1's rows from (retrieval time, date, hour, occupancy, level)."""
    return lambda *rows: table(spark, "traffic_history", [(1, *row) for row in rows])


@pytest.fixture
def captures(spark):
    """Centre 1's runs, numbered from 1, from (time, other columns). They land in that order."""

    def run(number: int, when, columns: dict) -> dict:
        zone = timezone(timedelta(hours=10))
        times = {"captured_at": when, "landed_at": make_timestamp("00:00", number)}
        times = {name: value.replace(tzinfo=zone) for name, value in times.items()}
        return {"run_id": number, "centre_id": 1, **times, **columns}

    return lambda *rows: table(
        spark, "captures", [run(n, *row) for n, row in enumerate(rows, 1)]
    )


@pytest.fixture
def view_of(spark, tmp_path):
    """A live view's rows after one batch."""

    def rows(view_type, *streams, **lookups) -> list[tuple]:
        view = view_type(spark, str(tmp_path), **lookups)
        view.write_batch(view.prepare(*streams), WriteId("stream", 0))
        return collect_sorted_rows(view.read())

    return rows


def test_a_seconds_reading_has_the_most_cars_and_then_the_most_room(parking):
    most = 2**63 - 1
    history = parking(
        *(
            (make_timestamp("09:00"), "A", *counts)
            for counts in [(5, most), (6, 1), (6, 2), (7, -1)]
        ),
        *(
            (make_timestamp("09:00"), "B", *counts)
            for counts in [(most, most - 1), (most, most)]
        ),
    )
    found = collect_sorted_rows(
        get_readings(history), "car_park", "occupied", "vacant", "n_source_rows"
    )
    assert found == [("A", 6, 2, 3), ("B", most, most, 2)]


def test_busiest_car_parks_rank_ties_by_letter_and_null_means_last(parking):
    counts = [
        ("B", 10),
        ("B", 30),
        ("B", None),
        ("A", 20),
        ("?", 20),
        ("C", None),
        ("F", 21),
    ]
    history = parking(
        *((make_timestamp("09:00"), letter, n, 0) for letter, n in counts)
    )
    ranked = occupancy.rank_car_parks_by_occupancy(history)
    assert collect_sorted_rows(ranked, "busy_rank", "car_park", "avg_occupied") == [
        (1, "F", 21),
        (2, "?", 20),
        (3, "A", 20),
        (4, "B", 20),
        (5, "C", None),
    ]


def test_the_busiest_car_park_of_an_hour_has_a_letter_and_a_count(parking):
    history = parking(
        (make_timestamp("09:00:00"), "B", 7, 0),
        (make_timestamp("09:59:59", 1), "A", 7, 0),
        (make_timestamp("09:30:00"), "?", 99, 0),
        (make_timestamp("10:00:00"), "D", 1, 0),
        (make_timestamp("11:00:00"), "A", None, 0),
    )
    assert collect_sorted_rows(occupancy.find_busiest_car_park_by_hour(history)) == [
        (1, 9, "A", 7),
        (1, 10, "D", 1),
    ]


def test_names_belong_to_one_centre_and_may_be_missing(spark, parking):
    names = table(spark, "car_parks", [(1, "A", "North"), (2, "B", "Elsewhere")])
    history = parking(*((make_timestamp("09:00"), letter, 1, 1) for letter in "AAB?"))
    found = collect_sorted_rows(
        occupancy.with_car_park_names(history, names), "car_park", "car_park_name"
    )
    assert found == [("?", None), ("A", "North"), ("A", "North"), ("B", None)]


def test_busiest_days_go_by_their_first_peak_and_ties_by_date(parking):
    totals = [("12:00", 0, 50), ("10:00", 0, 50), ("09:00", 1, 50)]
    totals += [("09:00", 2, 0), ("09:00", 3, -1)]
    history = parking(
        *((make_timestamp(t, day), "A", 1, 1, total, 1) for t, day, total in totals)
    )
    assert collect_sorted_rows(
        occupancy.find_busiest_days(history), "day_rank", "peak_total", "peak_at"
    ) == [
        (1, 50, make_timestamp("10:00")),
        (2, 50, make_timestamp("09:00", 1)),
        (3, 0, make_timestamp("09:00", 2)),
    ]


def test_the_weekly_profile_interpolates_quantiles_and_is_full_from_95_percent(parking):
    counts = [(0, 15), (7, 94), (14, 95)]
    history = parking(
        *((make_timestamp("09:10", day), "A", n, 100 - n) for day, n in counts)
    )
    assert collect_sorted_rows(occupancy.compute_weekly_fill_profile(history)) == [
        (1, "A", 1, 9, 3, approx(0.68), approx(0.94), approx(0.948), approx(1 / 3))
    ]


def test_car_parks_that_fill_together_share_a_place_in_the_order(parking):
    history = parking(
        *((make_timestamp("09:00"), letter, 95, 5) for letter in "AB"),
        *(
            (make_timestamp("10:00"), letter, n, 100 - n)
            for letter, n in [("A", 99), ("C", 95), ("E", 94)]
        ),
        (make_timestamp("11:00"), "A", 99, 1),
    )
    columns = ("car_park", "peak_occupied", "peak_at", "first_full_at", "fill_order")
    assert collect_sorted_rows(occupancy.compute_daily_peaks(history), *columns) == [
        ("A", 99, make_timestamp("10:00"), make_timestamp("09:00"), 1),
        ("B", 95, make_timestamp("09:00"), make_timestamp("09:00"), 1),
        ("C", 95, make_timestamp("10:00"), make_timestamp("10:00"), 3),
        ("E", 94, make_timestamp("10:00"), None, None),
    ]


def test_the_grid_bridges_two_hours_and_not_a_second_more(parking):
    history = parking(
        (make_timestamp("23:00:00"), "A", 0, 80),
        (make_timestamp("01:00:00", 1), "A", 80, 0),
        (make_timestamp("03:00:01", 1), "A", 1, 1),
    )
    assert collect_sorted_rows(
        occupancy.resample_to_half_hours(history), "tick_at", "occupied", "span_s"
    ) == [
        (make_timestamp("23:00"), 0, 0),
        (make_timestamp("23:30"), 20, 7200),
        (make_timestamp("00:00", 1), 40, 7200),
        (make_timestamp("00:30", 1), 60, 7200),
        (make_timestamp("01:00", 1), 80, 0),
    ]


def test_flow_counts_steps_of_up_to_an_hour_on_the_date_they_end(parking):
    counts = [
        ("23:30:00", 0, 10),
        ("00:30:00", 1, 30),
        ("01:00:00", 1, 26),
        ("02:00:01", 1, 90),
    ]
    history = parking(*((make_timestamp(t, day), "A", n, 5) for t, day, n in counts))
    assert collect_sorted_rows(occupancy.compute_daily_flow(history)) == [
        (1, "A", TUESDAY, 20, 4, 5400, 20 + 14)
    ]


def test_the_rollup_counts_a_car_park_once_over_its_weeks(parking):
    history = parking(
        (make_timestamp("23:59:59", 6), "A", 95, 5),
        (make_timestamp("00:00:00", 7), "A", 5, 95),
        (make_timestamp("09:00:00"), "B", 0, 300),
    )
    columns = ("grain", "n_readings", "n_car_parks", "n_full", "use_ratio")
    totals = occupancy.compute_occupancy_rollup(history).filter(
        "grain IN ('all', 'week')"
    )
    assert collect_sorted_rows(totals, *columns) == [
        ("all", 3, 2, 1, 0.2),
        ("week", 1, 1, 0, 0.05),
        ("week", 2, 2, 1, 95 / 400),
    ]


def test_the_trend_weighs_hours_alike_and_looks_back_six_days(parking):
    counts = [("09:00", 0, 10), ("09:30", 0, 30), ("10:00", 0, 60)]
    counts += [("09:00", 6, 20), ("09:00", 7, 80)]
    history = parking(
        *((make_timestamp(t, day), "A", n, 100 - n) for t, day, n in counts)
    )
    found = [
        row[3:] for row in collect_sorted_rows(occupancy.compute_weekly_trend(history))
    ]
    assert found == [
        (0.4, 0.4, 1, None),
        (0.2, approx(0.3), 2, None),
        (0.8, 0.5, 2, 0.4),
    ]


def test_overflow_goes_to_the_roomiest_public_car_park_that_is_not_full(parking):
    first = [("A", 95, 5), ("B", 1, 40), ("C", 1, 40), ("D", 1, 500), ("E", 9500, 500)]
    history = parking(
        *((make_timestamp("09:00"), *row) for row in first),
        (make_timestamp("10:00"), "A", 99, 1),
    )
    assert collect_sorted_rows(occupancy.find_overflow_alternatives(history)) == [
        (1, "A", "B", 1, 40),
        (1, "A", "none", 1, None),
        (1, "E", "B", 1, 40),
    ]


def test_a_monday_outlook_knows_midnight_but_not_the_second_after(traffic):
    history = traffic(
        (make_timestamp("23:00:00", -1), TUESDAY, 8, 0.9, "RED"),
        (make_timestamp("00:00:00"), TUESDAY, 9, 0.7, "RED"),
        (make_timestamp("00:00:00"), TUESDAY, 10, 0.2, "GREEN"),
        (make_timestamp("00:00:01"), TUESDAY, 9, 1.5, "RED"),
    )
    columns = ("as_of", "n_hours", "red_hours", "peak_occupancy")
    assert collect_sorted_rows(outlook.get_week_start_forecasts(history), *columns) == [
        (make_timestamp("00:00"), 2, 1, 0.7)
    ]


def test_red_windows_cross_midnight_and_end_at_any_other_level(traffic):
    hours = [
        (MONDAY, 23, 1.0, "RED"),
        (TUESDAY, 0, 1.1, "RED"),
        (TUESDAY, 1, 1.2, "red"),
    ]
    history = traffic(
        *(
            (make_timestamp("08:00"), *hour)
            for hour in [*hours, (TUESDAY, 2, 0.9, "RED")]
        )
    )
    assert collect_sorted_rows(outlook.find_red_windows(history)) == [
        (1, make_timestamp("23:00"), make_timestamp("01:00", 1), 2, 1.1, 1),
        (1, make_timestamp("02:00", 1), make_timestamp("03:00", 1), 1, 0.9, 0),
    ]


def test_the_quietest_visit_is_the_earliest_of_equals_within_opening_hours(traffic):
    ratios = {8: 0.0, 9: 0.1, 10: 0.2, 11: 0.3, 12: 0.1, 19: 0.0, 20: 0.0, 21: 0.0}
    history = traffic(
        *((make_timestamp("08:00"), TUESDAY, *hour, "GREEN") for hour in ratios.items())
    )
    assert collect_sorted_rows(outlook.find_quietest_visit_window(history)) == [
        (1, TUESDAY, 9, approx(0.2), True)
    ]


@pytest.fixture
def refreshes(traffic):
    """What six retrievals said about Monday noon. The one at 03:00 contradicts itself."""
    said = [
        ("01:00", 0.5, "GREEN"),
        ("02:00", 0.5, "GREEN"),
        ("03:00", 0.9, "RED"),
        ("03:00", 0.9, None),
        ("04:00", 0.5, "green "),
        ("12:20", 0.75, None),
        ("12:40", 1.0, "RED"),
    ]
    return traffic(*((make_timestamp(t), MONDAY, 12, *claim) for t, *claim in said))


def test_versions_keep_levels_as_sent_and_skip_contradictions(refreshes):
    assert [
        row[3:]
        for row in collect_sorted_rows(outlook.build_forecast_versions(refreshes))
    ] == [
        (1, make_timestamp("01:00"), make_timestamp("04:00"), 0.5, "GREEN", 2),
        (2, make_timestamp("04:00"), make_timestamp("12:20"), 0.5, "green ", 1),
        (3, make_timestamp("12:20"), make_timestamp("12:40"), 0.75, None, 1),
        (4, make_timestamp("12:40"), None, 1.0, "RED", 1),
    ]


def test_transitions_pool_undocumented_levels(refreshes):
    assert collect_sorted_rows(outlook.compute_alert_transitions(refreshes)) == [
        (0, "GREEN", "GREEN", 1, 0.5, 0),
        (0, "GREEN", "OTHER", 1, 0.5, 0),
        (0, "OTHER", "OTHER", 1, 0.5, 0.25),
        (0, "OTHER", "RED", 1, 0.5, 0.25),
    ]


def test_a_snapshot_meets_the_forecast_of_its_own_second_but_no_later_one(
    parking, refreshes
):
    times = ["11:59:59", "12:19:59", "12:20:00", "12:59:59"]
    history = parking(*((make_timestamp(t), "A", 1, 1, 5, 5) for t in times))
    assert [
        row[3:]
        for row in collect_sorted_rows(
            accuracy.join_snapshots_to_forecasts(history, refreshes)
        )
    ] == [
        (None, None, None),
        (make_timestamp("04:00"), 0.5, "green "),
        (make_timestamp("12:20"), 0.75, None),
        (make_timestamp("12:40"), 1.0, "RED"),
    ]


def test_range_checks_start_just_outside_the_documented_ranges(parking, traffic):
    noon = make_timestamp("12:00")
    found = quality.run_range_checks(
        parking(
            *[(noon, "?", 5, 0, 5, None)] * 3,
            (noon, "D", 6, 0, 5, 0),
            (noon, "A", 0, 0, 0, -1),
        ),
        traffic(
            (noon, MONDAY + timedelta(6), 23, 0.0, "YELLOW"),
            (noon, MONDAY + timedelta(7), 24, -0.1, "RED "),
            (noon, MONDAY - timedelta(1), -1, 9.0, None),
            (noon, None, 0, 0.5, "RED"),
        ),
    )
    assert {(row.feed, row.check_name): row.n_bad for row in found.collect()} == {
        ("parking", "unknown_letter"): 3,
        ("parking", "private_letter"): 1,
        ("parking", "null_count"): 3,
        ("parking", "negative_count"): 1,
        ("parking", "above_total"): 1,
        ("parking", "repeated_row"): 2,
        ("traffic", "null_date"): 1,
        ("traffic", "outside_week"): 2,
        ("traffic", "bad_hour"): 2,
        ("traffic", "negative_occupancy"): 1,
        ("traffic", "bad_level"): 2,
        ("traffic", "repeated_row"): 0,
    }


def test_totals_are_reconciled_without_repeats_or_incomplete_snapshots(parking):
    history = parking(
        *((make_timestamp("09:00"), letter, 5, 10, 10, 20) for letter in "AA?"),
        (make_timestamp("10:00"), "A", 5, 10, 8, 14),
        *(
            (make_timestamp("11:00"), letter, n, 10, 99, 99)
            for letter, n in [("A", 5), ("B", None)]
        ),
    )
    assert collect_sorted_rows(quality.reconcile_totals(history)) == [
        (1, MONDAY, 2, 1, 1.5, 3.5)
    ]


def test_a_counter_is_stuck_after_four_hours_without_a_longer_pause_than_90_minutes(
    parking,
):
    stories = {
        ("A", 10): ["08:00:00", "09:30:00", "11:00:00", "12:00:00"],
        ("B", 10): ["08:00:01", "09:30:00", "11:00:00", "12:00:00"],
        ("C", 10): ["08:00:00", "09:30:01", "11:00:00", "12:00:00"],
        ("E", 9): ["08:00:00", "09:30:00", "11:00:00", "12:00:00"],
    }
    history = parking(
        *(
            (make_timestamp(t), x, n, 100 - n)
            for (x, n), own in stories.items()
            for t in own
        )
    )
    assert collect_sorted_rows(quality.find_stuck_counters(history)) == [
        (1, "A", make_timestamp("08:00"), make_timestamp("12:00"), 4, 10, 90)
    ]


def test_a_days_capacity_is_its_commonest_and_then_its_greatest(parking):
    sizes = {0: [100, 100, 500], 1: [90, 100], 9: [80]}
    history = parking(
        *(
            (make_timestamp(f"1{i}:00", d), "A", 1, n - 1)
            for d in sizes
            for i, n in enumerate(sizes[d])
        )
    )
    assert collect_sorted_rows(quality.find_capacity_changes(history)) == [
        (1, "A", parse_date("2024-01-10"), TUESDAY, 100, 80)
    ]


def test_an_anomaly_needs_eight_peers_and_a_score_beyond_six(parking):
    counts = {"A": [20] * 6 + [26, 13], "B": [20] * 6 + [99]}
    history = parking(
        *(
            (make_timestamp(f"09:0{i}"), x, n, 5)
            for x in counts
            for i, n in enumerate(counts[x])
        )
    )
    assert collect_sorted_rows(quality.find_occupancy_anomalies(history)) == [
        (1, "A", make_timestamp("09:07"), 13, 20, 0, -7)
    ]


def test_health_and_outcomes_count_warnings_of_accepted_runs_only(spark, captures):
    hours = traffic_body(("2024-01-01", ("2024-01-01T09", 0.5, "RED")))
    runs = captures(
        (
            make_timestamp("00:00:00"),
            {"parking_body": parking_body(("a", 1, 1), ("b", 1, 1))},
        ),
        (make_timestamp("23:59:59.9"), {"parking_body": "{"}),
        (make_timestamp("00:00:00", 1), {"traffic_body": hours}),
    )
    maps = table(spark, "fallback_regions", [(1, "a", "A")])
    assert collect_sorted_rows(collection.summarise_daily_health(runs, maps)) == [
        (1, MONDAY, 2, 1, 2, 1, 1, 1, 1),
        (1, TUESDAY, 1, 1, 0, 0, 0, 0, 0),
    ]
    accepted = audit.get_feed_outcomes(validate_runs(runs)).filter(
        "status = 'ok' OR n_rows > 0"
    )
    assert collect_sorted_rows(accepted, "run_id", "feed", "n_rows") == [
        (1, "parking", 2),
        (3, "traffic", 1),
    ]


def test_an_outage_is_two_failures_in_a_row_however_far_apart(captures):
    bodies = [None, parking_body(), "", None, parking_body()]
    runs = captures(
        *(
            (make_timestamp("09:00", d), {"parking_body": b})
            for d, b in enumerate(bodies)
        )
    )
    assert collect_sorted_rows(collection.find_outages(runs)) == [
        (
            "parking",
            3,
            1,
            make_timestamp("09:00", 2),
            make_timestamp("09:00", 3),
            make_timestamp("09:00", 4),
            2,
            1,
        ),
        (
            "traffic",
            1,
            1,
            make_timestamp("09:00"),
            make_timestamp("09:00", 4),
            None,
            5,
            5,
        ),
    ]


def test_a_gap_is_a_whole_half_hour_or_a_silence_at_the_end(parking):
    history = parking(
        *((make_timestamp(t), "A", 1, 1) for t in ["09:00:00", "09:59:59", "10:30:00"])
    )
    other = parking((make_timestamp("11:30"), "A", 1, 1)).replace(1, 2, "centre_id")
    assert collect_sorted_rows(
        collection.find_collection_gaps(history.union(other))
    ) == [
        (1, make_timestamp("09:59:59"), make_timestamp("10:30"), 1),
        (1, make_timestamp("10:30"), None, 2),
    ]


def test_a_timer_covers_a_half_hour_alone_only_if_no_other_kind_ran(captures):
    fired = [
        ("09:00:00", "dispatch"),
        ("09:29:59.9", "Dispatch"),
        ("09:30:05", "dispatch"),
    ]
    runs = captures(*((make_timestamp(t), {"trigger_kind": kind}) for t, kind in fired))
    assert collect_sorted_rows(collection.compute_trigger_reliability(runs)) == [
        (1, MONDAY, "dispatch", 2, 2, 1, 2.5, 5),
        (1, MONDAY, "other", 1, 1, 0, 1799, 1799),
    ]


def test_the_requested_week_ends_six_days_after_its_start(captures):
    sent = [
        ("2024-01-07", "23"),
        ("2024-01-07", "23"),
        ("2024-01-08", "00"),
        ("2023-12-31", "09"),
    ]
    body = traffic_body(
        *((day, (f"T{hour}", 0.5, None)) for day, hour in [*sent, (None, "09")])
    )
    runs = captures(
        (make_timestamp("23:59:59.9"), {"traffic_body": body}),
        (make_timestamp("00:00", 1), {}),
    )
    assert [
        row[3:] for row in collect_sorted_rows(collection.compute_week_coverage(runs))
    ] == [
        (MONDAY, parse_date("2023-12-31"), 167, 4),
        (TUESDAY, None, None, None),
    ]


def test_a_letters_period_outlasts_pages_that_lack_the_id(captures):
    pages = [
        page(("r", f"{letter} - Deck")) if letter != "-" else None for letter in "A-ABA"
    ]
    runs = captures(
        *(
            (make_timestamp("09:00", d), {"page_html": html})
            for d, html in enumerate(pages)
        )
    )
    columns = ("period_no", "car_park", "last_seen", "valid_to", "n_runs")
    assert collect_sorted_rows(region_ids.build_letter_periods(runs), *columns) == [
        (1, "A", make_timestamp("09:00", 2), make_timestamp("09:00", 3), 2),
        (2, "B", make_timestamp("09:00", 3), make_timestamp("09:00", 4), 1),
        (3, "A", make_timestamp("09:00", 4), None, 1),
    ]


def test_accuracy_scores_only_forecasts_made_before_their_hour(parking, traffic):
    seen = [("12:00", "A", 25), ("12:00", "B", 25), ("12:30", "A", 75)]
    history = parking(
        *((make_timestamp(t, 1), x, 1, 1, n, 100 - n) for t, x, n in seen)
    )
    said = [
        ("08:00", 0, 0.8),
        ("09:00", 0, 0.1),
        ("11:59:59", 1, 0.75),
        ("12:00", 1, 9.0),
    ]
    forecasts = traffic(
        *((make_timestamp(t, day), TUESDAY, 12, ratio, None) for t, day, ratio in said)
    )
    assert collect_sorted_rows(
        accuracy.compute_accuracy_by_lead(history, forecasts)
    ) == [
        (1, 0, 1, 0.25, 0.25, 0.25),
        (1, 1, 2, approx(-0.05), approx(0.35), approx(0.125**0.5)),
    ]


def test_an_alert_is_judged_as_it_stood_the_day_before_by_public_car_parks(
    parking, traffic
):
    seen = [
        ("09:00", "A", 95),
        ("10:00", "A", 94),
        ("10:00", "D", 100),
        ("11:00", "D", 100),
    ]
    history = parking(*((make_timestamp(t, 1), x, n, 100 - n) for t, x, n in seen))
    forecasts = traffic(
        *(
            (make_timestamp("23:59:59"), TUESDAY, hour, 1.0, "RED")
            for hour in (9, 10, 11)
        ),
        (make_timestamp("00:00", 1), TUESDAY, 9, 0.1, "GREEN"),
    )
    assert collect_sorted_rows(accuracy.compute_alert_outcomes(history, forecasts)) == [
        (1, "RED", 2, 1, 0.5)
    ]


def test_a_clock_shift_needs_24_pairs(parking, traffic):
    counts = [7 * hour % 24 for hour in range(24)]
    forecasts = traffic(
        *(
            (make_timestamp("00:00"), MONDAY, h, n / 100, None)
            for h, n in enumerate(counts)
        )
    )
    seen = [
        (make_timestamp("00:00") + timedelta(hours=h), n)
        for h, n in enumerate([50, *counts])
    ]
    history = parking(*((when, "A", 1, 1, n, 100 - n) for when, n in seen))
    found = collect_sorted_rows(accuracy.estimate_clock_shift(history, forecasts))
    assert [(shift, n, best) for _, shift, n, _, best in found] == [
        (0, 24, False),
        (1, 24, True),
    ]
    assert found[1][3] == approx(1)


def test_calibration_learns_before_the_last_seven_dates_and_is_tested_on_them(
    parking, traffic
):
    days = {0: (0.2, 20), 1: (0.6, 40), 2: (0.8, 50), 8: (0.4, 40)}
    history = parking(
        *(
            (make_timestamp("12:00", d), "A", 1, 1, n, 100 - n)
            for d, (_, n) in days.items()
        )
    )
    forecasts = traffic(
        *(
            (make_timestamp("08:00", d - 1), MONDAY + timedelta(d), 12, x, None)
            for d, (x, _) in days.items()
        )
    )
    (line,) = collect_sorted_rows(alerts.calibrate_forecasts(history, forecasts))
    assert line == approx((1, 2, 2, 0.5, 0.1, 0.15, 0.05))


def test_the_board_is_stale_only_after_a_full_hour(spark, parking, view_of):
    newest = {"A": "12:00:00", "B": "11:00:00", "C": "10:59:59", "D": "18:00:00"}
    history = parking(
        *((make_timestamp(t), letter, 1, 3) for letter, t in newest.items())
    )
    board = view_of(AvailabilityBoard, history, car_parks=table(spark, "car_parks", []))
    assert [(row[1], *row[4:]) for row in board] == [
        ("A", 3, 0.25, False),
        ("B", 3, 0.25, False),
        ("C", 3, 0.25, True),
    ]


def test_hourly_occupancy_counts_repeats_but_not_unknown_ids(spark, captures, view_of):
    body = parking_body(
        ("a", 8, 1), ("a", 8, 1), ("a", -1, 1), ("a", None, 1), ("b", 9, 1)
    )
    runs = captures((make_timestamp("09:59:59.9"), {"parking_body": body}))
    maps = table(spark, "fallback_regions", [(1, "a", "D")])
    assert view_of(HourlyOccupancy, runs, fallback_regions=maps) == [
        (1, "D", make_timestamp("09:00"), 3, 5, -1, 8)
    ]


def test_the_run_kept_has_the_most_responses_and_then_came_first(captures, view_of):
    sent = [("09:00", None), ("09:20", ""), ("09:10", "x"), ("09:30", None)]
    runs = captures(*((make_timestamp(t), {"page_html": html}) for t, html in sent))
    assert view_of(KeptRuns, runs) == [
        (1, make_timestamp("09:00"), 3, 1, 2),
        (1, make_timestamp("09:30"), 4, 0, 0),
    ]


def test_an_alarm_needs_two_failures_and_half_of_the_window(captures, view_of):
    fetched = [
        ("09:00", None),
        ("10:00", None),
        ("10:10", ""),
        ("10:20", ""),
        ("10:30", ""),
    ]
    bodies = {"parking_body": "", "traffic_body": ""}
    runs = captures(
        *((make_timestamp(t), bodies | {"page_html": html}) for t, html in fetched)
    )
    assert view_of(FetchAlarms, runs) == [(1, "page", make_timestamp("08:30"), 4, 2)]


def test_a_run_is_late_only_beyond_an_hour(captures, view_of):
    runs = captures(
        *((make_timestamp(t), {}) for t in ["12:00:00", "11:00:00", "10:59:59.5"])
    )
    assert view_of(LateRuns, runs) == [(3, 1, make_timestamp("10:59:59"), 3600)]


def test_the_current_forecast_breaks_ties_by_occupancy_and_then_level(traffic, view_of):
    said = [
        ("08:00", 9, 2.0, "RED"),
        ("09:00", 9, 0.5, None),
        ("09:00", 9, 0.5, "GREEN"),
    ]
    said += [("09:00", 9, 0.4, "YELLOW"), ("09:00", 24, 0.5, "RED")]
    history = traffic(*((make_timestamp(t), TUESDAY, *claim) for t, *claim in said))
    assert view_of(CurrentForecast, history) == [
        (1, TUESDAY, 9, make_timestamp("09:00"), 0.5, "GREEN")
    ]


def test_a_notice_is_withdrawn_by_an_edition_without_any_red_hour(traffic, view_of):
    history = traffic(
        *(
            (make_timestamp("08:00"), day, 900, 1.5, "RED")
            for day in (MONDAY, TUESDAY, None)
        ),
        *((make_timestamp("09:00"), day, 9, 2.0, "red") for day in (MONDAY, TUESDAY)),
        (make_timestamp("09:00"), TUESDAY, 10, 1.0, "RED"),
    )
    assert view_of(RedNotices, history) == [
        (1, MONDAY, make_timestamp("08:00"), make_timestamp("08:00"), 1.5, "withdrawn"),
        (1, TUESDAY, make_timestamp("08:00"), make_timestamp("09:00"), 1.5, "active"),
    ]


def test_a_miss_is_measured_against_a_forecast_of_the_24_hours_before(
    parking, traffic, view_of
):
    history = parking(
        *(
            (make_timestamp(f"{hour}:15", 1), "A", 1, 1, 3, 1)
            for hour in (10, 11, 12, 13)
        )
    )
    said = [
        ("10:00:00", 0, 10, 0.5),
        ("10:59:59", 0, 11, 0.5),
        ("12:00:00", 1, 12, 0.5),
    ]
    said += [("12:00:00", 1, 13, 0.7)]
    forecasts = traffic(
        *((make_timestamp(t, day), TUESDAY, hour, x, None) for t, day, hour, x in said)
    )
    assert view_of(ForecastMisses, history, forecasts) == [
        (1, make_timestamp("10:00", 1), make_timestamp("10:00"), 0.5, 0.75)
    ]
