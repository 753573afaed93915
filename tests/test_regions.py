"""From pages and fallback maps to letters. All pages are made up for the tests."""

import pytest

from bayledger.operators import audit, parking, regions, runs
from bayledger.reports import region_ids
from tests.builders import make_capture, page, parking_body, collect_sorted_rows, table


@pytest.fixture
def fallback(spark):
    return table(
        spark, "fallback_regions", [(1, f"r-{letter}", letter) for letter in "ABCEF"]
    )


def test_extract_regions_matches_only_exact_pattern(spark):
    valid_page = page(("r-1", "A - North"))
    invalid_pages = [
        page(
            ("r", "G - X"), ("r", "a - X"), ("r", "A-X"), ("r", "A - "), ("", "A - X")
        ),
        valid_page.replace('":"', '": "'),
        valid_page.replace('"', '\\"'),
        '{"parking_region_name":"A - X","parking_region_id":"r"}',
    ]
    html = "".join(
        [*invalid_pages, valid_page, "x" * 400_000, page(("r\\u0032", "F - Süd\nDach"))]
    )
    result = regions.extract_regions(
        table(spark, "captures", [make_capture(1, page_html=html)])
    )
    assert collect_sorted_rows(result, "pos", "region_id", "region_name") == [
        (0, "r-1", "A - North"),
        (1, "r\\u0032", "F - Süd\nDach"),
    ]


def test_page_overrides_entire_fallback_and_uses_first_match(spark, fallback):
    body = parking_body(("r-A", 1, 1), ("r-D", 1, 1), ("r-B", 1, 1), (None, 1, 1))
    html = page(("r-A", "C - North"), ("r-D", "D - Private"), ("r-A", "A - Repeat"))
    captures = [
        make_capture(1, parking_body=body, page_html=html),
        make_capture(2, parking_body=body, page_html="<html></html>"),
        make_capture(3, parking_body=body),
        make_capture(4, parking_body=body, centre_id=2),
    ]
    result = parking.snapshots(table(spark, "captures", captures), fallback)
    letters = "".join(
        letter
        for *_, letter in collect_sorted_rows(result, "run_id", "pos", "car_park")
    )
    assert letters == "CD??" + "A?B?" + "A?B?" + "????"


def test_audit_reports_empty_runs_but_ignores_duplicate_letters_and_rejected_runs(
    spark, fallback
):
    all_regions = [(f"r-{letter}", 1, 1) for letter in "ABCEFA"]
    captures = [
        make_capture(1, parking_body=parking_body(*all_regions)),
        make_capture(2, parking_body=parking_body()),
        make_capture(3, parking_body=parking_body(("r-F", 1, 1), ("new", 1, 1))),
        make_capture(4, parking_body="{}"),
    ]
    decoded = runs.decode_parking_runs(table(spark, "captures", captures))
    assert collect_sorted_rows(audit.find_letter_mismatches(decoded, fallback)) == [
        (2, 1, "", "A,B,C,E,F", ""),
        (3, 1, "?,F", "A,B,C,E", "?"),
    ]
    custom_mismatches = audit.find_letter_mismatches(
        decoded, fallback, expected=["F", "?"]
    )
    assert collect_sorted_rows(custom_mismatches, "run_id") == [(1,), (2,)]


def test_repair_matches_within_one_day_and_breaks_ties_by_lowest_run_id(
    spark, fallback
):
    body = parking_body(("x", 1, 1), ("y", 1, 1), (None, 1, 1))
    captures = [
        make_capture(1, "2024-01-02 00:00:00", parking_body=body),
        make_capture(5, "2024-01-01 00:00:00", page_html=page(("x", "A - Old"))),
        make_capture(4, "2024-01-03 00:00:00", page_html=page(("x", "B - New"))),
        make_capture(3, "2024-01-03 00:00:00.000001", page_html=page(("y", "C - Far"))),
        make_capture(
            2, "2024-01-02 00:00:00", page_html=page(("y", "E - Other")), centre_id=2
        ),
    ]
    result = region_ids.repair_unknown_ids(table(spark, "captures", captures), fallback)
    assert collect_sorted_rows(result, "pos", "car_park", "source_run_id") == [
        (0, "B", 4),
        (1, "?", None),
        (2, "?", None),
    ]


def test_lineage_resolves_long_chain_within_each_centre(spark):
    ids = [f"id-{n * 37 % 101:03}" for n in range(1, 101)]
    chain = [
        make_capture(
            n, page_html=page((region, f"A - Name {n}"), (region, f"B - Name {n + 1}"))
        )
        for n, region in enumerate(ids)
    ]
    other_centre_run = make_capture(
        999, page_html=page(("id-000", "A - Name 1")), centre_id=2
    )
    result = region_ids.build_region_lineages(
        table(spark, "captures", [*chain, other_centre_run])
    )
    assert collect_sorted_rows(result) == [
        *[(1, region, "id-001", 100, 101) for region in sorted(ids)],
        (2, "id-000", "id-000", 1, 1),
    ]
