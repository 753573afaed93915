"""Test payload parsing and validation with synthetic bodies, many deliberately malformed."""

import random

import pytest
from pyspark.sql.functions import col, concat, inline, lit

from bayledger.functions.json_shapes import extract_json_path_types
from bayledger.functions.json_values import (
    MAX_DEPTH,
    MAX_KEY_LENGTH,
    MAX_NUMBER_DIGITS,
    allow_duplicate_keys,
)
from bayledger.functions.numbers import round_to_six_decimals
from bayledger.functions.payloads import decode_traffic, judge_traffic
from bayledger.operators import parking, runs
from tests.builders import (
    local_ts,
    make_capture,
    parse_date,
    parking_body,
    collect_sorted_rows,
    table,
    traffic_body,
)

VALID_PARKING_BODY = parking_body(("r-a", 1, 2))

INVALID_JSON_BODIES = [
    "",
    " \r\n",
    "<html>503</html>",
    VALID_PARKING_BODY[:-1],
    VALID_PARKING_BODY + " trailing",
    VALID_PARKING_BODY + "]",
    VALID_PARKING_BODY + ",1]",
    VALID_PARKING_BODY + "," + VALID_PARKING_BODY,
    VALID_PARKING_BODY + VALID_PARKING_BODY,
    "\ufeff" + VALID_PARKING_BODY,
    "NaN",
    '{"a": Infinity}',
    '{"a": 01}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": "tab\there"}',
    '{"a": 1} // note',
]


def make_body_with_entry(entry: str) -> str:
    valid_entry = '{"id":"a","occupied":1,"vacant":2}'
    return f'{{"totalOccupied":1,"totalVacant":2,"occupancy":[{valid_entry},{entry}]}}'


def make_body_with_hour(
    timestamp='"2024-01-02T09:00"', occupancy="0.5", level='"RED"'
) -> str:
    hour = f'{{"timestamp":{timestamp},"occupancy":{occupancy},"alertLevel":{level}}}'
    return f'{{"traffic":{{"days":[{{"datestamp":"2024-01-02","hours":[{hour}]}}]}}}}'


PARKING_BODIES_BY_STATUS = {
    "fetch_failed": [None],
    "invalid_json": INVALID_JSON_BODIES,
    "invalid_payload": [
        "null",
        "12",
        '"text"',
        f"[{VALID_PARKING_BODY}]",
        '{"totalOccupied":1,"occupancy":[]}',
        '{"totaloccupied":1,"totalVacant":2,"occupancy":[]}',
        '{"totalOccupied":"1","totalVacant":2,"occupancy":[]}',
        '{"totalOccupied":1,"totalVacant":2,"occupancy":null}',
        '{"totalOccupied":1,"totalVacant":2,"occupancy":{}}',
        '{"totalOccupied":1,"totalVacant":2,"occupancy":"[]"}',
        '{"totalOccupied":1,"totalVacant":2,"occupancy":[],"occupancy":5}',
        make_body_with_entry("null"),
        make_body_with_entry("[]"),
        make_body_with_entry('{"id":"b","occupied":1}'),
        make_body_with_entry('{"occupied":1,"vacant":2}'),
        make_body_with_entry('{"id":[],"occupied":1,"vacant":2}'),
        make_body_with_entry('{"id":{},"occupied":1,"vacant":2}'),
        make_body_with_entry('{"id":"b","occupied":1.0,"vacant":2}'),
        make_body_with_entry('{"id":"b","occupied":1e2,"vacant":2}'),
        make_body_with_entry('{"id":"b","occupied":true,"vacant":2}'),
        make_body_with_entry('{"id":"b","occupied":9223372036854775808,"vacant":2}'),
    ],
    None: [
        f" \t\n{VALID_PARKING_BODY}\r\n",
        parking_body(),
        parking_body((None, None, None), totals=(None, None)),
        parking_body((7, -(2**63), 2**63 - 1)),
        make_body_with_entry(
            '{"id":true,"occupied":1,"vacant":2,"levels":[{"x":1,"x":2}]}'
        ),
        make_body_with_entry(
            '{"\\u0069d":"b","occupied":"n/a","occupied":1,"vacant":2}'
        ),
        '{"occupancy":5,"totalOccupied":1,"totalVacant":2,"occupancy":[]}',
    ],
}

TRAFFIC_BODIES_BY_STATUS = {
    "fetch_failed": [None],
    "invalid_json": [*INVALID_JSON_BODIES, make_body_with_hour(occupancy="NaN")],
    "invalid_payload": [
        "{}",
        '{"traffic":null}',
        '{"traffic":{"days":{}}}',
        '{"traffic":{"days":[null]}}',
        '{"traffic":{"days":[{"hours":[]}]}}',
        '{"traffic":{"days":[{"datestamp":null}]}}',
        '{"traffic":{"days":[{"datestamp":null,"hours":[null]}]}}',
        make_body_with_hour().replace(',"alertLevel":"RED"', ""),
        *[
            traffic_body((day,))
            for day in (
                "2023-02-29",
                "2024-1-2",
                "2024-01-02\n",
                "0000-01-01",
                "",
                20240102,
            )
        ],
        *[
            make_body_with_hour(timestamp=text)
            for text in (
                "null",
                "9",
                '["T"]',
                '"2024-01-02T9:00"',
                '"2024-01-02 09:00 AEST"',
            )
        ],
        *[
            make_body_with_hour(occupancy=x)
            for x in ("null", '"0.5"', '"NaN"', "true", "[0.5]", "1e999")
        ],
        make_body_with_hour(level='["RED"]'),
    ],
    None: [
        traffic_body(),
        traffic_body((None,), ("2024-02-29",)),
        make_body_with_hour(timestamp='""', occupancy="-3", level="null"),
        make_body_with_hour(occupancy="1" + "0" * 40, level="2"),
        make_body_with_hour(occupancy='"x","occupancy":1e-7'),
    ],
}


def make_captures_df(spark, feed: str, bodies: list):
    rows = [make_capture(i, **{f"{feed}_body": body}) for i, body in enumerate(bodies)]
    return table(spark, "captures", rows)


@pytest.mark.parametrize(
    ("feed", "verdicts"),
    [("parking", PARKING_BODIES_BY_STATUS), ("traffic", TRAFFIC_BODIES_BY_STATUS)],
)
def test_decode_runs_assigns_expected_reject_reasons(spark, feed, verdicts):
    expected = {body: reason for reason, bodies in verdicts.items() for body in bodies}
    decoded = runs.decode_runs(make_captures_df(spark, feed, list(expected)))
    assert (
        dict(collect_sorted_rows(decoded, f"{feed}_body", f"{feed}.reject_reason"))
        == expected
    )


def test_traffic_fast_path_matches_full_validation(spark):
    rng = random.Random(8)
    standard_body = make_body_with_hour(
        timestamp='"2024-01-02T09:00:00.000+11:00"', occupancy="10.5000015e-05"
    )
    bodies = [
        standard_body.replace('"2024-01-02"', f'"{year}-{month:02}-{day:02}"')
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    for _ in range(6000):
        pos = rng.randrange(len(standard_body) + 1)
        inserted = rng.choice(["", *'0123456789T-+.e:,"{}[]\\ '])
        bodies.append(
            standard_body[:pos] + inserted + standard_body[pos + rng.randint(0, 1) :]
        )

    # A leading space leaves the JSON value unchanged but bypasses the standard-layout fast path.
    decoded = spark.createDataFrame(bodies, "string").select(
        "value",
        decode_traffic(col("value")).alias("quick"),
        judge_traffic(col("value"))["reject_reason"].alias("reason"),
        decode_traffic(concat(lit(" "), "value")).alias("checked"),
    )
    for row in decoded.collect():
        assert (row.quick, row.reason) == (
            row.checked,
            row.checked.reject_reason,
        ), row.value


def test_ids_are_cast_to_strings_and_duplicate_keys_keep_last_value(spark):
    body = parking_body(
        (7, 1, 1), (True, 1, 1), ("é ", 1, 1), ("null", 1, 1), (None, 1, 1)
    )
    body = body.replace('"totalVacant": 700', '"totalVacant": 700, "totalVacant": 9')
    entries = parking.flatten_entries(
        runs.parse_parking(make_captures_df(spark, "parking", [body]))
    )
    assert collect_sorted_rows(entries, "pos", "region_id", "total_vacant") == [
        (pos, region_id, 9)
        for pos, region_id in enumerate(["7", "true", "é ", "null", None])
    ]


def test_round_to_six_decimals_matches_python_across_magnitudes(spark):
    rng = random.Random(3)
    near_ties = [
        float(f"{rng.randint(-99, 99)}.{rng.randrange(10**6):06}5")
        for _ in range(20_000)
    ]
    exact_ties = [n / 128 for n in range(-300, 300)]
    random_values = [
        rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 18) for _ in range(20_000)
    ]
    values = [*near_ties, *exact_ties, *random_values, 5e-324, 1.7e308, 2.0**33 - 0.1]
    rounded = spark.createDataFrame(values, "double").select(
        "value", round_to_six_decimals(col("value"))
    )
    assert [
        (x, actual) for x, actual in rounded.collect() if actual != round(x, 6)
    ] == []


def test_retrieved_at_uses_fixed_utc_offset_and_truncates_to_seconds(spark):
    timestamps = ["2024-01-01 13:59:59.9", "2024-01-01 14:00:00", "2024-10-05 16:30:00"]
    captures = table(
        spark, "captures", [make_capture(i, ts) for i, ts in enumerate(timestamps)]
    )
    default_offset_df = runs.with_start_date(runs.with_retrieved_at(captures))
    assert collect_sorted_rows(default_offset_df, "retrieved_at", "start_date") == [
        (local_ts("2024-01-01 23:59:59"), parse_date("2024-01-01")),
        (local_ts("2024-01-02 00:00:00"), parse_date("2024-01-02")),
        (local_ts("2024-10-06 02:30:00"), parse_date("2024-10-06")),
    ]
    custom_offset_df = runs.with_retrieved_at(captures, utc_offset_hours=-3.5)
    assert collect_sorted_rows(custom_offset_df, "retrieved_at")[0] == (
        local_ts("2024-01-01 10:29:59"),
    )


def test_json_path_types_include_nested_values_and_skip_invalid_json(spark):
    nested_json = '{"a": 1, "a": [[true], {"B": null, "b": "x"}, 2.5], "\\u0063": {}}'
    allow_duplicate_keys(spark)
    json_df = spark.createDataFrame([nested_json, None, *INVALID_JSON_BODIES], "string")
    assert collect_sorted_rows(
        json_df.select(inline(extract_json_path_types(col("value"))))
    ) == [
        ("$", "object"),
        ("$.a", "array"),
        ("$.a[]", "array"),
        ("$.a[]", "number"),
        ("$.a[]", "object"),
        ("$.a[].B", "null"),
        ("$.a[].b", "string"),
        ("$.a[][]", "boolean"),
        ("$.c", "object"),
    ]


def test_bodies_exceeding_parser_limits_are_rejected_as_over_limit(spark):
    def make_body_with_member(member: str) -> str:
        return f"{VALID_PARKING_BODY[:-1]}, {member}}}"

    def make_nested_body(depth: int) -> str:
        return make_body_with_member('"x": ' + "[" * (depth - 1) + "]" * (depth - 1))

    expected_reasons = {
        make_nested_body(MAX_DEPTH): None,
        make_body_with_member(f'"x": {"9" * MAX_NUMBER_DIGITS}'): None,
        make_body_with_member(f'"{"k" * MAX_KEY_LENGTH}": 1'): None,
        make_nested_body(MAX_DEPTH + 1): "over_limit",
        make_nested_body(12_000): "over_limit",
        make_body_with_member(f'"x": {"9" * (MAX_NUMBER_DIGITS + 1)}'): "over_limit",
        make_body_with_member(f'"{"k" * (MAX_KEY_LENGTH + 1)}": 1'): "over_limit",
        "[" * 5000: "invalid_json",
        make_nested_body(12_000) + " trailing": "invalid_json",
    }
    captures = [
        make_capture(n, parking_body=body) for n, body in enumerate(expected_reasons)
    ]
    parsed = runs.parse_parking(table(spark, "captures", captures)).select(
        "run_id",
        "parking.reject_reason",
        extract_json_path_types(col("parking_body")).alias("shapes"),
    )

    rows = sorted(parsed.collect())

    assert [row.reject_reason for row in rows] == list(expected_reasons.values())
    assert ("$.x" + "[]" * (MAX_DEPTH - 2), "array") in rows[0].shapes
    assert [row.shapes for row in rows[3:]] == [[("$", "over_limit")]] * 4 + [None] * 2
