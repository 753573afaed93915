"""Small synthetic tables dense in edge cases that are rare in real data: ties, duplicates, boundary
values, runs within the same second or across midnight, and deliberately malformed responses.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bayledger.schemas import TABLE_SCHEMAS
from tests.builders import local_ts, page, parking_body, traffic_body, utc_ts

# Gaps in seconds, at and adjacent to every threshold used by the reports.
GAP_SECONDS = [
    0,
    1,
    59,
    900,
    1799,
    1800,
    2699,
    2700,
    3600,
    3601,
    5400,
    5401,
    7200,
    7201,
]
VALID_COUNTS = [
    (95, 5),
    (96, 4),
    (94, 6),
    (100, 0),
    (10, 90),
    (9, 91),
    (50, 50),
    (96, 104),
    (0, 100),
]
INVALID_COUNTS = [(None, 5), (5, None), (-1, 7), (7, -1), (0, 0), (65535, 3)]
ALERT_LEVELS = (
    ["RED"] * 5 + ["GREEN"] * 4 + ["YELLOW", None, "red", "RED ", 'SHUT, "now"']
)
OCCUPANCY_RATIOS = [0.0, 0.1, 0.2, 0.3, 0.85, 1.0, 1.25, -1.0]
CENTRE_IDS = [1, 1, 1, 2, 3, -4]


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in TABLE_SCHEMAS})


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    captures = _generate_captures(rng)
    parking = _generate_parking_history(rng)
    extra_wednesday_rows = [
        (c, t - timedelta(weeks=1), *rest) for c, t, *rest in parking if t.day == 20
    ]
    return _write(
        output_dir,
        {
            "captures": captures,
            "parking_history": parking + extra_wednesday_rows,
            "parking_archive": [
                (c, t - timedelta(weeks=8), *rest[:3]) for c, t, *rest in parking
            ],
            "traffic_history": _generate_traffic_history(rng),
            "fallback_regions": [(c, f"r-{x}", x) for c in (1, 2, 9) for x in "ABCEF"],
            "car_parks": [
                (1, "A", "Nördlich"),
                (1, "D", "Staff"),
                (2, "B", ""),
                (9, "A", "None"),
            ],
            "landed_files": _build_landed_files(captures),
            "history_files": _build_history_files(),
        },
    )


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_timestamps(
    rng: random.Random, start: str, end: str, gap_seconds: list[int]
):
    ts = local_ts(start)
    while ts < local_ts(end):
        yield ts
        ts += timedelta(seconds=rng.choice(gap_seconds))
        if rng.random() < 0.2:
            ts = ts.replace(minute=0, second=0) + timedelta(hours=1)


def _generate_parking_history(rng: random.Random) -> list[tuple]:
    rows = [(7, local_ts("2023-09-25 08:00:00"), "A", None, None, None, None)]
    for centre_id in CENTRE_IDS:
        counts = {}
        for ts in _generate_timestamps(
            rng, "2023-09-20", f"2023-10-0{abs(centre_id) % 2 + 1} 12:00", GAP_SECONDS
        ):
            totals = rng.choice(VALID_COUNTS + INVALID_COUNTS)
            for car_park in rng.choices("AAABBBCD?", k=rng.randint(1, 7)):
                if car_park not in counts or rng.random() < 0.1:
                    counts[car_park] = rng.choice(VALID_COUNTS)
                reported_counts = (
                    rng.choice(INVALID_COUNTS)
                    if rng.random() < 0.03
                    else counts[car_park]
                )
                rows.append((centre_id, ts, car_park, *reported_counts, *totals))
    rng.shuffle(rows)
    return rows


def _generate_traffic_history(rng: random.Random) -> list[tuple]:
    rows = []
    for centre_id in CENTRE_IDS:
        timestamps = _generate_timestamps(
            rng, "2023-09-18", "2023-10-02", [0, 1800, 21600, 43200, 86400]
        )
        for ts in [*timestamps, local_ts("2023-09-25 00:00:00")]:
            for days_ahead in rng.sample([-1, 0, 0, 1, 2, 6, 7, None], 4):
                day = (
                    None
                    if days_ahead is None
                    else ts.date() + timedelta(days=days_ahead)
                )
                for hour in rng.sample([*range(25), 0, 900], 20):
                    row = (
                        centre_id,
                        ts,
                        day,
                        hour,
                        rng.choice(OCCUPANCY_RATIOS),
                        rng.choice(ALERT_LEVELS),
                    )
                    rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_captures(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(body: str) -> str | None:
        return rng.choice(
            [body] * 7 + [None, None, None, "", body[:-1], body + "x", "[]", "{}"]
        )

    rows = []
    for run_id in rng.sample(range(1, 10_000), 400):
        captured_at = utc_ts("2023-09-30 13:00:00") + timedelta(
            hours=rng.choice([-49, -24, 0, 0, 1, 1, 2, 3, 24]),
            seconds=rng.choice([0, 0, 1, 60, 120, 1799, 1800, 3599]),
            microseconds=rng.choice([0, 0, 1, 999_999]),
        )
        landed_at = captured_at + timedelta(hours=rng.choice([0, 0, 0, 1, 2, 50]))
        region_ids = [f"r-{x}" for x in "ABCEF"] + rng.sample(
            ["r-A", "r-D", "new", "R-A", None, 7], 2
        )
        reported_ids = region_ids[: rng.choice([0, 4, 5, 5, 7])]
        entries = [
            (region_id, *rng.choice(VALID_COUNTS + INVALID_COUNTS))
            for region_id in reported_ids
        ]
        regions = [(f"r-{x}", f"{x} - Deck {x}") for x in "ABCEF" if rng.random() < 0.9]
        regions += rng.choice(
            [[]] * 5 + [[("new", "B - Deck A")], [("r-A", "D - Dach\nÖst")]]
        )
        rng.shuffle(regions)
        days = [
            (
                day,
                *[
                    (f"{day}T{h}:00", rng.random(), rng.choice(ALERT_LEVELS))
                    for h in hours
                ],
            )
            for day in rng.sample(
                ["2023-09-30", "2023-10-01", "2023-10-07"], rng.randint(0, 3)
            )
            for hours in [rng.choices(["00", "09", "23", "24"], k=rng.randint(0, 3))]
        ]
        rows.append(
            (
                run_id,
                rng.choice(CENTRE_IDS),
                captured_at,
                landed_at.replace(microsecond=0),
                rng.choice(["dispatch", "dispatch", "schedule", "Dispatch", None]),
                maybe_corrupt(
                    parking_body(
                        *entries, totals=rng.choice(VALID_COUNTS + INVALID_COUNTS)
                    )
                ),
                maybe_corrupt(traffic_body(*days)),
                rng.choice([page(*regions)] * 4 + [None, "<html></html>"]),
            )
        )
    return rows


def _build_landed_files(captures: list[tuple]) -> list[tuple]:
    files = [
        (centre_id, f"run_id={1_696_000_000 + run_id}/{name}", text.encode())
        for run_id, centre_id, _, _, _, *responses in captures[:40]
        for name, text in zip(("parking.json", "traffic.json", "page.html"), responses)
        if text is not None
    ]
    unexpected_paths = [
        "run_id=05/parking.json",
        "run_id=12345678901/parking.json",
        "run_id=6-retry/page.html",
        "run_id=7/Parking.JSON",
        "run_id=7/old/parking.json",
        "old/run_id=7/parking.json",
        "centre_id=2/run_id=7/parking.json",
        "run_id=8 (copy)/page.html",
        "run_id=9/page.html.gz",
        "parking.json",
    ]
    return [
        *files,
        *[(1, path, b"{}") for path in unexpected_paths],
        (1, "run_id=5/parking.json", b'{"a": "\xff"}'),
        (2, "run_id=5/page.html", b"\xe2\x82 \x80\x80 \xf0\x9f\x98"),
    ]


def _build_history_files() -> list[tuple]:
    parking_csv = (
        "retrieved_at,car_park,occupied,vacant,total_occupied,total_vacant\r\n"
        "2023-10-01 02:30:00,A,1,2,3,4\r\n"
        '2023-10-01 02:30:00,,"5",,-3,4\r\n'
        "<<<<<<< ours\r\n"
        "2023-10-01 02:30:00,B,n/a,2,3,4\r\n"
        "2023-10-01 03:00:00,B,,2,3,4"
    )
    traffic_csv = (
        "2023-10-01 02:30:00,2023-10-01,9,5e-05,RED\n\n"
        "2023-10-01 02:30:00,,900,-1.0,RED\n"
        '2023-10-01 02:30:00,2023-10-02,9,1,"SHUT, ""now"""\n'
        "2023-10-01 02:30:00,2023-02-30,9,0.5,RED\n"
        "2023-10-01 02:30:00,2023-10\n"
    )
    return [
        (1, "parking", parking_csv),
        (1, "traffic", traffic_csv),
        (2, "parking", ""),
    ]
