"""Test CSV history reads and writes using synthetic lines, many deliberately malformed."""

import csv
import gzip
import io
import random

import pytest

from bayledger.sources import history_csv
from bayledger.sources.tables import read_table
from tests.builders import local_ts, parse_date, collect_sorted_rows, table

TIME = local_ts("2023-10-01 02:30:00")
HEADER = "retrieved_at,datestamp,hour,occupancy,alert_level"


def test_writes_header_crlf_and_minimal_quoting(spark, tmp_path):
    rows = [
        (1, TIME, parse_date("2023-10-02"), 9, 0.5, 'SHUT, "now"'),
        (1, TIME, None, 0, 1.25, " RED "),
        (1, TIME, None, 0, 1.25, ""),
        (1, TIME, None, 0, 1.25, None),
    ]
    history_df = table(spark, "traffic_history", rows).coalesce(1)
    reordered_df = history_df.select(*reversed(history_df.columns))
    history_csv.append_history(
        reordered_df, str(tmp_path / "new" / "traffic"), "traffic"
    )

    (file,) = (tmp_path / "new" / "traffic").glob("*.csv")
    assert file.read_bytes().decode() == (
        f"centre_id,{HEADER}\r\n"
        '1,2023-10-01 02:30:00,2023-10-02,9,0.5,"SHUT, ""now"""\r\n'
        "1,2023-10-01 02:30:00,,0,1.25, RED \r\n"
        "1,2023-10-01 02:30:00,,0,1.25,\r\n"
        "1,2023-10-01 02:30:00,,0,1.25,\r\n"
    )


def test_appends_round_trip_and_preserve_existing_files(spark, tmp_path):
    rng = random.Random(5)
    labels = [
        "".join(rng.choices(',"\\\n\r\t #aÜ😀', k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    rows = [
        (i, TIME, None, -1, rng.random() / 1e5, x)
        for i, x in enumerate([*labels, HEADER])
    ]
    history_df = table(spark, "traffic_history", rows)

    history_csv.append_history(history_df, str(tmp_path), "traffic")
    initial_files = {file: file.read_bytes() for file in tmp_path.glob("*.csv")}
    history_csv.append_history(history_df, str(tmp_path), "traffic")

    assert collect_sorted_rows(
        history_csv.read_history(spark, str(tmp_path), "traffic")
    ) == sorted(rows * 2)
    assert {file: file.read_bytes() for file in initial_files} == initial_files
    buffers = (
        io.StringIO(content.decode(), newline="") for content in initial_files.values()
    )
    stdlib_labels = [
        row["alert_level"] for buffer in buffers for row in csv.DictReader(buffer)
    ]
    assert sorted(stdlib_labels) == sorted([*labels, HEADER])


def test_each_file_has_one_header_even_with_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history_csv, "_ROWS_PER_FILE", 4)
    history_df = table(
        spark, "traffic_history", [(1, TIME, None, 0, 0.5, "RED")] * 20
    ).coalesce(2)
    for df in (history_df, history_df.limit(0)):
        history_csv.append_history(df, str(tmp_path), "traffic")

    files = [file.read_text().splitlines() for file in tmp_path.glob("[!.]*")]
    assert [[line for line in file if HEADER in line] for file in files] == [
        f[:1] for f in files
    ]
    assert (min(map(len, files)), max(map(len, files))) == (1, 5)
    assert history_csv.read_history(spark, str(tmp_path), "traffic").count() == 20


def test_gzip_output_matches_uncompressed_and_round_trips(spark, tmp_path):
    rows = [(i, TIME, None, 0, 0.5, 'a,"b"\r\nÜ\n') for i in range(500)]
    history_df = table(spark, "traffic_history", rows).coalesce(1)
    gzip_dir = str(tmp_path / "small")
    history_csv.append_history(history_df, str(tmp_path / "plain"), "traffic")
    history_csv.append_history(history_df, gzip_dir, "traffic", gzip=True)

    (plain_file,), (gzip_file,) = tmp_path.glob("plain/*.csv"), tmp_path.glob(
        "small/*.csv.gz"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 5
    assert collect_sorted_rows(read_table(spark, "traffic_history", gzip_dir)) == rows

    history_csv.append_history(history_df.limit(0), gzip_dir, "traffic", gzip=True)
    (header_only_file,) = tmp_path.glob("small/*.csv")
    assert header_only_file.read_bytes().decode() == f"centre_id,{HEADER}\r\n"
    assert (
        collect_sorted_rows(history_csv.read_history(spark, gzip_dir, "traffic"))
        == rows
    )


def test_parses_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    ts = "2023-10-01 02:30:00"
    valid_lines = {
        f"{ts},2023-10-02,1,0.5,RED ": (parse_date("2023-10-02"), 1, 0.5, "RED "),
        f'"{ts}","","2","1E-3","a,""b"""': (None, 2, 0.001, 'a,"b"'),
        f"{ts},,+3,-.5,": (None, 3, -0.5, None),
        f'{ts},,04,7,""': (None, 4, 7.0, None),
        f'{ts},,5,,6" \\high': (None, 5, None, '6" \\high'),
        f"{ts},,6,,a\rb": (None, 6, None, "a\rb"),
        f'{ts},,7,, "x"': (None, 7, None, ' "x"'),
        f'{ts},,8,,""""': (None, 8, None, '"'),
        f"{ts},,9,, ": (None, 9, None, " "),
    }
    malformed_lines = [
        "<<<<<<< ours",
        " ",
        f"{ts},2023-10-02,9,0.5",
        f"{ts},2023-10-02,9,0.5,RED,",
        f'{ts},2023-10-02,9,0.5,"SHUT, ""no',
        f'{ts},2023-10-02,"1,234",0.5,RED',
        f"{ts},2023-02-30,9,0.5,RED",
        f"{ts},2023-10-2,9,0.5,RED",
        *[f"{ts},,{hour},0.5,RED" for hour in ("n/a", "9.0", " 9", "2147483648")],
        *[f"{ts},,9,{ratio},RED" for ratio in ("NaN", "Infinity", "1d", "0x1p3")],
        *[f"{time},,9,0.5,RED" for time in ("", "2023-10-01", "2023-10-01 24:00:00")],
        f"2023-10-01 02:{ts},,9,0.5,RED",
    ]
    lines = [*malformed_lines, "", HEADER, *valid_lines]
    (tmp_path / "traffic.csv").write_bytes(
        ("\r\n".join(lines) + "\n" + "\n".join(lines)).encode()
    )

    scanned_df = history_csv.scan_centre_lines(
        spark, str(tmp_path / "traffic.csv"), "traffic", 7
    )

    actual = history_csv.get_valid_rows(scanned_df).orderBy("hour").collect()
    assert actual == [
        (7, "traffic", TIME, *values)
        for values in valid_lines.values()
        for _ in range(2)
    ]
    assert collect_sorted_rows(history_csv.bad_lines(scanned_df)) == [
        (7, "traffic", x) for x in sorted(malformed_lines * 2)
    ]


def test_scan_raises_without_centre_id(spark, tmp_path):
    (tmp_path / "traffic.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="centre"):
        history_csv.scan_centre_lines(spark, str(tmp_path), "traffic")


@pytest.mark.parametrize("start", ["", "\ufeff"])
def test_strips_carriage_return_only_before_line_feed(spark, tmp_path, start):
    line = "2023-10-01 02:30:00,,9,0.5,RED"
    for centre, ending in enumerate(["\r", "\r\n", "\n", ""]):
        (partition_dir := tmp_path / f"centre_id={centre}").mkdir()
        (partition_dir / "traffic.csv").write_bytes(
            f"{start}{line}\r\n{line}{ending}".encode()
        )

    valid_df = history_csv.get_valid_rows(
        history_csv.scan_centre_lines(spark, str(tmp_path), "traffic")
    )

    assert valid_df.count() == 8
    assert collect_sorted_rows(
        valid_df.filter("alert_level <> 'RED'"), "centre_id", "alert_level"
    ) == [(0, "RED\r")]


def test_multi_partition_read_preserves_only_final_carriage_return(spark, tmp_path):
    line = "2023-10-01 02:30:00,,9,0.5,RED\r"
    (tmp_path / "traffic.csv").write_bytes("\n".join([line] * 20_000).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4

    valid_df = history_csv.get_valid_rows(
        history_csv.scan_centre_lines(spark, str(tmp_path), "traffic", 7)
    )

    assert collect_sorted_rows(valid_df.groupBy("alert_level").count()) == [
        ("RED", 19_999),
        ("RED\r", 1),
    ]


def test_reads_complete_files_without_shuffle(spark, tmp_path):
    (tmp_path / "traffic.csv").write_bytes(
        b"2023-10-01 02:30:00,,9,0.5,RED\r\n" * 50_000
    )

    valid_df = history_csv.get_valid_rows(
        history_csv.scan_centre_lines(spark, str(tmp_path), "traffic", 7)
    )

    assert valid_df.toArrow().num_rows == 50_000
    plan = (
        valid_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
