"""Test building captures from synthetic landed files, some with deliberately invalid UTF-8."""

import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from bayledger.plans import ingestion
from bayledger.schemas import CAPTURES
from bayledger.sources.archives import unpack_landed_files
from bayledger.sources.landed import RESPONSE_FILES, scan_captures
from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql

COLUMNS = ["centre_id", "run_id", "captured_at", *RESPONSE_FILES]


def build_expected_captures(folder: str) -> pa.Table:
    column_by_filename = {name: column for column, name in RESPONSE_FILES.items()}
    runs_by_key = {}
    for file in pq.read_table(f"{folder}/landed_files.parquet").to_pylist():
        match = re.fullmatch(r"run_id=([1-9][0-9]{0,9})/(.*)", file["file_path"])
        if not (match and match[2] in column_by_filename and file["content"]):
            continue
        key = (
            file["centre_id"],
            int(match[1]),
            datetime.fromtimestamp(int(match[1]), UTC),
        )
        run = runs_by_key.setdefault(key, dict(zip(COLUMNS, key)))
        text = file["content"].decode(errors="replace")
        if match[2] == "page.html" or text.encode() == file["content"]:
            run[column_by_filename[match[2]]] = text
    return pa.Table.from_pylist(
        list(runs_by_key.values()), to_arrow_schema(CAPTURES)
    ).select(COLUMNS)


def test_capture_scan_returns_one_row_per_run(spark, folder):
    assert_same_rows(
        ingestion.capture_scan(spark, folder), build_expected_captures(folder)
    )


@pytest.mark.parametrize(
    "query", [ingestion.landed_files_ingest, ingestion.stream_landed_ingest]
)
def test_landed_ingest_run_log_matches_sql(spark, folder, tmp_path, query):
    sql = """
    WITH written AS (
        SELECT centre_id, run_id, 'parking' AS feed, car_park = '?' AS flagged, occupied AS amount
        FROM {{snapshots}}
        UNION ALL
        SELECT centre_id, run_id, 'traffic', alert_level = 'RED', occupancy FROM {{sent_hours}}
    )
    SELECT centre_id, run_id, feed, retrieved_at, reject_reason, n_rows,
           count(*) FILTER (flagged) AS n_flagged, sum(amount) AS value_sum
    FROM {{verdicts}} AS verdicts LEFT JOIN written USING (centre_id, run_id, feed) GROUP BY ALL
    """
    pq.write_table(build_expected_captures(folder), tmp_path / "runs.parquet")
    expected = run_sql(folder, sql, captures=str(tmp_path / "runs.parquet"))
    assert_same_rows(query(spark, folder), expected)


def test_invalid_utf8_replacement_in_pages_matches_python(spark, tmp_path):
    rng = random.Random(6)
    boundary_bytes = (
        b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    )
    content = bytes(rng.choices(boundary_bytes, k=20_000))
    root = str(tmp_path / "landing zone")
    unpack_landed_files(
        table(spark, "landed_files", [(1, "run_id=5/page.html", content)]), root
    )
    assert collect_sorted_rows(scan_captures(spark, root), "page_html") == [
        (content.decode(errors="replace"),)
    ]


def test_unpack_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../../escaped.json",
        "run_id=5/../run_id=6/page.html",
        "./run_id=7/page.html",
        "ok",
    ]
    files = table(spark, "landed_files", [(1, path, b"x") for path in paths])
    unpack_landed_files(files, str(tmp_path / "landing"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["ok"]


def test_scan_supports_partition_paths_and_globs(spark, tmp_path):
    runs = [(1, 100), (1, 250), (2, 200)]
    files = [(centre, f"run_id={run}/page.html", b"x") for centre, run in runs]
    unpack_landed_files(table(spark, "landed_files", files), str(tmp_path))

    def scan_run_keys(pattern: str) -> list[tuple]:
        captures = scan_captures(spark, f"{tmp_path}/{pattern}")
        assert captures.inputFiles() == []
        return collect_sorted_rows(captures, "centre_id", "run_id")

    assert scan_run_keys("centre_id=*") == runs
    assert scan_run_keys("centre_id=1/") == runs[:2]
    assert scan_run_keys("*/run_id=2*") == runs[1:]
    assert scan_run_keys("centre_id=2/run_id=200") == runs[2:]
    with pytest.raises(FileNotFoundError):
        scan_run_keys("centre_id=3")
    with pytest.raises(ValueError, match="last step"):
        scan_run_keys("*")
