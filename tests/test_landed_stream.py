"""Test streaming ingestion of landed run folders, using synthetic responses."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bayledger.sources import landed
from bayledger.sources.folders import Folder
from bayledger.streaming import arrivals
from bayledger.streaming.ingest import ingest_landed_stream, read_ingested
from tests.builders import parking_body, collect_sorted_rows, table
from tests.restarts import delete_last_commit


def land_run_folder(root: Path, centre_id: int, run_id: int) -> None:
    """Atomically add a run folder to the landing zone, with mtimes backdated to the run time."""
    staging_dir = root / f"centre_id={centre_id}" / f".draft-{run_id}"
    staging_dir.mkdir(parents=True)
    (staging_dir / "parking.json").write_text(parking_body(("r", run_id, 0)))
    for path in (staging_dir / "parking.json", staging_dir):
        os.utime(path, (run_id, run_id))
    staging_dir.rename(staging_dir.with_name(f"run_id={run_id}"))


def ingest(spark, work: Path, **options) -> None:
    landing_dir, output_dir, checkpoint_dir = (
        str(work / name) for name in ("in", "out", "progress")
    )
    ingest_landed_stream(
        landing_dir,
        table(spark, "fallback_regions", []),
        output_dir,
        checkpoint_dir,
        **options,
    )


def collect_ingested_rows(spark, work: Path) -> list[tuple]:
    return collect_sorted_rows(
        read_ingested(spark, str(work / "out"), "parking"), "centre_id", "occupied"
    )


def test_late_runs_and_new_centres_are_ingested_exactly_once_across_restarts(
    spark, tmp_path
):
    land_run_folder(tmp_path / "in", 1, 2000)
    ingest(spark, tmp_path)
    delete_last_commit(tmp_path / "progress")
    land_run_folder(tmp_path / "in", 1, 1000)
    land_run_folder(tmp_path / "in", 2, 2000)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "in").rglob("*")
    }

    for _ in range(2):
        ingest(spark, tmp_path)
        assert collect_ingested_rows(spark, tmp_path) == [
            (1, 1000),
            (1, 2000),
            (2, 2000),
        ]

    offset_files = sorted(tmp_path.glob("progress/offsets/[0-9]*"))
    assert [file.read_text().splitlines()[-1] for file in offset_files] == [
        '{"sweep": 1}',
        '{"sweep": 2}',
    ]
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "in").rglob("*")
    } == mtimes_before


def test_running_stream_discovers_new_folders(spark, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / "progress" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    land_run_folder(tmp_path / "in", 1, 2000)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest, spark, tmp_path, continuous=True, sweep_every_s=1)
        try:
            wait_for_batch(0)
            land_run_folder(tmp_path / "in", 1, 1000)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result() is None and collect_ingested_rows(spark, tmp_path) == [
        (1, 1000),
        (1, 2000),
    ]


def test_centre_runs_are_listed_and_read_in_chunks_after_failed_journal_commit(
    spark, tmp_path, monkeypatch
):
    def fail_before_commit(folder: Folder, name: str, text: str) -> None:
        if name.startswith("sweeps/"):
            raise OSError("made up for the test")
        original_create_text(folder, name, text)

    original_create_text = Folder.create_text
    monkeypatch.setattr(landed, "_NAMES_AT_ONCE", 7)
    monkeypatch.setattr(arrivals, "_RUNS_PER_TASK", 10)
    journal = arrivals.ArrivalJournal(
        spark, str(tmp_path / "in"), str(tmp_path / "journal")
    )
    land_run_folder(tmp_path / "in", 1, 500)
    assert journal.sweep() == 1
    for run_id in range(1, 201):
        land_run_folder(tmp_path / "in", 1, run_id)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "create_text", fail_before_commit)
        journal.sweep()

    assert [journal.sweep(), journal.sweep()] == [2, 2]

    options = {"tree": f"file:{tmp_path}/in", "journal": f"file:{tmp_path}/journal"}
    reader = arrivals.LandedRuns(options).streamReader(None)
    run_ids_by_partition = [
        [
            run_id
            for batch in reader.read(partition)
            for run_id in batch["run_id"].to_pylist()
        ]
        for partition in reader.partitions({"sweep": 1}, reader.latestOffset())
    ]
    assert (
        sorted(sum(run_ids_by_partition, [])) == list(range(1, 201))
        and max(map(len, run_ids_by_partition)) == 10
    )
