"""End-to-end CLI tests in which each command reads the output of an earlier one."""

import pytest

from bayledger import cli
from bayledger.plans.catalogue import load_duckdb_sql, get_named_queries
from bayledger.schemas import FEEDS
from bayledger.sources import archives
from bayledger.sources.tables import TableReader, read_table
from bayledger.sources.versioned import VersionedTable
from bayledger.streaming.ingest import INGESTED_TABLES, read_ingested
from bayledger.streaming.replay import replay_landed_files
from tests.builders import collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands DATA and WORK to the input and temporary directories."""

    def run_command(command: str) -> None:
        command = command.replace(
            "FALLBACK", "--fallback-regions DATA/fallback_regions.parquet"
        )
        command = command.replace("CAPTURES", "--captures DATA/captures.parquet")
        args = ["--local", "8", *command.split()]
        cli.main(
            [
                arg.replace("DATA", awkward_dir).replace("WORK", str(tmp_path))
                for arg in args
            ]
        )

    return run_command


def test_list_prints_all_query_names(run, capsys):
    run("list")
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(get_named_queries())


def test_batch_and_stream_ingestion_match_after_compaction(
    spark, run, awkward_dir, tmp_path
):
    TableReader(spark, awkward_dir).captures.write.parquet(str(tmp_path / "inbox"))
    run("ingest-captures CAPTURES FALLBACK --output WORK/batch")
    run(
        "ingest-new --captures WORK/inbox FALLBACK --output WORK/stream --checkpoint WORK/progress"
    )
    run("compact traffic --history WORK/batch/traffic --table WORK/a")
    run("compact traffic --history WORK/stream/traffic --table WORK/b")
    batch_rows, stream_rows = (
        collect_sorted_rows(read_table(spark, "traffic_history", f"{tmp_path}/{x}"))
        for x in "ab"
    )
    assert batch_rows and batch_rows == stream_rows


def test_imports_and_queries_single_centre_csv_files(spark, run, awkward_dir, tmp_path):
    archives.unpack_history_files(
        TableReader(spark, awkward_dir).history_files, str(tmp_path / "csv")
    )
    run("import-csv --files WORK/csv/centre_id=1 --centre-id 5 --output WORK/data")
    run("query busiest_car_parks --data WORK/data --output WORK/answer")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (5, None, 5.0, 1),
        (5, "A", 1.0, 2),
        (5, "B", None, 3),
    ]


def test_ingests_landed_files(spark, run, awkward_dir, tmp_path):
    archives.unpack_landed_files(
        TableReader(spark, awkward_dir).landed_files, str(tmp_path / "in")
    )
    run("ingest-files --landing WORK/in FALLBACK --output WORK/out")
    assert not read_table(
        spark, "parking_history", str(tmp_path / "out" / "parking")
    ).isEmpty()


def test_landing_folders_are_streamed_merged_analysed_and_reconciled(
    spark, run, awkward_dir, tmp_path
):
    def collect_tables() -> list:
        return [
            collect_sorted_rows(read_ingested(spark, f"{tmp_path}/out", name))
            for name in INGESTED_TABLES
        ]

    def get_max_layers(name: str) -> int:
        return max(VersionedTable(spark, f"{tmp_path}/out/{name}").layers().values())

    for _ in replay_landed_files(
        TableReader(spark, awkward_dir).landed_files, f"{tmp_path}/in", 2
    ):
        run(
            "ingest-landing --landing WORK/in FALLBACK --output WORK/out --checkpoint WORK/done"
        )
    before_merge = collect_tables()
    assert [*map(get_max_layers, INGESTED_TABLES)] == [2] * 4

    run("merge-batches --histories WORK/out")

    assert [*map(get_max_layers, INGESTED_TABLES)] == [
        1
    ] * 4 and collect_tables() == before_merge
    run("analyse --histories WORK/out --output WORK/overview")
    assert not spark.read.parquet(f"{tmp_path}/overview").isEmpty()
    run("ingest-files --landing WORK/in FALLBACK --output WORK/csv")
    run(
        "reconcile traffic --csv WORK/csv/traffic --table WORK/out/traffic --output WORK/drift"
    )
    assert spark.read.parquet(f"{tmp_path}/drift").isEmpty()


def test_maintenance_commands_write_output_tables(spark, run, tmp_path):
    history_path = "DATA/parking_history.parquet"
    run(f"store parking --history {history_path} --table WORK/parking")
    run("store traffic --history DATA/traffic_history.parquet --table WORK/traffic")
    run("refresh-fallback CAPTURES FALLBACK --table WORK/maps")
    run("backfill CAPTURES --fallback-regions WORK/maps --table WORK/parking")
    run("catch-up CAPTURES --table WORK/traffic")
    run(
        "clean --parking-history WORK/parking --table WORK/readings --quarantine WORK/unusable"
    )
    run(f"start-summary --parking-history {history_path} --table WORK/summary")
    run("update-summary CAPTURES FALLBACK --table WORK/summary --update-no 1")
    for name in ("parking", "traffic", "maps", "readings", "unusable", "summary"):
        assert not VersionedTable(spark, str(tmp_path / name)).read().isEmpty()


def test_live_command_updates_and_prints_view(
    spark, run, awkward_dir, tmp_path, capsys
):
    TableReader(spark, awkward_dir).parking_history.write.parquet(
        str(tmp_path / "inbox")
    )
    run(
        "live availability-board --parking-history WORK/inbox "
        "--car-parks DATA/car_parks.parquet --view-dir WORK/board"
    )
    assert "Nördlich" in capsys.readouterr().out
