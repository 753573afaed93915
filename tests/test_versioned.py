import shutil

import pytest
from pyspark.sql.functions import raise_error

from bayledger.sources.folders import Folder
from bayledger.sources.versioned import WriteId, VersionedTable, overwrite_table
from tests.builders import parse_date, collect_sorted_rows

MONDAY = parse_date("2024-01-01")
TUESDAY = parse_date("2024-01-02")
FRIDAY = parse_date("2024-01-05")


def stop(*arguments):
    raise OSError("made up for the test")


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day DATE, n INT")


@pytest.fixture
def stored(spark, tmp_path, days) -> VersionedTable:
    overwrite_table(days((MONDAY, 1), (TUESDAY, 2), (FRIDAY, 5)), str(tmp_path), "day")
    return VersionedTable(spark, str(tmp_path))


def test_replace_dates_overwrites_or_clears_only_given_partitions(
    spark, tmp_path, stored, days
):
    friday_files = stored.read([FRIDAY]).inputFiles()
    stored.replace_dates(days((MONDAY, 10)), [MONDAY, TUESDAY])

    assert collect_sorted_rows(stored.read()) == [(MONDAY, 10), (FRIDAY, 5)]
    assert stored.read([FRIDAY]).inputFiles() == friday_files
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "day", "n") == [
        (MONDAY, 10),
        (FRIDAY, 5),
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_overwrite_archives_directories_from_another_application(spark, tmp_path, days):
    overwrite_table(days((MONDAY, 1), (TUESDAY, 2)), str(tmp_path / "first"), "day")
    copied_path = shutil.copytree(tmp_path / "first", tmp_path / "inherited")

    overwrite_table(days((FRIDAY, 5)), str(copied_path), "day")

    assert collect_sorted_rows(spark.read.parquet(str(copied_path)), "day", "n") == [
        (FRIDAY, 5)
    ]
    assert len(list(copied_path.glob("_retired/**/*.parquet"))) == 2


@pytest.mark.parametrize(
    ("step", "monday"), [("move", 1), ("create_text", 1), ("remove", 10)]
)
def test_interrupted_write_is_atomic_and_completes_on_retry(
    spark, tmp_path, stored, days, monkeypatch, step, monday
):
    def write(table: VersionedTable) -> None:
        table.replace_dates(days((MONDAY, 10)), [MONDAY], WriteId("a", 0))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, step, stop)
        write(stored)

    paths_after_failure = set(tmp_path.rglob("*"))
    reopened = VersionedTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [
        (MONDAY, monday),
        (TUESDAY, 2),
        (FRIDAY, 5),
    ]
    assert set(tmp_path.rglob("*")) == paths_after_failure

    write(reopened)
    expected = [(MONDAY, 10), (TUESDAY, 2), (FRIDAY, 5)]
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "day", "n") == expected
    )


def test_interrupted_initial_write_can_be_retried(spark, tmp_path, days, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "create_text", stop)
        overwrite_table(days((MONDAY, 1)), str(tmp_path))
    overwrite_table(days((MONDAY, 1)), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "n") == [(1,)]


@pytest.mark.parametrize("step", ["matches", "read_text"])
def test_concurrent_commits_during_read_cause_no_data_loss(
    spark, tmp_path, stored, days, monkeypatch, step
):
    original_method = getattr(Folder, step)

    def call_then_commit(folder: Folder, name: str):
        result = original_method(folder, name)
        monkeypatch.undo()
        stored.append(days((MONDAY, 7)))
        stored.append(days((MONDAY, 8)))
        return result

    monkeypatch.setattr(Folder, step, call_then_commit)
    snapshot_rows = collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read(), "n"
    )

    all_rows = [(1,), (2,), (5,), (7,), (8,)]
    assert snapshot_rows in (all_rows[:3], all_rows)
    assert (
        collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read(), "n")
        == all_rows
    )


def test_reader_keeps_snapshot_after_append_and_fails_on_rewritten_partition(
    spark, tmp_path, stored, days
):
    reader = VersionedTable(spark, str(tmp_path))
    stored.append(days((MONDAY, 7)))
    assert reader.read().count() == 3

    stored.replace_dates(days((MONDAY, 9)), [MONDAY])
    assert collect_sorted_rows(reader.read([FRIDAY])) == [(FRIDAY, 5)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|rewritten"):
        reader.read()


def test_out_of_order_writes_are_applied_exactly_once(stored, days):
    for batch_id in (5, 2, 3, 5, 4, 2):
        stored.append(days((MONDAY, 100 + batch_id)), WriteId("a", batch_id))
    assert collect_sorted_rows(stored.read().filter("n > 100"), "n") == [
        (102,),
        (103,),
        (104,),
        (105,),
    ]
    assert not stored.has(WriteId("a", 1))


def test_writes_are_idempotent_across_writers(spark, tmp_path, stored, days):
    for write_id in [
        WriteId("a", 0),
        WriteId("a", 1),
        WriteId("a", 1),
        WriteId("a", 0),
        WriteId("b", 0),
    ]:
        VersionedTable(spark, str(tmp_path)).append(days((MONDAY, 7)), write_id)
    assert VersionedTable(spark, str(tmp_path)).read().filter("n = 7").count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path, stored, days):
    failing_df = days((MONDAY, 1)).withColumn(
        "n", raise_error("made up for the test").cast("int")
    )
    with pytest.raises(Exception, match="made up for the test"):
        stored.replace(failing_df, WriteId("a", 0))
    reopened = VersionedTable(spark, str(tmp_path))
    assert reopened.read().count() == spark.read.parquet(str(tmp_path)).count() == 3
    assert not reopened.has(WriteId("a", 0))


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path, stored, days):
    VersionedTable(spark, str(tmp_path)).append(days((MONDAY, 7)))
    with pytest.raises(FileExistsError):
        stored.append(days((MONDAY, 8)))


def test_rejects_missing_or_incompatible_table_paths(spark, tmp_path, stored):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "elsewhere")).read()
    with pytest.raises(ValueError, match="split by day"):
        VersionedTable(spark, str(tmp_path), "month")
    stored.read().write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="other data"):
        overwrite_table(stored.read(), str(tmp_path / "plain"))
