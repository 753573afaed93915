"""A streaming source over run directories whose memory use doesn't grow with the runs processed.

Spark's file source lists the tree on the driver and tracks every file it has seen. A timestamp
cannot serve as the offset either, because a late-arriving directory has an old name and may contain
old files. Instead, each scan (``sweep``) lists the tree in tasks, anti-joins against the table of
directories already seen, and records the rest under the next scan number. That number is the
source's offset and the listing files are its input partitions, so a replayed batch reads the same
runs.

    seen/          every directory listed so far, partitioned by run date
    lists/<name>/  the new directories found by one scan
    sweeps/<n>     the path of scan n's listing; writing this file commits the scan
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from bayledger.functions import clock
from bayledger.jobs.upsert import LayeredUpsert
from bayledger.sources.folders import Folder
from bayledger.sources.landed import RAW_RUNS_SCHEMA, to_captures, list_runs, read_runs
from bayledger.sources.task_files import resolve_shared_dir
from bayledger.sources.versioned import WriteId

_RUNS_PER_TASK = 512
_FIRST_SEEN_UPSERT = LayeredUpsert(
    keys=["folder", "run_date"], split_by="run_date", measures={"sweep": F.min}
)


class ArrivalJournal:
    """Records the run directories under ``landing_dir`` in ``journal_dir``, in discovery order."""

    def __init__(self, spark: SparkSession, landing_dir: str, journal_dir: str):
        self._spark = spark
        self._landing_dir = landing_dir
        self._journal = Folder(spark, journal_dir)
        self._journal.create()

    def sweep(self) -> int:
        """Scan for new run directories, record them and return the latest scan number.

        An empty scan is not committed, unless it is the first.
        """
        journal = self._journal
        seen_dir = f"{self._journal.path}/seen"
        _, runs = list_runs(self._spark, self._landing_dir)
        if last_scan := _find_latest_scan_number(journal.qualified):
            # Mark the previous scan's runs as seen first, so a crash between scans loses nothing.
            run_date = clock.to_date(clock.to_local_time(timestamp_seconds("run_id")))
            previous_runs = self._list(journal.read_text(f"sweeps/{last_scan}"), runs)
            previous_runs = previous_runs.withColumns(
                {"run_date": run_date, "sweep": lit(last_scan)}
            )
            _FIRST_SEEN_UPSERT.apply(
                previous_runs, seen_dir, WriteId("sweep", last_scan)
            )
            new_runs = runs.join(
                _FIRST_SEEN_UPSERT.unmerged(self._spark, seen_dir),
                "folder",
                "left_anti",
            )
            runs = new_runs.select(*runs.columns)

        listing = f"lists/{uuid.uuid4().hex}"
        runs.write.option("maxRecordsPerFile", _RUNS_PER_TASK).parquet(
            f"{journal.path}/{listing}"
        )
        if last_scan and self._list(listing, runs).isEmpty():
            journal.remove(listing)
            return last_scan
        journal.create_text(f"sweeps/{last_scan + 1}", listing)
        return last_scan + 1

    def stream(self) -> DataFrame:
        """Stream one row per run from every scan, in the format of ``landed.scan_captures``."""
        self._spark.dataSource.register(LandedRuns)
        location, _ = list_runs(self._spark, self._landing_dir)
        reader = self._spark.readStream.format(LandedRuns.name())
        return to_captures(reader.load(tree=location, journal=self._journal.qualified))

    def _list(self, name: str, template_df: DataFrame) -> DataFrame:
        return self._spark.read.schema(template_df.schema).parquet(
            f"{self._journal.path}/{name}"
        )


class LandedRuns(DataSource):
    """Streams raw responses for the runs under option ``tree`` listed in option ``journal``."""

    @classmethod
    def name(cls) -> str:
        return "landed_runs"

    def schema(self) -> str:
        return RAW_RUNS_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _JournalStreamReader(self.options["tree"], self.options["journal"])


class _JournalStreamReader(DataSourceStreamReader):
    def __init__(self, tree: str, journal: str):
        self._tree, self._journal = tree, journal

    def initialOffset(self) -> dict:
        return {"sweep": 0}

    def latestOffset(self) -> dict:
        return {"sweep": _find_latest_scan_number(self._journal)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_system, base = resolve_shared_dir(self._journal)
        files = []
        for scan_number in range(start["sweep"] + 1, end["sweep"] + 1):
            with file_system.open_input_stream(
                f"{base}/sweeps/{scan_number}"
            ) as commit_file:
                files += file_system.get_file_info(
                    FileSelector(f"{base}/{commit_file.read().decode()}")
                )
        paths = sorted(file.path for file in files if file.extension == "parquet")
        return [*map(InputPartition, paths)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = resolve_shared_dir(self._journal)
        with pq.ParquetFile(partition.value, filesystem=file_system) as listing_file:
            yield from read_runs(listing_file.iter_batches(), self._tree)


def _find_latest_scan_number(journal: str) -> int:
    """Find the latest scan by binary search. Numbers are contiguous from 1, so none are listed."""
    file_system, base = resolve_shared_dir(journal)

    def is_missing(scan_number: int) -> bool:
        return not file_system.get_file_info(f"{base}/sweeps/{scan_number}").is_file

    return bisect_left(range(1, 2**31), True, key=is_missing)
