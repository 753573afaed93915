"""Versioned Parquet tables that can be updated in place without losing or duplicating rows.

Overwriting a Parquet directory deletes before it writes, so a job that fails midway loses the table
it was merging into. Here new rows are written under ``_staging``, moved into their own version
directory and committed by a small manifest. Superseded directories are removed only after that.

Opening or reading a table never modifies it. A reader is pinned to the manifest it loaded, so it
sees only complete writes and is unaffected by appends. If a rewrite removes directories that it
still needs, the read fails rather than returning partial results.

A table supports one writer at a time, which also cleans up after any interrupted writer. Between
writes, a plain Parquet read of the directory therefore returns each row exactly once. A superseded
directory is deleted only by the application that wrote it. Otherwise it is moved to ``_retired``,
for its owner to expire.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bayledger.sources.folders import Folder

# For tables meant to save storage. Unlike Snappy, zstd also compresses numeric columns well.
COMPACTION_CODEC = "zstd"

_MANIFESTS = "_manifests"
_STAGING = "_staging"
_RETIRED = "_retired"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 48

# A task that writes more date partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_DATE_PARTITIONS = _OPEN_FILES - 1

# Directories and manifests that this application wrote and has not yet superseded.
_own_paths: set[str] = set()


class WriteId(NamedTuple):
    """Idempotency key that makes a repeated write a no-op. Numbers may arrive out of order."""

    source: str
    number: int


class VersionedTable:
    """A table at ``path``, optionally partitioned by the non-null date columns ``split_by``.

    The last partition column is the most granular; *dates* in the methods below are its values.
    """

    def __init__(
        self, spark: SparkSession, path: str, *split_by: str, codec: str | None = None
    ):
        self._codec = codec
        self._spark = spark
        self._folder = Folder(spark, path)
        self._manifest = self._newest_manifest() or {
            "version": 0,
            "split_by": list(split_by),
            "folders": [],
            "applied": {},
            "displaced": [],
        }
        if split_by and list(split_by) != self.split_by:
            stored, requested = (
                ", ".join(columns) for columns in (self.split_by, split_by)
            )
            raise ValueError(
                f"{path} is split by {stored or 'nothing'}, not by {requested}"
            )

    @property
    def split_by(self) -> list[str]:
        return self._manifest["split_by"]

    @property
    def exists(self) -> bool:
        return self._manifest["version"] > 0

    def has(self, write_id: WriteId | None) -> bool:
        """Return whether ``write_id`` has already been committed."""
        ranges = self._manifest["applied"].get(write_id.source, []) if write_id else []
        return any(first <= write_id.number <= last for first, last in ranges)

    def dates_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates in ``df``; being dates, they are few in number."""
        return [row[0] for row in df.select(self.split_by[-1]).distinct().collect()]

    def layers(self) -> Counter[date]:
        """Return the number of writes that contribute rows to each date partition."""
        return Counter(map(_parse_partition_date, self._manifest["folders"]))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the snapshot this instance opened or last wrote, optionally pruned to ``dates``."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        folders = self._manifest["folders"]
        if dates is not None:
            folders = list(filter(_make_partition_filter(dates), folders))
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        df = reader.parquet(*(f"{self._folder.path}/{folder}" for folder in folders))
        # Spark has now listed the files. The listing is complete unless a directory was superseded.
        if not set(folders) <= set(self._newest_manifest()["folders"]):
            raise FileNotFoundError(
                f"{self._folder.path} was rewritten after it was opened"
            )
        return df.select(*schema.names)

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, lambda folder: True, write_id)

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date], write_id: WriteId | None = None
    ) -> None:
        """Drop the ``dates`` partitions and append ``df``, which may hold any dates, atomically."""
        self._write(df, _make_partition_filter(dates), write_id)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append ``df`` without modifying existing files."""
        self._write(df, lambda folder: False, write_id)

    def _manifest_names(self) -> list[str]:
        return self._folder.matches(f"{_MANIFESTS}/*.json")

    def _newest_manifest(self) -> dict | None:
        """Load the latest manifest, retrying if a concurrent commit swaps it.

        During a swap, a listing may miss both manifests or return one that is then removed.
        """
        while names := self._manifest_names() or self._manifest_names():
            try:
                return json.loads(self._folder.read_text(names[-1]))
            except Py4JJavaError:
                if self._folder.holds(names[-1]):
                    raise
        return None

    def _write(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        write_id: WriteId | None,
    ) -> None:
        self._clear_away()
        if not self.has(write_id):
            self._commit(df, should_replace, write_id)
            self._clear_away()

    def _commit(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        write_id: WriteId | None,
    ) -> None:
        version = self._manifest["version"] + 1
        version_dir = f"version={version}-{uuid.uuid4().hex[:12]}"
        orphaned = self._folder.matches(f"version={version}-{'[0-9a-f]' * 12}")
        if not self.exists and self._folder.matches("[!._]*") != orphaned:
            raise FileExistsError(
                f"{self._folder.path} holds other data, which would be doubled"
            )
        if self.split_by:
            _enable_concurrent_writers(df.sparkSession)
        staging_path = f"{self._folder.path}/{_STAGING}/{version_dir}"
        df.write.parquet(
            staging_path, partitionBy=self.split_by, compression=self._codec
        )

        manifest_name = _manifest_path(version)
        if any(existing >= manifest_name for existing in self._manifest_names()):
            raise FileExistsError(f"another writer has changed {self._folder.path}")
        self._folder.move(f"{_STAGING}/{version_dir}", version_dir)
        previous = self._manifest["folders"]
        applied = dict(self._manifest["applied"])
        if write_id:
            applied[write_id.source] = _add_to_ranges(
                applied.get(write_id.source, []), write_id.number
            )
        retained = [folder for folder in previous if not should_replace(folder)]
        added = self._folder.matches(
            "/".join([version_dir, *(f"{c}=*" for c in self.split_by)])
        )
        stale_versions = {version_dir, *map(_parse_version, previous)} - set(
            map(_parse_version, retained + added)
        )
        stale_partitions = [
            f
            for f in filter(should_replace, previous)
            if _parse_version(f) not in stale_versions
        ]
        manifest = {
            "version": version,
            "split_by": self.split_by,
            "schema": df.schema.jsonValue(),
            "folders": retained + added,
            "applied": applied,
            "displaced": [*orphaned, *sorted(stale_versions), *stale_partitions],
        }
        self._folder.create_text(manifest_name, json.dumps(manifest))
        self._manifest = manifest
        _own_paths.update(
            f"{self._folder.path}/{name}" for name in (manifest_name, version_dir)
        )

    def _clear_away(self) -> None:
        """Delete or retire the paths that the loaded manifest superseded, and nothing newer."""
        current_manifest = _manifest_path(self._manifest["version"])
        older_manifests = [
            name for name in self._manifest_names() if name < current_manifest
        ]
        for name in [*self._manifest["displaced"], *older_manifests]:
            path, root = (
                f"{self._folder.path}/{part}" for part in (name, _parse_version(name))
            )
            if _own_paths & {path, root}:
                _own_paths.discard(path)
                self._folder.remove(name)
            else:
                self._folder.move(
                    name, f"{_RETIRED}/{self._manifest['version']}/{name}"
                )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per date partition, unless the session already sets a limit.

    Without this, every task buffers and sorts all its rows before writing any. The setting is not
    restored afterwards, since other threads may also be writing.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


def _manifest_path(version: int) -> str:
    return f"{_MANIFESTS}/{version:012d}.json"


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _make_partition_filter(dates: Iterable[date]) -> Callable[[str], bool]:
    selected_dates = set(dates)
    return lambda folder: _parse_partition_date(folder) in selected_dates


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add ``number`` to ``ranges``, merging adjacent ones so that a stream needs only one range."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged


def overwrite_table(
    df: DataFrame, path: str, *split_by: str, codec: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table.

    ``codec`` overrides the session's Parquet compression codec.
    """
    table = VersionedTable(df.sparkSession, path, *split_by, codec=codec)
    table.replace(df)
    return table.read()
