"""Read runs from the landing directory: ``centre_id=<centre>/run_id=<epoch seconds>/<file>``.

Each run has three small files, far too many in total for Spark's file sources, which hold the full
listing on the driver. Instead, tasks list the tree level by level and then read each run's files,
so only directory names are shuffled and nothing is collected.
"""

import os
import re
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched, takewhile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    timestamp_seconds,
    try_validate_utf8,
)

from bayledger.session import get_shuffle_partitions
from bayledger.sources.folders import Folder
from bayledger.sources.task_files import resolve_shared_dir

# Maps each response column to its file name in a run directory.
RESPONSE_FILES = {
    "parking_body": "parking.json",
    "traffic_body": "traffic.json",
    "page_html": "page.html",
}

RAW_RUNS_SCHEMA = (
    f"centre_id BIGINT, run_id BIGINT, {' BINARY, '.join(RESPONSE_FILES)} BINARY"
)

_PARTITION_PREFIXES = ("centre_id=", "run_id=")
_RUN_FOLDER_PATTERN = r"/centre_id=(-?[0-9]+)/run_id=([1-9][0-9]{0,9})\z"
_NAMES_AT_ONCE = 10_000
_RUN_BATCH_SIZE = 128


def scan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Read the response files under ``root`` into one row per run.

    ``root`` is the parent of the centre directories, or a single centre or run directory. It may
    contain the wildcards ``*``, ``?`` and ``[]``, as in ``landing/centre_id=*/run_id=16960*``.

    A missing or empty file counts as a failed fetch, as does JSON that is not valid UTF-8. The HTML
    page is only searched, so its invalid bytes are replaced instead. Other files are ignored.
    """
    location, runs = list_runs(spark, root)
    return to_captures(
        runs.mapInArrow(partial(read_runs, location=location), RAW_RUNS_SCHEMA)
    )


def list_runs(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Return the base URI and each run directory's ``centre_id``, ``run_id`` and ``folder``."""
    location, patterns = _split_root(spark, root)
    n_partitions = get_shuffle_partitions(spark)
    folders = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    for pattern in patterns:
        folders = _list_subfolders(folders, location, pattern).repartition(
            n_partitions, "folder"
        )

    full_path = concat(lit(location), "folder")
    runs = folders.select(
        regexp_extract(full_path, _RUN_FOLDER_PATTERN, 1)
        .try_cast("bigint")
        .alias("centre_id"),
        regexp_extract(full_path, _RUN_FOLDER_PATTERN, 2)
        .try_cast("bigint")
        .alias("run_id"),
        "folder",
    ).filter(col("centre_id").isNotNull())
    return location, runs


def read_runs(
    listed: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``RAW_RUNS_SCHEMA`` batches within a task, skipping runs with no responses."""
    file_system, base = resolve_shared_dir(location)
    for batch in listed:
        for start in range(0, len(batch), _RUN_BATCH_SIZE):
            chunk = batch.slice(start, _RUN_BATCH_SIZE)
            runs = [
                _read_run(file_system, base + name)
                for name in chunk["folder"].to_pylist()
            ]
            for column, file_name in RESPONSE_FILES.items():
                contents = pa.array([run.get(file_name) for run in runs], pa.binary())
                chunk = chunk.append_column(column, contents)
            if any(runs):
                yield chunk.drop_columns("folder").filter([bool(run) for run in runs])


def to_captures(raw_runs: DataFrame) -> DataFrame:
    """Decode the responses as UTF-8 and derive ``captured_at`` from ``run_id``."""
    return raw_runs.select(
        "centre_id",
        "run_id",
        timestamp_seconds("run_id").alias("captured_at"),
        try_validate_utf8(col("parking_body").cast("string")).alias("parking_body"),
        try_validate_utf8(col("traffic_body").cast("string")).alias("traffic_body"),
        make_valid_utf8(col("page_html").cast("string")).alias("page_html"),
    )


def _split_root(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """Split ``root`` into its wildcard-free prefix and a glob per level down to the runs."""
    segments = str(root).rstrip("/").split("/")
    if not segments[-1].startswith(_PARTITION_PREFIXES[1]):
        missing = (
            _PARTITION_PREFIXES[1:]
            if segments[-1].startswith(_PARTITION_PREFIXES[0])
            else _PARTITION_PREFIXES
        )
        if missing == _PARTITION_PREFIXES and re.search(r"[*?\[]", segments[-1]):
            raise ValueError(
                f"say what the last step of {root} matches: centre_id=* or run_id=*"
            )
        segments += [f"{prefix}*" for prefix in missing]
    base_segments = list(
        takewhile(lambda segment: not re.search(r"[*?\[]", segment), segments)
    )
    folder = Folder(spark, "/".join(base_segments) or ".")
    if not folder.exists:
        raise FileNotFoundError(f"{folder.path} is no folder")
    return folder.qualified, segments[len(base_segments) :]


def _list_subfolders(folders: DataFrame, location: str, pattern: str) -> DataFrame:
    def list_matching_dirs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_shared_dir(location)
        for parent in (
            parent for batch in batches for parent in batch["folder"].to_pylist()
        ):
            names = _iter_folder_names(file_system, base + parent)
            matches = (
                f"{parent}/{name}" for name in names if fnmatchcase(name, pattern)
            )
            for chunk in batched(matches, _NAMES_AT_ONCE):
                yield pa.record_batch({"folder": chunk})

    return folders.mapInArrow(list_matching_dirs, "folder STRING")


def _iter_folder_names(file_system: FileSystem, folder: str) -> Iterator[str]:
    """Yield subdirectory names.

    Local mounts are streamed with no per-entry stat call. For other file systems, Arrow loads the
    full listing.
    """
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (entry.name for entry in entries if entry.is_dir())
    else:
        entries = file_system.get_file_info(FileSelector(folder))
        yield from (
            entry.base_name for entry in entries if entry.type == FileType.Directory
        )


def _read_run(file_system: FileSystem, folder: str) -> dict[str, bytes]:
    responses = {}
    for entry in file_system.get_file_info(FileSelector(folder)):
        if entry.base_name in RESPONSE_FILES.values() and entry.is_file and entry.size:
            with file_system.open_input_file(entry.path) as file:
                responses[entry.base_name] = file.read()
    return responses
