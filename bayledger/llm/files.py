"""Direct file I/O from tasks, for binary formats that Spark has no data source for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from bayledger.sources.folders import Folder
from bayledger.sources.task_files import resolve_file_system, resolve_shared_dir


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create the folder ``path``, which must be absent or empty, and return it fully qualified."""
    folder = Folder(spark, path)
    if folder.names("."):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return Folder(spark, folder.qualified)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` once the write completes.

    Readers never see partial output from a failed task, and task retries are idempotent.
    """
    parent, _, name = location.rpartition("/")
    file_system, folder = resolve_shared_dir(parent)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")
