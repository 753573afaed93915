"""Extract files archived in a table, one row per file, into a directory tree."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from bayledger.sources.folders import Folder
from bayledger.sources.task_files import resolve_shared_dir

# An empty, "." or ".." path segment resolves to a different file, possibly outside the root.
_UNSAFE_PATH_PATTERN = r"(^|/)\.{0,2}(/|\z)"


def unpack_landed_files(landed_files: DataFrame, root: str) -> None:
    """Write each response to ``<root>/centre_id=<centre>/<file_path>``."""
    safe_files = landed_files.filter(~col("file_path").rlike(_UNSAFE_PATH_PATTERN))
    _unpack(safe_files, col("file_path"), root)


def unpack_history_files(history_files: DataFrame, root: str) -> None:
    """Write each CSV history to ``<root>/centre_id=<centre>/<feed>.csv``."""
    known_feed_files = history_files.filter(col("feed").isin("parking", "traffic"))
    _unpack(known_feed_files, concat("feed", lit(".csv")), root)


def _unpack(files: DataFrame, file_path: Column, root: str) -> None:
    """Write the files from tasks through Arrow, since Spark has no writer for named binary files.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    folder = Folder(files.sparkSession, root)
    folder.create()
    location = folder.qualified

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_shared_dir(location)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file_system.create_dir(f"{base}/{path.rpartition('/')[0]}")
                with file_system.open_output_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_py())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files.select(
        concat(lit("centre_id="), "centre_id", lit("/"), file_path).alias("path"),
        col("content").cast("binary"),
    ).mapInArrow(write_files, "n_files BIGINT").write.format("noop").mode(
        "append"
    ).save()
