"""Staged appends to multiple directories of part files, committed as a single delivery."""

import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from bayledger.sources.folders import Folder
from bayledger.workspace import run_concurrently


def append_with_staging(
    spark: SparkSession,
    root: str,
    writers: Mapping[str, Callable[[str], None]],
    delivery_id: str | None = None,
) -> None:
    """Append each writer's part files to the subdirectory of ``root`` named by its key.

    Each writer is given a path in a hidden staging directory, so nothing is appended if one fails.
    A commit marker is then written and the files are moved into place. Retrying with the same
    ``delivery_id`` is idempotent: it only completes any pending moves.
    """
    if delivery_id is not None and not re.fullmatch(r"\w[\w.-]*", delivery_id):
        raise ValueError("a delivery is named with letters, digits, dots and dashes")
    folder = Folder(spark, root)
    staging_dir = f"_staging/{uuid.uuid4().hex}"
    commit_marker = f"_deliveries/{delivery_id or uuid.uuid4().hex}"
    if is_new := not folder.holds(commit_marker):
        paths = {name: f"{folder.path}/{staging_dir}/{name}" for name in writers}
        run_concurrently(
            spark, *(partial(write, paths[name]) for name, write in writers.items())
        )
        folder.create_text(commit_marker, staging_dir)
    committed_dir = folder.read_text(commit_marker)
    for file in folder.matches(f"{committed_dir}/*/part-*"):
        folder.move(file, file.removeprefix(f"{committed_dir}/"))
    if is_new:
        folder.remove(staging_dir)
