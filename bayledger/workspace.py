"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bayledger.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _make_unique_name(label: str) -> str:
    return f"bayledger-{label}-{uuid.uuid4().hex}"


def _write_and_read_back(
    spark: SparkSession, df: DataFrame, scratch_dir: str
) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Folder(spark, _get_scratch_root(spark)).make_temporary(
        _make_unique_name(label)
    )


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics for join planning.
    """
    spark = df.sparkSession
    return _write_and_read_back(spark, df, create_scratch_dir(spark, label))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup, so Spark deletes each action's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchSpace:
    """Context manager for a multi-step job's intermediate tables, which are deleted on exit.

    Each step's shuffle files are deleted once its table is written, so the job only needs enough
    local disk for its largest step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = Folder(spark, _get_scratch_root(spark))
        self._made: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._made:
            self._root.remove(self._made.pop())

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` as a table that is only valid inside the ``with`` block."""
        name = _make_unique_name(label)
        scratch_dir = self._root.make_temporary(name)
        self._made.append(name)
        with freeing_shuffles(self._spark):
            return _write_and_read_back(self._spark, df, scratch_dir)

    def result(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` as a table that outlives the ``with`` block."""
        with freeing_shuffles(self._spark):
            return materialise(df, label)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
