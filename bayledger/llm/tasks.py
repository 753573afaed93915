"""Helpers for running Arrow and NumPy code in Spark tasks with bounded memory."""

import ctypes
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bayledger.llm.arrays import lengths_to_offsets
from bayledger.session import get_shuffle_partitions

SLICE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 256 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_COPY_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 128


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    The default is 64 MB, and a task holds several off-heap copies of each batch. Results are not
    affected. The setting lasts for the whole session, so only applications should call this.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(
    change: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap the ``applyInArrow`` function ``change`` to release unused memory after each group."""

    def process_group(group: pa.Table) -> pa.Table:
        result = change(group)
        release_memory()
        return result

    return process_group


class BroadcastModel:
    """A size-checked model, broadcast once per executor and deserialised once per Python worker."""

    def __init__(self, spark: SparkSession, value: Any):
        serialised = cloudpickle.dumps(value)
        if len(serialised) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a model of {len(serialised)} bytes is too large to broadcast"
            )
        self._cell = spark.sparkContext.broadcast({"packed": serialised})

    @property
    def value(self) -> Any:
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only when nothing that uses it can be recomputed."""
        self._cell.destroy()


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def add_copy_index(texts: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows, to use as a salt when hashing them.

    If ids are unique, only the ids are shuffled. Otherwise duplicate rows are aggregated to a count
    and exploded again across many tasks. The result is independent of row order and partitioning.
    """
    count = col("count")
    batch_start = col("first")
    if texts.groupBy("doc_id").count().where(count > 1).isEmpty():
        return texts.withColumn("copy", lit(0).cast("long"))
    copy_indices = sequence(
        batch_start, least(batch_start + _COPY_BATCH_SIZE, count) - 1
    )
    return (
        texts.groupBy(*texts.columns)
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), count - 1, lit(_COPY_BATCH_SIZE)))
        )
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", batch_start
        )
        .select(*texts.columns, explode(copy_indices).alias("copy"))
    )


def compute_num_groups(texts: DataFrame, group_bytes: int, row_bytes: int = 64) -> int:
    """Return how many groups of ``group_bytes`` are needed, with ``row_bytes`` overhead per row."""
    total_bytes = texts.agg(
        F.sum(octet_length("text").cast("long") + row_bytes)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / group_bytes))


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for start, stop in _slice_bounds(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)
    release_memory()


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of sanitized text. It must return one value per row."""

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        bounds = _slice_bounds(texts, SLICE_BYTES)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])

    return apply_in_slices(sanitize_text(text))


def map_rows(
    df: DataFrame, change: Callable[[Iterable[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through ``change``, holding a few rows at a time as Python objects."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
            for row in batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
        )
        for output_rows in batched(change(input_rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(output_rows), schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_numbered_groups(
    df: DataFrame,
    group_id_col: str,
    n_groups: int,
    change: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``change`` to each group like ``applyInArrow``, with one task per group and no sort.

    Groups must be numbered from 0 and bounded in size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if group := list(batches):
            yield from change(pa.Table.from_batches(group)).to_batches()

    return df.repartitionById(n_groups, group_id_col).mapInArrow(
        process_partition, schema
    )
