"""Helpers for ``conv_id, turn, role, text`` rows, which may be heavily skewed by conversation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from bayledger.llm.tasks import sanitize_text
from bayledger.operators.sequences import with_row_number
from bayledger.workspace import materialise

# Long conversations are identified by hash bucket, which bounds the size of the broadcast.
_NUM_HASH_BUCKETS = 1 << 21
_ROW_NUMBER_BATCH_SIZE = 1 << 14


def select_turns(conversations: DataFrame) -> DataFrame:
    """Select the four turn columns, replacing a null role or text with an empty string."""
    return conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )


def split_by_turn_count(
    turns: DataFrame, max_turns: int, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations guaranteed to have at most ``max_turns`` turns, and the rest.

    Only counts are shuffled to make the split. The remaining rows (None if there are none) are
    range-partitioned and sorted, so that no task has to hold a whole conversation or all duplicates
    of a row. They gain two columns: ``position``, the zero-based index within the conversation by
    ``order_by``, and ``conversation``, a null-safe join key for the id.
    """
    id_hash = pmod(xxhash64("conv_id"), lit(_NUM_HASH_BUCKETS))
    long_conversations = (
        turns.groupBy("conv_id").count().filter(col("count") > max_turns)
    )
    long_hashes = materialise(
        long_conversations.select(id_hash.alias("tag")).distinct(), "long-conversations"
    )
    if long_hashes.isEmpty():
        return turns, None

    short_turns, long_turns = (
        turns.join(broadcast(long_hashes), id_hash == long_hashes["tag"], how)
        for how in ("anti", "semi")
    )
    sorted_turns = (
        long_turns.withColumn("origin", spark_partition_id())
        .orderBy("conv_id", *order_by, "origin")
        .select(*turns.columns, monotonically_increasing_id().alias("serial"))
    )
    materialised = materialise(sorted_turns, "long-turns").withColumn(
        "conversation", struct("conv_id")
    )
    bucket = col("serial") - col("serial") % _ROW_NUMBER_BATCH_SIZE
    numbered = with_row_number(
        materialised, "position", ["conversation"], bucket, "serial"
    )
    return short_turns, numbered.withColumn("position", col("position") - 1).drop(
        "serial"
    )
