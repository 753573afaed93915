"""Helpers for reading Parquet directories as streams and running streaming queries."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bayledger import schemas
from bayledger.sources.folders import Folder

COLLECTION_INTERVAL = "30 minutes"

_CENTURY_DAYS = 36_500


def read_stream(
    spark: SparkSession,
    table: str,
    inbox_dir: str,
    max_bytes_per_batch: int | None = None,
    remember_days: int | None = None,
) -> DataFrame:
    """Stream the rows of ``table`` from Parquet files as they arrive in ``inbox_dir``.

    ``max_bytes_per_batch`` splits a backlog across several micro-batches.

    Spark keeps the name of every processed file in memory. With ``remember_days``, it tracks only
    files modified within that many days of the newest and treats older ones as already processed.
    This is safe when modification time equals arrival time, as in an object store, however old the
    rows are. Leave it unset if files are moved in with their original modification times.
    """
    if remember_days is not None and remember_days < 1:
        raise ValueError("files must be remembered for at least a day")
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.option("maxFileAge", f"{remember_days or _CENTURY_DAYS}d").parquet(
        inbox_dir
    )


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, continuous: bool = False
) -> None:
    """Run the query until caught up or, if ``continuous``, trigger every half hour until stopped."""
    trigger = (
        {"processingTime": COLLECTION_INTERVAL}
        if continuous
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """Return the query ID, which is stable across restarts but changes with a new checkpoint."""
    return json.loads(Folder(spark, checkpoint_dir).read_text("metadata"))["id"]
