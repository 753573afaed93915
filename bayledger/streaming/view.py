"""Live views: materialised tables maintained incrementally by a streaming query.

Runs can land weeks late and must not be dropped, so views do not filter them with a watermark.
Without one, Spark's state store would grow without bound. Views keyed by time therefore keep their
state in the output table, partitioned by date, and each batch reads and rewrites only the
partitions it touches.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from bayledger.jobs.upsert import Upsert
from bayledger.sources.versioned import WriteId
from bayledger.streaming.runner import read_stream, run_stream


class LiveView(ABC):
    """Base class for a view whose tables and checkpoint are stored under ``view_dir``."""

    #: Names of the streaming input tables, passed to ``prepare`` as keyword arguments.
    streams: ClassVar[tuple[str, ...]]
    #: Names of the static lookup tables, passed to the constructor as keyword arguments.
    lookups: ClassVar[tuple[str, ...]] = ()
    #: How a batch is merged into the state table, unless ``write_batch`` is overridden.
    upsert: ClassVar[Upsert]

    def __init__(self, spark: SparkSession, view_dir: str, **lookups: DataFrame):
        self.spark = spark
        self.tables = {name: lookups[name] for name in self.lookups}
        self.view_dir = view_dir
        self.state_dir = f"{view_dir}/state"

    @abstractmethod
    def prepare(self, **tables: DataFrame) -> DataFrame:
        """Transform the input streams into the rows to store."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    def write_batch(self, batch_df: DataFrame, write_id: WriteId) -> None:
        """Upsert one micro-batch. Spark may redeliver the last batch after a restart."""
        self.upsert.apply(batch_df, self.state_dir, write_id)

    def state(self) -> DataFrame:
        return self.upsert.read(self.spark, self.state_dir)

    def update(
        self,
        inboxes: Mapping[str, str],
        continuous: bool = False,
        max_bytes_per_batch: int | None = None,
        remember_days: int | None = None,
    ) -> None:
        """Process new files from each streaming table's inbox directory."""
        streams = {
            name: read_stream(
                self.spark, name, inboxes[name], max_bytes_per_batch, remember_days
            )
            for name in self.streams
        }
        writer = self.prepare(**streams).writeStream.foreachBatch(
            lambda batch_df, batch_id: self.write_batch(
                batch_df, WriteId("stream", batch_id)
            )
        )
        run_stream(writer, f"{self.view_dir}/checkpoint", continuous)
