"""Incremental upserts into aggregate tables, without reprocessing earlier input rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from bayledger.sources.versioned import WriteId, VersionedTable
from bayledger.workspace import ScratchSpace


@dataclass(frozen=True)
class Upsert:
    """An upsert that merges rows on ``keys``, aggregating each measure by sum, minimum or maximum.

    These aggregates are commutative and associative, so late data and batch boundaries don't affect
    the result. The table is partitioned by the date column ``split_by``, which must be one of the
    keys, or is unpartitioned if that is None.
    """

    keys: Sequence[str]
    split_by: str | None
    measures: Mapping[str, Callable[[str], Column]]

    def apply(self, df: DataFrame, table_dir: str, write_id: WriteId) -> None:
        """Upsert ``df`` into the table, rewriting only the affected date partitions.

        The write is idempotent per ``write_id``, and ``df`` is evaluated once.
        """
        table = self._open(df.sparkSession, table_dir)
        df = df.select(*self.keys, *self.measures)
        if table.has(write_id):
            return
        if not table.exists:
            table.replace(self._filed(df), write_id)
        elif self.split_by is None:
            table.replace(self._filed(table.read().unionByName(df)), write_id)
        else:
            with ScratchSpace(df.sparkSession) as scratch:
                updates_df = scratch.table(self.merged(df), "news")
                dates = table.dates_of(updates_df)
                table.replace_dates(
                    self._filed(table.read(dates).unionByName(updates_df)),
                    dates,
                    write_id,
                )

    def read(self, spark: SparkSession, table_dir: str) -> DataFrame:
        """Read the table, with one row per key."""
        return self._open(spark, table_dir).read()

    def merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _open(self, spark: SparkSession, table_dir: str) -> VersionedTable:
        return VersionedTable(spark, table_dir, *filter(None, [self.split_by]))

    def _filed(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small date partition as one file and splits a large one into many.
        merged_df = self.merged(df)
        return (
            merged_df.hint("rebalance", self.split_by) if self.split_by else merged_df
        )


@dataclass(frozen=True)
class LayeredUpsert(Upsert):
    """A merge-on-read :class:`Upsert` for date partitions too large to rewrite with every batch.

    Each batch is appended as a layer, and readers merge the layers. A partition is compacted only
    when it has more than ``max_layers`` layers.
    """

    max_layers: int = 12

    def apply(self, df: DataFrame, table_dir: str, write_id: WriteId) -> None:
        self.add_layer(df, table_dir, write_id)
        self.merge_deep_dates(df.sparkSession, table_dir)

    def add_layer(self, df: DataFrame, table_dir: str, write_id: WriteId) -> None:
        """Append ``df`` once per ``write_id``, without affecting readers of earlier layers."""
        self._open(df.sparkSession, table_dir).append(self._filed(df), write_id)

    def merge_deep_dates(self, spark: SparkSession, table_dir: str) -> None:
        """Compact each date partition that exceeds ``max_layers`` into a single layer."""
        table = self._open(spark, table_dir)
        if dates_to_compact := [
            day
            for day, n_layers in table.layers().items()
            if n_layers > self.max_layers
        ]:
            table.replace_dates(
                self._filed(table.read(dates_to_compact)), dates_to_compact
            )

    def read(self, spark: SparkSession, table_dir: str) -> DataFrame:
        return self.merged(self.unmerged(spark, table_dir))

    def unmerged(
        self, spark: SparkSession, table_dir: str, dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read all layers without merging them, so callers can filter by key first."""
        return self._open(spark, table_dir).read(dates)

    def dates(self, spark: SparkSession, table_dir: str) -> list[date]:
        return sorted(self._open(spark, table_dir).layers())
