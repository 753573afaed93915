"""Sessionise closely spaced runs, with exact results however late a run arrives."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from bayledger.functions import clock
from bayledger.operators.intervals import merge_intervals, overlap_join
from bayledger.schemas import RESPONSE_COLUMNS
from bayledger.sources.versioned import WriteId, VersionedTable
from bayledger.streaming.view import LiveView
from bayledger.workspace import ScratchSpace

# Sentinel partition date for open sessions, which an on-time run could still extend.
OPEN_SESSION_DATE = date.max

_COUNT_COLUMNS = ("n_runs", "n_schedule", "n_fetch_failed")


class PollingBursts(LiveView):
    """Bursts of two or more runs of a centre, each less than 15 minutes after the previous one.

    The state table holds all sessions, including single-run ones. A watermark trails the latest run
    by an hour. Sessions that end more than the session gap before it are closed and partitioned by
    end date, so a batch of on-time runs rewrites only the few open sessions. Runs behind the
    watermark trigger a correction: closed sessions within the session gap of them are looked up,
    and those partitions are recomputed.

    Spark's streaming session windows would drop late runs and not emit open sessions. Sessions are
    therefore merged per micro-batch, with the table as their state.
    """

    streams = ("captures",)
    ends_after_s = 15 * clock.MINUTE
    punctual_within_s = clock.HOUR
    max_layers = 12

    def prepare(self, captures: DataFrame) -> DataFrame:
        any_failed = greatest(
            *(col(column).isNull() for column in RESPONSE_COLUMNS.values())
        )
        return captures.select(
            "centre_id",
            unix_micros("captured_at").alias("micros"),
            lit(1).alias("n_runs"),
            col("trigger_kind").eqNullSafe("schedule").cast("int").alias("n_schedule"),
            any_failed.cast("int").alias("n_fetch_failed"),
        )

    def write_batch(self, batch: DataFrame, write_id: WriteId) -> None:
        table = self._table()
        if table.has(write_id):
            return
        # Runs in one time bucket share a session, so pre-aggregate to shrink busy centres early.
        bucket = col("micros") - pmod("micros", lit(self._reach + 1))
        bounds = F.min("micros").alias("first"), F.max("micros").alias("last")
        buckets = (
            batch.groupBy("centre_id", bucket.alias("slot"))
            .agg(*bounds, *_sum_counts())
            .drop("slot")
        )
        with ScratchSpace(self.spark) as scratch:
            intervals, dates_to_rewrite = scratch.table(buckets, "slots"), []
            if table.exists:
                dates_to_compact = [
                    day
                    for day, n_layers in table.layers().items()
                    if n_layers >= self.max_layers
                ]
                dates_to_rewrite = [
                    OPEN_SESSION_DATE,
                    *dates_to_compact,
                    *self._dates_to_correct(table, intervals),
                ]
                intervals = intervals.unionByName(
                    table.read(dates_to_rewrite).drop("ended_on")
                )
            is_closed = col("last") + self._reach < self._watermark(intervals)
            ended_on = when(
                is_closed, clock.to_date(_micros_to_local_time("last"))
            ).otherwise(OPEN_SESSION_DATE)
            sessions = merge_intervals(
                intervals, ["centre_id"], self._reach, *_sum_counts()
            )
            partitioned = sessions.withColumn("ended_on", ended_on).hint(
                "rebalance", "ended_on"
            )
            table.replace_dates(partitioned, dates_to_rewrite, write_id)

    def read(self) -> DataFrame:
        bursts = self.state().filter(col("n_runs") > 1)
        time_cols = _micros_to_local_time("first").alias(
            "started_at"
        ), _micros_to_local_time("last").alias("last_run_at")
        return bursts.select("centre_id", *time_cols, *_COUNT_COLUMNS)

    def state(self) -> DataFrame:
        return self._table().read()

    @property
    def _reach(self) -> int:
        return self.ends_after_s * clock.MICROS_PER_SECOND - 1

    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.state_dir, "ended_on")

    def _watermark(self, sessions: DataFrame) -> Column:
        """Derive the watermark from ``sessions``; the latest run is always in an open session."""
        return (
            sessions.agg(F.max("last")).scalar()
            - self.punctual_within_s * clock.MICROS_PER_SECOND
        )

    def _dates_to_correct(
        self, table: VersionedTable, intervals: DataFrame
    ) -> list[date]:
        first, last = col("first"), col("last")
        late_intervals = intervals.filter(
            first < self._watermark(table.read([OPEN_SESSION_DATE]))
        )
        late_intervals = late_intervals.withColumns(
            {"first": first - self._reach, "last": last + self._reach}
        )
        min_date = late_intervals.agg(
            clock.to_date(_micros_to_local_time(F.min(first)))
        ).first()[0]
        if min_date is None:
            return []
        closed_sessions = table.read(
            day for day in table.layers() if min_date <= day < OPEN_SESSION_DATE
        )
        return table.dates_of(
            overlap_join(late_intervals, closed_sessions, ["centre_id"]).select(
                "right.ended_on"
            )
        )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _micros_to_local_time(micros: Column | str) -> Column:
    return clock.to_local_time(timestamp_micros(micros))
