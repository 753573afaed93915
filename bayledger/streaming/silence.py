"""Alarms for centres that stop sending runs, the only failure that produces no rows."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, least, timestamp_seconds, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bayledger.functions import clock
from bayledger.jobs.upsert import Upsert
from bayledger.sources.versioned import WriteId, VersionedTable
from bayledger.streaming.view import LiveView


class SilentCentres(LiveView):
    """Open and closed gaps of over 75 minutes in which no run arrived from a centre.

    The watermark is the latest arrival across all centres, so a replay raises the same alarms as a
    live run. Each centre has a three-field state and an event-time timeout. When the watermark
    passes the timeout, an alarm is emitted without any input from that centre. The centre's next
    arrival closes the alarm.

    Files are normally processed in landing order. An arrival processed after a newer one from the
    same centre is stored as a zero-length gap, which splits any gap that contains it.
    """

    streams = ("captures",)
    upsert = Upsert(
        keys=["centre_id", "last_arrival_at", "arrival_date"],
        split_by="arrival_date",
        measures={"resumed_at": F.max},
    )
    alarm_after_s = 75 * clock.MINUTE

    def prepare(self, captures: DataFrame) -> DataFrame:
        arrival_s = clock.to_local_seconds("landed_at")
        slot = clock.period_no(arrival_s, self.alarm_after_s)
        gap_start = clock.from_seconds("since")
        return (
            captures.select("centre_id", slot.alias("slot"), arrival_s.alias("second"))
            .mapInArrow(
                _extract_slot_bounds,
                "centre_id BIGINT, second BIGINT, sets_clock BOOLEAN",
            )
            # Only a duplicate marker row has an event time, so the watermark never drops a real arrival.
            .withColumn("clock", when(col("sets_clock"), timestamp_seconds("second")))
            .withWatermark("clock", "0 seconds")
            .groupBy("centre_id")
            .applyInPandasWithState(
                partial(_detect_silences, limit_s=self.alarm_after_s),
                outputStructType="centre_id BIGINT, since BIGINT, until BIGINT",
                stateStructType="oldest BIGINT, newest BIGINT, alarmed BOOLEAN",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
            .select(
                "centre_id",
                gap_start.alias("last_arrival_at"),
                clock.to_date(gap_start).alias("arrival_date"),
                clock.from_seconds("until").alias("resumed_at"),
            )
        )

    def write_batch(self, batch_df: DataFrame, write_id: WriteId) -> None:
        if VersionedTable(self.spark, self.state_dir).has(write_id):
            # The batch is already committed, but the state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        super().write_batch(batch_df, write_id)

    def read(self) -> DataFrame:
        centre_window = Window.partitionBy("centre_id").orderBy("last_arrival_at")
        gap_start_s = clock.to_seconds("last_arrival_at")
        resumed_at = col("resumed_at")
        gap_end = least(
            F.max(resumed_at).over(centre_window),
            lead("last_arrival_at").over(centre_window),
        )
        return (
            self.state()
            .select(
                "centre_id",
                "last_arrival_at",
                clock.from_seconds(gap_start_s + self.alarm_after_s).alias("alarm_at"),
                when(resumed_at.isNotNull(), gap_end).alias("resumed_at"),
            )
            .withColumn("silent_s", clock.to_seconds(resumed_at) - gap_start_s)
            .where(resumed_at.isNull() | (col("silent_s") > self.alarm_after_s))
        )


def _extract_slot_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each centre's first and last arrival per slot, plus a marker copy of the latest overall.

    A gap long enough to alarm cannot fit in one slot, so the arrivals in between are irrelevant.
    Dropping them before the shuffle stops a frequently polled centre from skewing the stateful task.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(["centre_id", "slot"], use_threads=False)
        bounds = grouped.aggregate([("second", "min"), ("second", "max")])
        latest = bounds.slice(
            pc.index(bounds["second_max"], pc.max(bounds["second_max"])).as_py(), 1
        )
        for table, bound_col in (
            (bounds, "second_min"),
            (bounds, "second_max"),
            (latest, "second_max"),
        ):
            columns = [
                table["centre_id"],
                table[bound_col],
                pa.repeat(table is latest, len(table)),
            ]
            yield from pa.table(
                columns, ["centre_id", "second", "sets_clock"]
            ).to_batches()


def _detect_silences(
    key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState, limit_s: int
) -> Iterator[pd.DataFrame]:
    """Yield the gaps closed by a centre's new arrivals, and an open gap if it has timed out."""
    arrivals = sorted(
        {arrival_s for frame in frames for arrival_s in frame["second"].tolist()}
    )
    oldest, newest, alarmed = state.getOption or (arrivals[0], arrivals[0], False)
    earlier = [*(arrival_s for arrival_s in arrivals if arrival_s < oldest), oldest]
    later = [newest, *(arrival_s for arrival_s in arrivals if arrival_s > newest)]
    gaps = [
        (arrival_s, arrival_s) for arrival_s in arrivals if oldest < arrival_s < newest
    ]
    gaps += [
        (start_s, end_s)
        for start_s, end_s in [*pairwise(earlier), *pairwise(later)]
        if end_s - start_s > limit_s or (alarmed and start_s == newest)
    ]

    deadline_ms = 1000 * (later[-1] + limit_s)
    is_overdue = deadline_ms < state.getCurrentWatermarkMs()
    state.update((earlier[0], later[-1], is_overdue))
    if is_overdue:
        gaps.append((later[-1], None))
    else:
        state.setTimeoutTimestamp(deadline_ms)
    if gaps:
        rows = [(*key, *gap) for gap in gaps]
        yield pd.DataFrame(rows, columns=["centre_id", "since", "until"], dtype="Int64")
