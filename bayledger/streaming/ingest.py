"""Streaming version of the half-hourly job, writing each run to both history tables exactly once."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, datediff, desc

from bayledger.functions import clock
from bayledger.operators import audit, parking, runs, traffic
from bayledger.operators.histories import run_date
from bayledger.schemas import HISTORY_SCHEMAS
from bayledger.session import get_shuffle_partitions
from bayledger.sources.histories import as_stored, open_history
from bayledger.sources.versioned import (
    MAX_CONCURRENT_DATE_PARTITIONS,
    WriteId,
    VersionedTable,
)
from bayledger.streaming.arrivals import ArrivalJournal
from bayledger.streaming.runner import read_stream, run_stream, get_stream_id
from bayledger.workspace import ScratchSpace, run_concurrently

INGESTED_TABLES = (*HISTORY_SCHEMAS, "messages", "quarantine")

# Up to this many partitions, a task writes shuffle rows directly. Above it, it buffers them first.
_STREAM_SHUFFLE_PARTITIONS = 200


def ingest_stream(
    captures_dir: str,
    fallback_regions: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    continuous: bool = False,
    max_bytes_per_batch: int | None = None,
    landed_from: datetime | None = None,
    histories_only: bool = False,
    remember_days: int | None = None,
) -> None:
    """Append the runs in new capture files to four tables under ``output_dir``.

    ``parking`` and ``traffic`` are the history tables, shared with catch-up, backfill and
    compaction. ``messages`` records each run's outcome, and ``quarantine`` stores rejected response
    bodies. ``histories_only`` skips those two, e.g. when rebuilding histories from old captures.
    ``remember_days`` bounds the memory use of a long-running stream; see ``read_stream``.

    Each run is a single row, so the query is stateless, needs no watermark and simply appends late
    runs. Traffic rows are written directly, and the other tables share one lightweight pass over
    the batch. Each table commits independently along with the batch ID, so a failure in one neither
    blocks the others nor duplicates their rows on retry. Late runs are repartitioned by date, so
    the file count per batch grows with tasks plus dates rather than tasks times dates.

    To recover from a lost checkpoint, run catch-up and backfill on data that landed before a chosen
    cutoff, then restart with a new checkpoint and that cutoff as ``landed_from``.
    """
    spark = fallback_regions.sparkSession
    captures = read_stream(
        spark, "captures", captures_dir, max_bytes_per_batch, remember_days
    )
    if landed_from is not None:
        captures = captures.filter(col("landed_at") >= landed_from)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = WriteId(get_stream_id(spark, checkpoint_dir), batch_id)
        _append_batch(batch_df, fallback_regions, output_dir, write_id, histories_only)

    run_stream(
        captures.writeStream.foreachBatch(write_batch), checkpoint_dir, continuous
    )


def ingest_landed_stream(
    landing_dir: str,
    fallback_regions: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    continuous: bool = False,
    sweep_every_s: int = clock.HALF_HOUR,
) -> None:
    """Like :func:`ingest_stream`, but read run folders from ``landing_dir`` without modifying it.

    Each folder is ingested once, regardless of how late it arrives or of its file timestamps.
    Folders must appear atomically, e.g. through a rename. The job exits once it has caught up or,
    if ``continuous``, polls for new folders until stopped.
    """
    spark = fallback_regions.sparkSession
    journal = ArrivalJournal(spark, landing_dir, f"{checkpoint_dir}/arrivals")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = WriteId(get_stream_id(spark, checkpoint_dir), batch_id)
        with ScratchSpace(spark) as scratch:
            # Opening three small files per run dominates the cost, so materialise once for all tables.
            _append_batch(
                scratch.table(batch_df, "landed"),
                fallback_regions,
                output_dir,
                write_id,
            )

    journal.sweep()
    writer = journal.stream().writeStream.foreachBatch(write_batch)
    writer = writer.trigger(processingTime="5 seconds" if continuous else "0 seconds")
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        if not continuous:
            query.processAllAvailable()
        while continuous and not query.awaitTermination(sweep_every_s):
            journal.sweep()
    finally:
        query.stop()


def read_ingested(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Return a snapshot of one of the ``INGESTED_TABLES``, unaffected by later batches."""
    df = VersionedTable(spark, f"{output_dir}/{table}").read()
    return (
        df.select(*HISTORY_SCHEMAS[table].names)
        if table in HISTORY_SCHEMAS
        else df.drop("run_date")
    )


def _append_batch(
    batch_df: DataFrame,
    fallback_regions: DataFrame,
    output_dir: str,
    write_id: WriteId,
    histories_only: bool = False,
) -> None:
    spark = fallback_regions.sparkSession

    def append(table: str, df: DataFrame) -> None:
        if table in HISTORY_SCHEMAS:
            open_history(spark, f"{output_dir}/{table}").append(df, write_id)
        else:
            VersionedTable(spark, f"{output_dir}/{table}", "run_date").append(
                df, write_id
            )

    def append_parking_and_audit() -> None:
        with ScratchSpace(spark) as scratch:
            validated_df = scratch.table(
                runs.drop_accepted_bodies(
                    runs.parse_page(runs.validate_runs(batch_df))
                ),
                "judged",
            )
            tables = {
                "parking": as_stored(
                    parking.get_entries_with_letters(validated_df, fallback_regions),
                    "parking",
                ),
                "messages": audit.build_run_messages(
                    validated_df, fallback_regions
                ).select("*", run_date()),
                "quarantine": audit.get_rejected_responses(
                    validated_df, _capture_date().alias("run_date")
                ),
            }
            run_concurrently(
                spark,
                *(
                    partial(append, name, _rebalance_by_date(tables[name]))
                    for name in tables
                ),
            )

    def append_parking() -> None:
        snapshots_df = parking.snapshots(batch_df, fallback_regions)
        append("parking", _rebalance_by_date(as_stored(snapshots_df, "parking")))

    run_concurrently(
        spark,
        append_parking if histories_only else append_parking_and_audit,
        lambda: append("traffic", _build_traffic_rows(batch_df)),
    )


def _build_traffic_rows(batch_df: DataFrame) -> DataFrame:
    """Build traffic history rows, rebalancing late runs while the on-time majority skip the shuffle.

    If a backlog has more dates than a task can write concurrently, the smaller dates are rebalanced
    too. Otherwise the task would buffer all the forecasts of its input split in memory.
    """

    def to_history_rows(captures: DataFrame) -> DataFrame:
        return as_stored(traffic.forecasts(captures), "traffic")

    # Run folders have no landing timestamp, but are ingested on discovery, so use the current time.
    landed_at = (
        col("landed_at") if "landed_at" in batch_df.columns else current_timestamp()
    )
    is_late = (
        datediff(clock.to_date(clock.to_local_time(landed_at)), _capture_date()) > 1
    )
    is_late = is_late.eqNullSafe(True)
    date_counts_df = (
        batch_df.filter(~is_late).groupBy(_capture_date().alias("day")).count()
    )
    top_dates = [
        row["day"]
        for row in date_counts_df.orderBy(desc("count"), "day").take(
            MAX_CONCURRENT_DATE_PARTITIONS
        )
    ]
    skip_shuffle = (~is_late & _capture_date().isin(top_dates)).eqNullSafe(True)
    return _rebalance_by_date(to_history_rows(batch_df.filter(~skip_shuffle))).union(
        to_history_rows(batch_df.filter(skip_shuffle))
    )


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ``run_date`` so that small dates get one file and large dates are split.

    Late runs span dozens of dates, and without this every task would write a tiny file for each.
    """
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession), _STREAM_SHUFFLE_PARTITIONS
    )
    return df.hint("rebalance", n_partitions, "run_date")


def _capture_date() -> Column:
    return clock.to_date(clock.to_local_time("captured_at"))
