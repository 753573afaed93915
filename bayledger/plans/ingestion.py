"""Ingestion plans from raw responses to history tables, as single steps and end to end."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from bayledger.jobs import ingest
from bayledger.operators import audit, parking, runs, traffic
from bayledger.operators.histories import summarise_histories
from bayledger.reports.overview import build_overview
from bayledger.schemas import FEEDS, RUN_KEYS
from bayledger.sources import archives, landed
from bayledger.sources.tables import TableReader
from bayledger.sources.versioned import overwrite_table
from bayledger.streaming.ingest import (
    ingest_landed_stream,
    ingest_stream,
    read_ingested,
)
from bayledger.streaming.replay import replay, replay_landed_files
from bayledger.workspace import create_scratch_dir

_OUTCOME_COLUMNS = ("run_id", "feed", "centre_id", "status", "n_rows")
_RAW_HOUR_KEYS = ("run_id", "day_pos", "hour_pos")

# Cutoffs at which readers open the history tables. A final reader opens them after the last run.
_MIDNIGHT, _NOON = (
    datetime.fromisoformat(f"2023-10-01T{hour}:00+10:00") for hour in ("00", "12")
)


def stamp_retrieved_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ``retrieved_at`` timestamp, in local time with second precision."""
    runs_df = runs.with_retrieved_at(TableReader(spark, data_dir).read("captures"))
    return runs_df.select("run_id", "centre_id", "retrieved_at")


def parking_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each parking response and return its totals and entry count, or its reject reason."""
    return runs.parse_parking(TableReader(spark, data_dir).captures).select(
        "run_id",
        "parking.reject_reason",
        "parking.total_occupied",
        "parking.total_vacant",
        array_size("parking.entries").cast("bigint").alias("n_entries"),
    )


def traffic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each traffic response and return its day and hour counts, or its reject reason."""
    return runs.parse_traffic(TableReader(spark, data_dir).captures).select(
        "run_id",
        "traffic.reject_reason",
        array_size("traffic.days").cast("bigint").alias("n_days"),
        array_size(traffic.all_hours()).cast("bigint").alias("n_hours"),
    )


def parking_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid parking responses to one row per entry, without mapping ids to letters."""
    entries = parking.flatten_entries(
        runs.parse_parking(TableReader(spark, data_dir).captures)
    )
    return entries.select(
        "run_id",
        "pos",
        "region_id",
        "occupied",
        "vacant",
        "total_occupied",
        "total_vacant",
    )


def traffic_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid traffic responses to one row per forecast hour, keeping the raw values."""
    hours = traffic.flatten_hours(
        runs.parse_traffic(TableReader(spark, data_dir).captures)
    )
    return hours.select(
        *_RAW_HOUR_KEYS, "datestamp", "hour_text", "raw_occupancy", "alert_level"
    )


def forecast_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's timestamp string and the hour parsed from it."""
    hours = traffic.read_hour(traffic_flatten(spark, data_dir))
    return hours.select(*_RAW_HOUR_KEYS, "hour_text", "hour")


def occupancy_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's raw occupancy ratio and its stored value, rounded to six decimals."""
    hours = traffic.shorten_occupancy(traffic_flatten(spark, data_dir))
    return hours.select(*_RAW_HOUR_KEYS, "raw_occupancy", "occupancy")


def parking_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all parking entries, with car park letters, to a new history table and return it."""
    tables = TableReader(spark, data_dir)
    return _append_and_read_history(
        parking.snapshots(tables.captures, tables.fallback_regions), "parking"
    )


def traffic_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all hourly forecasts to a new traffic history table and return it."""
    return _append_and_read_history(
        traffic.forecasts(TableReader(spark, data_dir).captures), "traffic"
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected responses to a quarantine table for inspection and replay."""
    rejected = audit.get_rejected_responses(
        runs.validate_runs(TableReader(spark, data_dir).captures)
    )
    return overwrite_table(rejected, create_scratch_dir(spark, "quarantine"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome per run and feed as a dry run, without writing anything."""
    validated = runs.validate_runs(TableReader(spark, data_dir).captures)
    return audit.get_feed_outcomes(validated).select(*_OUTCOME_COLUMNS)


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all captures to two new CSV histories and return the outcome per run and feed."""
    tables = TableReader(spark, data_dir)
    output_dir = create_scratch_dir(spark, "ledger")
    ledger = ingest.ingest_captures(
        tables.captures, tables.fallback_regions, output_dir
    )
    return spark.read.parquet(ledger.run_log).select(*_OUTCOME_COLUMNS)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captures into two new histories, restarting between batches, and summarise both."""
    output_dir = _run_streaming_ingest(spark, data_dir, histories_only=True)
    histories = (read_ingested(spark, output_dir, feed) for feed in FEEDS)
    return summarise_histories(*histories, "centre_id", "feed", "retrieved_at").drop(
        "n_times"
    )


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captures into two new histories and return the log messages for each run."""
    return read_ingested(spark, _run_streaming_ingest(spark, data_dir), "messages")


def capture_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived response files to a landing directory and read them as one row per run."""
    return landed.scan_captures(spark, _restore_landing_dir(spark, data_dir))


def landed_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the restored response files into two new histories and return the run log."""
    ledger = ingest.ingest_landed_files(
        _restore_landing_dir(spark, data_dir),
        TableReader(spark, data_dir).fallback_regions,
        create_scratch_dir(spark, "ledger"),
    )
    return spark.read.parquet(ledger.run_log).select(
        *RUN_KEYS,
        "feed",
        "retrieved_at",
        "reject_reason",
        "n_rows",
        "n_flagged",
        "value_sum",
    )


def stream_landed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed run directories into two new histories and summarise each run's output.

    Directories arrive out of order, and the stream is restarted between batches.
    """
    tables = TableReader(spark, data_dir)
    work_dir = create_scratch_dir(spark, "landed-stream")
    landing_dir, output_dir, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("landing", "output", "progress")
    )
    for _ in replay_landed_files(tables.landed_files, landing_dir):
        ingest_landed_stream(
            landing_dir, tables.fallback_regions, output_dir, checkpoint_dir
        )

    def read_output(table: str) -> DataFrame:
        return read_ingested(spark, output_dir, table)

    response_keys = [*RUN_KEYS, "feed"]
    retrieval_keys = ["centre_id", "feed", "retrieved_at"]
    outcomes = (
        read_output("messages")
        .filter(col("kind").isin("appended", "failed"))
        .drop("n_rows")
    )
    return (
        outcomes.join(read_output("quarantine"), response_keys, "left")
        .join(
            summarise_histories(*map(read_output, FEEDS), *retrieval_keys),
            retrieval_keys,
            "left",
        )
        .fillna(0, ["n_rows", "n_flagged"])
        .select(
            *response_keys,
            "retrieved_at",
            "reject_reason",
            "n_rows",
            "n_flagged",
            "value_sum",
        )
    )


def history_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived CSV histories and parse them into typed rows, quarantining bad lines."""
    csv_dir = _restore_csv_dir(spark, data_dir)
    return ingest.import_centre_histories(
        spark, csv_dir, create_scratch_dir(spark, "bad-lines")
    )


def csv_history_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupied spaces per car park and RED counts per date from the CSV histories."""
    history_df = ingest.import_centre_histories(
        spark, _restore_csv_dir(spark, data_dir), None
    )
    return build_overview(*(history_df.filter(col("feed") == feed) for feed in FEEDS))


def analysis_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean occupied spaces and RED counts from three snapshots taken during ingestion.

    A reader opens the histories after each batch, but none is evaluated until the last batch has
    been ingested.
    """
    tables = TableReader(spark, data_dir)
    landed_at = col("landed_at")
    work_dir = create_scratch_dir(spark, "shared-histories")
    input_dir, output_dir, checkpoint_dir = (
        f"{work_dir}/{name}" for name in ("inbox", "output", "progress")
    )
    is_early = landed_at < _MIDNIGHT
    is_late = landed_at >= _NOON
    snapshots = []
    for read_no, batch_filter in enumerate(
        [is_early, ~is_early & ~is_late, is_late], 1
    ):
        tables.captures.filter(batch_filter).write.parquet(input_dir, "append")
        ingest_stream(
            input_dir,
            tables.fallback_regions,
            output_dir,
            checkpoint_dir,
            histories_only=True,
        )
        overview = build_overview(
            *(read_ingested(spark, output_dir, feed) for feed in FEEDS)
        )
        snapshots.append(overview.select(lit(read_no).alias("read_no"), "*"))
    return reduce(DataFrame.union, snapshots)


def _append_and_read_history(df: DataFrame, feed: str) -> DataFrame:
    history_dir = create_scratch_dir(df.sparkSession, feed)
    df.write.parquet(history_dir, "append")
    return df.sparkSession.read.schema(df.schema).parquet(history_dir)


def _restore_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = create_scratch_dir(spark, "landing")
    archives.unpack_landed_files(TableReader(spark, data_dir).landed_files, landing_dir)
    return landing_dir


def _restore_csv_dir(spark: SparkSession, data_dir: str) -> str:
    csv_dir = create_scratch_dir(spark, "csv-files")
    archives.unpack_history_files(TableReader(spark, data_dir).history_files, csv_dir)
    return csv_dir


def _run_streaming_ingest(
    spark: SparkSession, data_dir: str, histories_only: bool = False
) -> str:
    """Stream two batches with a restart between them and return the output directory."""
    tables = TableReader(spark, data_dir)
    work_dir = create_scratch_dir(spark, "stream-ingest")
    output_dir = f"{work_dir}/output"
    for input_dirs in replay(
        {"captures": tables.captures}, f"{work_dir}/inbox", n_deliveries=2
    ):
        ingest_stream(
            input_dirs["captures"],
            tables.fallback_regions,
            output_dir,
            f"{work_dir}/progress",
            histories_only=histories_only,
        )
    return output_dir
