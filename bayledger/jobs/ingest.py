"""Main ingestion job: append captured runs to both histories and log the outcome of each run."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from bayledger.functions.binding import with_column_once
from bayledger.operators import audit, parking, traffic
from bayledger.operators.runs import decode_runs, drop_accepted_bodies
from bayledger.schemas import FEEDS
from bayledger.sources import history_csv
from bayledger.sources.appends import append_with_staging
from bayledger.sources.landed import scan_captures
from bayledger.workspace import ScratchSpace, run_concurrently


@dataclass(frozen=True)
class Ledger:
    """Output directories under ``root`` that ingestion appends to."""

    root: str

    def history(self, feed: str) -> str:
        """Return the path of a feed's CSV history."""
        return f"{self.root}/{feed}"

    @property
    def run_log(self) -> str:
        """Path of the Parquet log of outcome, fallback use and letter mismatches per run and feed."""
        return f"{self.root}/run_log"

    @property
    def quarantine(self) -> str:
        """Path of the Parquet table with one row per rejected response, including its body."""
        return f"{self.root}/quarantine"

    @property
    def unknown_ids(self) -> str:
        """Path of the Parquet table of entries stored as ``?``, with the ids the history omits."""
        return f"{self.root}/unknown_ids"


def ingest_captures(
    captures: DataFrame,
    fallback_regions: DataFrame,
    output_dir: str,
    delivery: str | None = None,
) -> Ledger:
    """Append every run to the histories under ``output_dir``, which need not exist.

    Rejected responses are recorded without affecting other rows, so the job succeeds even if every
    fetch failed. If any of the five outputs can't be written, no rows are appended to any of them.
    Runs are not deduplicated: ingesting a run twice stores it twice, unless both calls pass the
    same ``delivery`` as an idempotency key.
    """
    spark = captures.sparkSession
    with ScratchSpace(spark) as scratch:
        # Materialise the decoded responses and letter lookups once for all five outputs.
        runs_df = scratch.table(drop_accepted_bodies(decode_runs(captures)), "decoded")
        log_entries_df = scratch.table(
            audit.get_entries_for_logging(runs_df, fallback_regions), "entries"
        )
        entries_df = log_entries_df.filter(log_entries_df["pos"].isNotNull())
        writers = {
            "traffic": partial(
                history_csv.append_lines, _format_traffic_lines(runs_df), feed="traffic"
            ),
            "parking": partial(history_csv.append_history, entries_df, feed="parking"),
            "run_log": audit.run_log(runs_df, log_entries_df).write.parquet,
            "quarantine": audit.get_rejected_responses(runs_df).write.parquet,
            "unknown_ids": parking.unknown_ids(entries_df).write.parquet,
        }
        append_with_staging(spark, output_dir, writers, delivery)
    return Ledger(output_dir)


def _format_traffic_lines(runs_df: DataFrame) -> DataFrame:
    """Build traffic CSV lines. Dates and times are costly to format, so do it once per day row."""
    day_fields = history_csv.format_csv_fields(
        "traffic", "centre_id", "retrieved_at", "datestamp"
    )
    hour_fields = history_csv.format_csv_fields(
        "traffic", "hour", "occupancy", "alert_level"
    )
    days_df = with_column_once(traffic.flatten_days(runs_df), "of_day", day_fields)
    hours_df = traffic.shorten_occupancy(
        traffic.read_hour(traffic.hours_of_days(days_df))
    )
    return hours_df.select(concat_ws(",", "of_day", hour_fields).alias("line"))


def ingest_landed_files(
    landing_dir: str,
    fallback_regions: DataFrame,
    output_dir: str,
    delivery: str | None = None,
) -> Ledger:
    """Run :func:`ingest_captures` on the response files under ``landing_dir``."""
    captures = scan_captures(fallback_regions.sparkSession, landing_dir)
    return ingest_captures(captures, fallback_regions, output_dir, delivery)


def import_centre_histories(
    spark: SparkSession,
    root: str,
    quarantine_dir: str | None,
    centre_id: int | None = None,
) -> DataFrame:
    """Return the valid rows from both feeds' single-centre CSV files.

    Malformed lines are appended to ``quarantine_dir`` if it is given.
    """
    scans = (
        partial(history_csv.scan_centre_lines, spark, root, feed, centre_id)
        for feed in FEEDS
    )
    first_feed_df, second_feed_df = run_concurrently(spark, *scans)
    if quarantine_dir is not None:
        bad_lines_df = history_csv.bad_lines(first_feed_df).unionByName(
            history_csv.bad_lines(second_feed_df)
        )
        bad_lines_df.write.parquet(quarantine_dir, "append")
    return history_csv.get_valid_rows(first_feed_df).unionByName(
        history_csv.get_valid_rows(second_feed_df), allowMissingColumns=True
    )
