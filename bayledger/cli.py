"""The command line: one subcommand per job, each taking its input and output locations."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bayledger.jobs import ingest, upkeep
from bayledger.jobs.reconcile import reconcile_history
from bayledger.plans.catalogue import get_named_queries
from bayledger.reports.overview import build_overview
from bayledger.schemas import FEEDS, HISTORY_SCHEMAS
from bayledger.session import build_session
from bayledger.sources.tables import read_table
from bayledger.streaming import car_parks, collection, forecasts
from bayledger.streaming.bursts import PollingBursts
from bayledger.streaming.ingest import (
    INGESTED_TABLES,
    ingest_landed_stream,
    ingest_stream,
)
from bayledger.streaming.silence import SilentCentres

LIVE_VIEWS = {
    "availability-board": car_parks.AvailabilityBoard,
    "hourly-occupancy": car_parks.HourlyOccupancy,
    "full-episodes": car_parks.FullEpisodes,
    "kept-runs": collection.KeptRuns,
    "fetch-alarms": collection.FetchAlarms,
    "late-runs": collection.LateRuns,
    "silent-centres": SilentCentres,
    "polling-bursts": PollingBursts,
    "current-forecast": forecasts.CurrentForecast,
    "red-notices": forecasts.RedNotices,
    "forecast-misses": forecasts.ForecastMisses,
}


def _read_input(spark: SparkSession, args: argparse.Namespace, table: str) -> DataFrame:
    return read_table(spark, table, getattr(args, table))


def _read_run_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_input(spark, args, "captures"), _read_input(
        spark, args, "fallback_regions"
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, f"{args.feed}_history", args.history or args.table)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write all of them as Parquet."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args.output)


def ingest_captures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a table of captured runs to both CSV histories."""
    ingest.ingest_captures(*_read_run_inputs(spark, args), args.output, args.delivery)


def ingest_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder tree of landed response files to both CSV histories."""
    fallback_regions = _read_input(spark, args, "fallback_regions")
    ingest.ingest_landed_files(
        args.landing, fallback_regions, args.output, args.delivery
    )


def ingest_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each capture file not yet seen to both stored histories and the log, exactly once."""
    ingest_stream(
        args.captures,
        _read_input(spark, args, "fallback_regions"),
        args.output,
        args.checkpoint,
        args.continuous,
        args.max_bytes_per_batch,
        args.landed_from,
        remember_days=args.remember_days,
    )


def ingest_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each run folder not yet seen to both stored histories and the log, exactly once."""
    maps = _read_input(spark, args, "fallback_regions")
    ingest_landed_stream(
        args.landing, maps, args.output, args.checkpoint, args.continuous
    )


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report mean occupied spaces and RED rows from what ingestion has written so far."""
    histories = (
        read_table(spark, f"{feed}_history", f"{args.histories}/{feed}")
        for feed in FEEDS
    )
    _write_or_show(build_overview(*histories), args.output)


def import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn single-centre CSV histories into the two history tables of a data folder."""
    rows = ingest.import_centre_histories(
        spark, args.files, f"{args.output}/bad_lines.parquet", args.centre_id
    )
    for feed, schema in HISTORY_SCHEMAS.items():
        history = rows.filter(rows["feed"] == feed).select(*schema.names)
        history.write.parquet(f"{args.output}/{feed}_history.parquet", "append")


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an existing history the stored one that ingest-new and the upkeep jobs go on from."""
    upkeep.store_history(_history(spark, args), args.feed, args.table)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and replayed runs into the stored parking history."""
    upkeep.backfill_parking(*_read_run_inputs(spark, args), args.table)


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the runs that the stored traffic history lacks."""
    upkeep.catch_up_traffic(_read_input(spark, args, "captures"), args.table)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a stored history in place, or another into it, without repeated rows."""
    upkeep.compact_history(_history(spark, args), args.feed, args.table)


def merge_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the many small folders of a stream's four tables into one per date."""
    for table in INGESTED_TABLES:
        upkeep.merge_batches(spark, f"{args.histories}/{table}")


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the rows that a CSV history and a stored history hold a different number of times."""
    _write_or_show(
        reconcile_history(spark, args.csv, args.table, args.feed), args.output
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one reading per car park and second, and set unusable rows aside."""
    upkeep.publish_readings(
        _read_input(spark, args, "parking_history"), args.table, args.quarantine
    )


def refresh_fallback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write fallback maps taken from the newest complete pages, and count the changes."""
    changes = upkeep.refresh_fallback_maps(*_read_run_inputs(spark, args), args.table)
    changes.groupBy("action").count().show()


def start_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the daily summary of a parking history."""
    upkeep.start_daily_summary(_read_input(spark, args, "parking_history"), args.table)


def update_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a numbered delivery of runs to the stored daily summary."""
    upkeep.update_daily_summary(
        *_read_run_inputs(spark, args), args.table, args.update_no
    )


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live view up to date from its inbox folders, and show it or write it as Parquet."""
    view_type = LIVE_VIEWS[args.view]
    lookups = {table: _read_input(spark, args, table) for table in view_type.lookups}
    view = view_type(spark, args.view_dir, **lookups)
    inboxes = {table: getattr(args, table) for table in view.streams}
    view.update(inboxes, args.continuous, args.max_bytes_per_batch, args.remember_days)
    _write_or_show(view.read(), args.output)


def _get_doc_summary(documented: object) -> str:
    return inspect.getdoc(documented).splitlines()[0].replace("``", "")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    if (instant := datetime.fromisoformat(text)).tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give the offset too, as in 2023-10-01T12:00+10:00"
        )
    return instant


def _add_path_options(parser: argparse.ArgumentParser, *locations: str) -> None:
    for location in locations:
        parser.add_argument(
            f"--{location.replace('_', '-')}", required=True, metavar="PATH"
        )


def _add_continuous_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--continuous",
        action="store_true",
        help="run every 30 minutes, not just until caught up",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_continuous_option(parser)
    parser.add_argument(
        "--max-bytes-per-batch", type=int, help="work a backlog off in batches"
    )
    parser.add_argument(
        "--remember-days",
        type=int,
        help="bound memory: take files modified this long before the newest for already read",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bayledger", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting that overrides this package's own",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(job: Callable, *locations: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        summary = _get_doc_summary(job)
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(job=job)
        _add_path_options(sub, *locations)
        return sub

    commands.add_parser("list", help="List the named queries.")
    sub = command(query, "data")
    sub.add_argument("name", choices=get_named_queries(), metavar="NAME")
    sub.add_argument("--output", metavar="PATH")

    for job, source in ((ingest_captures, "captures"), (ingest_files, "landing")):
        sub = command(job, source, "fallback_regions", "output")
        sub.add_argument(
            "--delivery", metavar="NAME", help="a name under which it counts once"
        )
    sub = command(ingest_new, "captures", "fallback_regions", "output", "checkpoint")
    sub.add_argument(
        "--landed-from", type=_instant, help="pass over runs that landed earlier"
    )
    _add_stream_options(sub)
    sub = command(ingest_landing, "landing", "fallback_regions", "output", "checkpoint")
    _add_continuous_option(sub)
    command(analyse, "histories").add_argument("--output", metavar="PATH")
    sub = command(import_csv, "files", "output")
    sub.add_argument(
        "--centre-id", type=int, help="whose files they are, if no folder name says"
    )

    command(store, "history", "table").add_argument("feed", choices=FEEDS)
    sub = command(compact, "table")
    sub.add_argument("feed", choices=FEEDS)
    sub.add_argument(
        "--history", metavar="PATH", help="what to compact, if not the table itself"
    )
    command(merge_batches, "histories")
    sub = command(reconcile, "csv", "table")
    sub.add_argument("feed", choices=FEEDS)
    sub.add_argument("--output", metavar="PATH")
    command(backfill, "captures", "fallback_regions", "table")
    command(catch_up, "captures", "table")
    command(clean, "parking_history", "table", "quarantine")
    command(refresh_fallback, "captures", "fallback_regions", "table")
    command(start_summary, "parking_history", "table")
    sub = command(update_summary, "captures", "fallback_regions", "table")
    sub.add_argument(
        "--update-no", type=int, required=True, help="another for each delivery"
    )

    views = command(live).add_subparsers(dest="view", required=True, metavar="VIEW")
    for name, view in LIVE_VIEWS.items():
        sub = views.add_parser(
            name, help=_get_doc_summary(view), description=_get_doc_summary(view)
        )
        _add_path_options(sub, *view.streams, *view.lookups, "view_dir")
        _add_stream_options(sub)
        sub.add_argument("--output", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, named_query in get_named_queries().items():
            print(f"{name}: {_get_doc_summary(named_query)}")
    else:
        args.job(build_session(args.local, dict(args.conf)), args)
