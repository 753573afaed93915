"""Replay stored tables into a streaming job to build or rebuild its output from history."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    regexp_extract,
    substr,
    substring_index,
    when,
    xxhash64,
)

from bayledger.functions import clock
from bayledger.sources.archives import unpack_landed_files
from bayledger.sources.landed import RESPONSE_FILES
from bayledger.workspace import materialise


def replay(
    tables: Mapping[str, DataFrame], inbox_root: str, n_deliveries: int = 3
) -> Iterator[dict[str, str]]:
    """Copy all rows unchanged to ``<inbox_root>/<table>`` in deliveries of equal time intervals.

    The arrival time is ``landed_at`` for captures and ``retrieved_at`` for history rows. After each
    delivery, yield the inbox path of each table so the caller can run its job.
    """
    inboxes = {name: f"{inbox_root}/{name}" for name in tables}
    bounds = [
        bound for name, df in tables.items() for bound in _get_arrival_bounds(name, df)
    ]
    first_s = min(bounds, default=0)
    last_s = max(bounds, default=0)
    interval_s = (last_s - first_s) // n_deliveries + 1
    for start_s in range(first_s, last_s + 1, interval_s):
        for name, df in tables.items():
            delivery_df = df.filter(
                _arrives_between(name, start_s, start_s + interval_s)
            )
            delivery_df.write.parquet(inboxes[name], "append")
        yield inboxes


def replay_landed_files(
    landed_files: DataFrame, landing_dir: str, n_deliveries: int = 3
) -> Iterator[None]:
    """Restore archived files to ``landing_dir`` as whole folders, yielding after each delivery.

    The archive has no landing times, so no arrival order is assumed: each centre's newest run is
    delivered first, its oldest last, and the rest are assigned to deliveries by hash.
    """
    folder = substring_index("file_path", "/", 1)
    run_id = regexp_extract(folder, r"^run_id=([1-9][0-9]{0,9})\z", 1).try_cast(
        "bigint"
    )
    is_response = substr("file_path", length(folder) + 2).isin(*RESPONSE_FILES.values())
    run_ranges_df = (
        landed_files.filter(is_response & (length("content") > 0))
        .groupBy("centre_id")
        .agg(F.min(run_id).alias("oldest"), F.max(run_id).alias("newest"))
    )
    files_df = landed_files.join(
        materialise(run_ranges_df, "run-ranges"), "centre_id", "left"
    )
    assigned_delivery = (
        when(run_id == col("oldest"), n_deliveries - 1)
        .when(run_id == col("newest"), 0)
        .otherwise(pmod(xxhash64("centre_id", folder), lit(n_deliveries)))
    )
    for delivery_index in range(n_deliveries):
        unpack_landed_files(
            files_df.filter(assigned_delivery == delivery_index), landing_dir
        )
        yield


def _get_arrival_bounds(table: str, df: DataFrame) -> list[int]:
    """Return the min and max arrival time in wall-clock seconds, or ``[]`` for an empty table."""
    if table == "captures":
        arrival_s = clock.to_local_seconds("landed_at")
    else:
        arrival_s = clock.to_seconds("retrieved_at")
    return [
        bound
        for bound in df.agg(F.min(arrival_s), F.max(arrival_s)).first()
        if bound is not None
    ]


def _arrives_between(table: str, start_s: int, end_s: int) -> Column:
    """Match arrivals in ``[start_s, end_s)``, comparing the raw column to literals for pushdown."""
    if table == "captures":
        arrival = col("landed_at")
        to_timestamp = clock.instant_of
    else:
        arrival = col("retrieved_at")
        to_timestamp = clock.from_seconds
    return (arrival >= to_timestamp(lit(start_s))) & (
        arrival < to_timestamp(lit(end_s))
    )
