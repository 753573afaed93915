"""Helpers for building small input tables. All responses, IDs and counts are synthetic."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from bayledger.schemas import TABLE_SCHEMAS


def local_ts(text: str) -> datetime:
    """Parse an ISO string as a timezone-naive local timestamp."""
    return datetime.fromisoformat(text)


def utc_ts(text: str) -> datetime:
    return local_ts(text).replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def page(*regions: tuple[str, str]) -> str:
    json_objects = [
        f'{{"parking_region_id":"{i}","parking_region_name":"{n}"}}' for i, n in regions
    ]
    return f"<script>[{','.join(json_objects)}]</script>"


def parking_body(*entries: tuple, totals: tuple = (500, 700)) -> str:
    occupancy = [dict(zip(("id", "occupied", "vacant"), entry)) for entry in entries]
    return json.dumps(
        {"totalOccupied": totals[0], "totalVacant": totals[1], "occupancy": occupancy}
    )


def traffic_body(*days: tuple) -> str:
    """Build a traffic response body.

    Each day is a datestamp followed by its hourly (timestamp, occupancy, alertLevel) tuples.
    """
    keys = ("timestamp", "occupancy", "alertLevel")
    day_records = [
        {"datestamp": d, "hours": [dict(zip(keys, h)) for h in hours]}
        for d, *hours in days
    ]
    return json.dumps({"traffic": {"days": day_records}})


def make_capture(
    run_id: int, captured_at: str = "2024-01-01 14:00:00.9", **columns
) -> dict:
    """Build a capture row for centre 1 with all fetches failed, unless overridden by ``columns``."""
    timestamps = {"captured_at": utc_ts(captured_at), "landed_at": utc_ts(captured_at)}
    return {"run_id": run_id, "centre_id": 1, **timestamps, **columns}


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create an input table from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]
