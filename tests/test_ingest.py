"""End-to-end tests for batch and streaming ingestion, using synthetic responses."""

import pytest

from bayledger.jobs.ingest import ingest_captures
from bayledger.operators import parking
from bayledger.plans.catalogue import load_duckdb_sql
from bayledger.plans.ingestion import payload_quarantine
from bayledger.schemas import FEEDS
from bayledger.sources.history_csv import read_history
from bayledger.streaming.ingest import ingest_stream, read_ingested
from tests.builders import (
    local_ts,
    make_capture,
    parse_date,
    page,
    parking_body,
    collect_sorted_rows,
    table,
    traffic_body,
)


def test_batch_ingest_writes_all_outputs(spark, tmp_path):
    successful_run = make_capture(
        1,
        page_html=page(
            ("r-a", "A - North"), ("r-d", "D - Private"), ("r-a", "C - Repeat")
        ),
        parking_body=parking_body(("r-a", 120, 80), ("r-d", 10, None), ("r-b", 30, 70)),
        traffic_body=traffic_body(
            (
                "2024-01-02",
                ("2024-01-02T09:00:00+11:00", 1.23456789, "RED"),
                ("2024-01-02 10:00:00", 0.5000015, "GREEN"),
            ),
            ("2024-01-03",),
        ),
    )
    partially_failed_run = make_capture(
        2, parking_body=parking_body(), traffic_body="<html>"
    )
    captures = table(spark, "captures", [successful_run, partially_failed_run])
    fallback_regions = table(spark, "fallback_regions", [(1, "r-b", "B")])

    ledger = ingest_captures(
        captures, fallback_regions, str(tmp_path / "not" / "there")
    )

    midnight = local_ts("2024-01-02 00:00:00")
    assert collect_sorted_rows(
        read_history(spark, ledger.history("parking"), "parking")
    ) == [
        (1, midnight, "?", 30, 70, 500, 700),
        (1, midnight, "A", 120, 80, 500, 700),
        (1, midnight, "D", 10, None, 500, 700),
    ]
    assert collect_sorted_rows(
        read_history(spark, ledger.history("traffic"), "traffic")
    ) == [
        (1, midnight, parse_date("2024-01-02"), 0, 0.500001, "GREEN"),
        (1, midnight, parse_date("2024-01-02"), 9, 1.234568, "RED"),
    ]
    log_columns = (
        "run_id",
        "feed",
        "status",
        "n_rows",
        "used_fallback",
        "letters",
        "mismatch",
    )
    assert collect_sorted_rows(spark.read.parquet(ledger.run_log), *log_columns) == [
        (1, "parking", "ok", 3, False, ["?", "A", "D"], True),
        (1, "traffic", "ok", 2, None, None, None),
        (2, "parking", "ok", 0, True, [], True),
        (2, "traffic", "failed", 0, None, None, None),
    ]
    quarantined = spark.read.parquet(ledger.quarantine)
    assert collect_sorted_rows(quarantined) == [
        (2, "traffic", 1, "invalid_json", "<html>")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(ledger.unknown_ids), "pos", "region_id"
    ) == [(2, "r-b")]


def test_batch_ingest_completes_when_all_fetches_fail(spark, tmp_path):
    captures = table(spark, "captures", [make_capture(1)])
    ledger = ingest_captures(
        captures, table(spark, "fallback_regions", []), str(tmp_path)
    )
    assert (
        collect_sorted_rows(spark.read.parquet(ledger.run_log), "status", "n_rows")
        == [("failed", 0)] * 2
    )
    assert all(
        read_history(spark, ledger.history(feed), feed).isEmpty() for feed in FEEDS
    )


def test_stream_ingest_writes_status_messages_for_each_run(spark, tmp_path):
    all_regions = [(f"r-{x}", f"{x} - Deck") for x in "ABCEF"]
    runs = [
        make_capture(
            1,
            page_html=page(*all_regions),
            parking_body=parking_body(*((region, 1, 2) for region, _ in all_regions)),
            traffic_body=traffic_body(),
        ),
        make_capture(
            2, parking_body=parking_body(("r-A", 1, 2), ("new", 1, 2), (None, 1, 2))
        ),
        make_capture(
            3, page_html="<html>", parking_body=parking_body(), traffic_body="{}"
        ),
        make_capture(4, parking_body="{"),
    ]
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    table(spark, "captures", runs).write.parquet(input_dir)

    fallback_regions = table(spark, "fallback_regions", [(1, "r-A", "A")])
    ingest_stream(input_dir, fallback_regions, output_dir, str(tmp_path / "progress"))

    messages = read_ingested(spark, output_dir, "messages").drop(
        "centre_id", "retrieved_at"
    )
    assert collect_sorted_rows(messages) == [
        (1, "parking", "appended", None, None, 5),
        (1, "traffic", "appended", None, None, 0),
        (2, "parking", "appended", None, None, 3),
        (2, "parking", "fallback", None, "fetch_failed", None),
        (2, "parking", "set_mismatch", None, "?,A", None),
        (2, "parking", "unknown_id", 1, "new", None),
        (2, "parking", "unknown_id", 2, None, None),
        (2, "traffic", "failed", None, "fetch_failed", None),
        (3, "parking", "appended", None, None, 0),
        (3, "parking", "fallback", None, "no_match", None),
        (3, "parking", "set_mismatch", None, "", None),
        (3, "traffic", "failed", None, "invalid_payload", None),
        (4, "parking", "failed", None, "invalid_json", None),
        (4, "traffic", "failed", None, "fetch_failed", None),
    ]
