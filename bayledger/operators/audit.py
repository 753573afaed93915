"""Audit each run: rejected responses, row counts and car park data quality warnings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bayledger.functions.numbers import round_to_six_decimals
from bayledger.functions.payloads import FETCH_FAILED
from bayledger.operators.parking import flatten_entries, look_up_letters
from bayledger.operators.shuffles import estimate_shuffle_tasks
from bayledger.schemas import (
    FEEDS,
    PARKING_HISTORY_SCHEMA,
    PUBLIC_LETTERS,
    RUN_KEYS,
    UNKNOWN_LETTER,
)


def unpivot_feed_results(runs: DataFrame) -> DataFrame:
    """Unpivot validated or decoded runs to one row per feed, with ``reject_reason`` and ``body``."""
    responses = [
        struct(
            lit(feed).alias("feed"),
            col(f"{feed}.reject_reason"),
            col(f"{feed}_body").alias("body"),
        )
        for feed in FEEDS
    ]
    return runs.select(*RUN_KEYS, "captured_at", inline(array(*responses)))


def get_rejected_responses(runs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per rejected response, with its raw body and any ``extra_cols``."""
    return (
        unpivot_feed_results(runs)
        .filter(col("reject_reason").isNotNull())
        .select("run_id", "feed", "centre_id", "reject_reason", "body", *extra_cols)
    )


def get_feed_outcomes(runs: DataFrame) -> DataFrame:
    """Return ``status``, ``reject_reason`` and ``n_rows`` for each validated run and feed."""
    outcomes = [
        struct(
            lit(feed).alias("feed"),
            col(f"{feed}.reject_reason"),
            _feed_row_count(feed).alias("n_rows"),
        )
        for feed in FEEDS
    ]
    return runs.select(*RUN_KEYS, inline(array(*outcomes))).withColumn(
        "status", _feed_status()
    )


def summarise_run_entries(
    runs: DataFrame, fallback_regions: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Aggregate parking entries to one row per run, including rejected and empty runs.

    Returns ``n_entries``, ``n_unknown``, ``sum_occupied``, the sorted distinct ``letters`` and the
    run's ``passthrough_cols``.
    """
    entries = look_up_letters(
        flatten_entries(runs, keep_empty_runs=True), fallback_regions
    )
    return _aggregate_entries(entries, *passthrough_cols)


def get_entries_for_logging(runs: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Return the parking columns needed by the history and the logs, using a single letter lookup.

    There is one row per entry, with its letter. A run with no entries gets one row with null ``pos``.
    """
    with_reason = runs.withColumn("reject_reason", col("parking.reject_reason"))
    entries = look_up_letters(
        flatten_entries(with_reason, keep_empty_runs=True), fallback_regions
    )
    run_cols = ("run_id", "captured_at", "reject_reason", "used_fallback")
    return entries.select(*run_cols, "pos", "region_id", *PARKING_HISTORY_SCHEMA.names)


def has_letter_mismatch(expected: Sequence[str] = PUBLIC_LETTERS) -> Column:
    """Return whether an aggregated run's ``letters`` differ from the expected set."""
    return col("letters") != _sorted_letters(expected)


def find_letter_mismatches(
    runs: DataFrame,
    fallback_regions: DataFrame,
    expected: Sequence[str] = PUBLIC_LETTERS,
) -> DataFrame:
    """Return accepted runs with a letter mismatch, listing the missing and unexpected letters."""
    accepted_runs = runs.filter(col("parking.reject_reason").isNull())
    expected_letters = _sorted_letters(expected)
    return (
        summarise_run_entries(accepted_runs, fallback_regions)
        .filter(has_letter_mismatch(expected))
        .select(
            "run_id",
            "centre_id",
            array_join("letters", ",").alias("seen"),
            array_join(array_except(expected_letters, "letters"), ",").alias("missing"),
            array_join(array_except("letters", expected_letters), ",").alias(
                "unexpected"
            ),
        )
    )


def run_log(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the ingestion log, one row per run and feed, from decoded runs and their entries.

    ``n_rows``, ``n_flagged`` (unknown letters or RED hours) and ``value_sum`` (occupied spaces or
    occupancy) are control totals for reconciling the history tables against the log. Accepted
    parking responses also populate ``used_fallback``, ``letters`` and ``mismatch``.
    """
    is_accepted = col("reject_reason").isNull()
    parking_log = _aggregate_entries(
        entries, "retrieved_at", "reject_reason", "used_fallback"
    ).select(
        *RUN_KEYS,
        lit("parking").alias("feed"),
        "retrieved_at",
        "reject_reason",
        col("n_entries").alias("n_rows"),
        col("n_unknown").alias("n_flagged"),
        col("sum_occupied").alias("value_sum"),
        when(is_accepted, col("used_fallback")).alias("used_fallback"),
        when(is_accepted, col("letters")).alias("letters"),
        when(is_accepted, has_letter_mismatch()).alias("mismatch"),
    )

    # Hours are aggregated map-side in whole-stage codegen, so only one row per run is shuffled.
    traffic_log = (
        runs.select(
            *RUN_KEYS, "retrieved_at", "traffic.reject_reason", "traffic.days.hours"
        )
        .withColumn("hours", explode_outer("hours"))
        .select("*", inline_outer("hours"))
        .groupBy(
            *RUN_KEYS, lit("traffic").alias("feed"), "retrieved_at", "reject_reason"
        )
        .agg(
            F.count("raw_occupancy").alias("n_rows"),
            count_if(col("alert_level") == "RED").alias("n_flagged"),
            F.sum(round_to_six_decimals(col("raw_occupancy"))).alias("value_sum"),
        )
    )
    return parking_log.unionByName(traffic_log, allowMissingColumns=True).withColumn(
        "status", _feed_status()
    )


def build_run_messages(runs: DataFrame, fallback_regions: DataFrame) -> DataFrame:
    """Build the half-hourly job's log messages for each validated run and its page, one per row.

    Each feed is reported as ``appended`` (with ``n_rows``) or ``failed`` (with the reason in
    ``detail``). An accepted parking response may add warnings: ``fallback`` with the reason the page
    was unusable, ``unknown_id`` with each such entry's ``pos`` and id, and ``set_mismatch`` with the
    letters found.

    Collecting letters makes each task sort all its entries, so they are first repartitioned by row
    count. ``runs`` is read three times and should be materialised.
    """

    def build_message(feed: str, kind: str, **fields: Column) -> Column:
        field_types = {"pos": "int", "detail": "string", "n_rows": "bigint"}
        values = [
            lit(fields.get(name)).cast(field_types[name]).alias(name)
            for name in field_types
        ]
        return struct(lit(feed).alias("feed"), lit(kind).alias("kind"), *values)

    def build_outcome_message(feed: str) -> Column:
        reason = col(f"{feed}.reject_reason")
        appended_msg = build_message(feed, "appended", n_rows=_feed_row_count(feed))
        return when(reason.isNull(), appended_msg).otherwise(
            build_message(feed, "failed", detail=reason)
        )

    is_accepted = col("parking.reject_reason").isNull()
    fallback_reason = when(col("page_map").isNull(), FETCH_FAILED).otherwise("no_match")
    fallback_msg = build_message("parking", "fallback", detail=fallback_reason)
    run_messages = array(
        *map(build_outcome_message, FEEDS),
        when(is_accepted & col("used_fallback"), fallback_msg),
    )

    letter = when(col("pos").isNotNull(), col("car_park"))
    unknown_id = when(letter == UNKNOWN_LETTER, col("region_id"))
    unknown_msg = build_message(
        "parking", "unknown_id", pos=col("pos"), detail=col("region_id")
    )
    mismatch = build_message(
        "parking", "set_mismatch", detail=array_join("letters", ",")
    )
    entries = flatten_entries(runs.filter(is_accepted), keep_empty_runs=True)
    letter_warnings = (
        look_up_letters(entries, fallback_regions)
        .select(
            *RUN_KEYS, "retrieved_at", "pos", "car_park", unknown_id.alias("region_id")
        )
        .repartition(estimate_shuffle_tasks(entries), *RUN_KEYS)
        .groupBy(*RUN_KEYS, "retrieved_at")
        .agg(
            collect_list(when(letter == UNKNOWN_LETTER, unknown_msg)).alias("unknown"),
            sort_array(collect_set(letter)).alias("letters"),
        )
        .select(
            *RUN_KEYS,
            "retrieved_at",
            array_append("unknown", when(has_letter_mismatch(), mismatch)),
        )
    )
    return (
        runs.select(*RUN_KEYS, "retrieved_at", run_messages.alias("messages"))
        .union(letter_warnings)
        .select("*", inline(array_compact("messages")))
        .select(
            "run_id",
            "feed",
            "kind",
            "pos",
            "centre_id",
            "retrieved_at",
            "detail",
            "n_rows",
        )
    )


def _aggregate_entries(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    letter = when(col("pos").isNotNull(), col("car_park"))
    return entries.groupBy(*RUN_KEYS, *passthrough_cols).agg(
        F.count("pos").alias("n_entries"),
        count_if(letter == UNKNOWN_LETTER).alias("n_unknown"),
        F.sum(col("occupied").cast("double")).alias("sum_occupied"),
        sort_array(collect_set(letter)).alias("letters"),
    )


def _feed_status() -> Column:
    return when(col("reject_reason").isNull(), "ok").otherwise("failed")


def _feed_row_count(feed: str) -> Column:
    count = (
        array_size("parking.entries") if feed == "parking" else col("traffic.n_hours")
    )
    return zeroifnull(count).cast("bigint")


def _sorted_letters(letters: Sequence[str]) -> Column:
    return lit(sorted(set(letters))).cast("array<string>")
