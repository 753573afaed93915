"""Collection health reports: failures, gaps, trigger reliability and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    percentile,
    pmod,
    transform,
    when,
)

from bayledger.functions import clock
from bayledger.functions.json_shapes import extract_json_path_types
from bayledger.functions.json_values import allow_duplicate_keys
from bayledger.functions.payloads import (
    FETCH_FAILED,
    hour_of_text,
    minimize_traffic_payload,
)
from bayledger.operators import audit, runs
from bayledger.operators.histories import latest_retrieved_at, run_date
from bayledger.operators.sequences import collapse_consecutive_rows
from bayledger.operators.traffic import all_hours
from bayledger.schemas import FEEDS

# The primary timer and the backup schedule, respectively.
TRIGGER_KINDS = ("dispatch", "schedule")

FORECAST_DAYS = 7


def trigger_kind() -> Column:
    """Return the run's trigger as a ``kind`` column, mapping unknown triggers to ``other``."""
    trigger = col("trigger_kind")
    return when(trigger.isin(*TRIGGER_KINDS), trigger).otherwise("other").alias("kind")


def summarise_daily_health(
    captures: DataFrame, fallback_regions: DataFrame
) -> DataFrame:
    """Count feed failures and warnings per centre and date."""
    parking_ok = col("parking_ok")
    traffic_ok = col("traffic_ok")
    passthrough_cols = ["retrieved_at", "parking_ok", "traffic_ok", "used_fallback"]
    validated = runs.parse_page(runs.validate_runs(captures)).withColumns(
        {f"{feed}_ok": col(f"{feed}.reject_reason").isNull() for feed in FEEDS}
    )
    return (
        audit.summarise_run_entries(validated, fallback_regions, *passthrough_cols)
        .groupBy("centre_id", run_date())
        .agg(
            count("*").alias("n_runs"),
            count_if(~parking_ok).alias("parking_failed"),
            count_if(~traffic_ok).alias("traffic_failed"),
            count_if(~parking_ok & ~traffic_ok).alias("both_failed"),
            count_if(parking_ok & col("used_fallback")).alias("fallback_runs"),
            F.sum("n_unknown").alias("unknown_entries"),
            count_if(parking_ok & audit.has_letter_mismatch()).alias("mismatch_runs"),
        )
    )


def find_outages(captures: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find periods of consecutive failed runs per centre and feed, with their recovery times."""
    reason = col("reject_reason")
    feed_results = audit.unpivot_feed_results(runs.validate_runs(captures)).withColumns(
        {
            "failed": reason.isNotNull(),
            "n_fetch_failed": reason.eqNullSafe(FETCH_FAILED).cast("int"),
        }
    )
    return collapse_consecutive_rows(
        feed_results,
        keys=["centre_id", "feed"],
        position=runs.capture_order(),
        state=["failed"],
        sums=["n_fetch_failed"],
        keep=col("failed") & (col("n_rows") >= min_runs),
    ).select(
        "feed",
        col("first.run_id").alias("first_run_id"),
        "centre_id",
        clock.to_local_time("first.captured_at").alias("started_at"),
        clock.to_local_time("last.captured_at").alias("last_failed_at"),
        clock.to_local_time("next.captured_at").alias("recovered_at"),
        col("n_rows").alias("n_runs"),
        "n_fetch_failed",
    )


def find_collection_gaps(parking: DataFrame) -> DataFrame:
    """Find missing half hours per centre. A gap is open-ended if collection never resumed."""

    def to_tick(timestamp: Column | str) -> Column:
        return clock.period_no(clock.to_seconds(timestamp), clock.HALF_HOUR)

    centre_window = Window.partitionBy("centre_id").orderBy("tick")
    gap_end_tick = coalesce("next_tick", to_tick(latest_retrieved_at(parking)) + 1)
    return (
        parking.groupBy("centre_id", to_tick("retrieved_at").alias("tick"))
        .agg(
            F.min("retrieved_at").alias("first_at"),
            F.max("retrieved_at").alias("last_before"),
        )
        .withColumns(
            {
                "first_after": lead("first_at").over(centre_window),
                "next_tick": lead("tick").over(centre_window),
            }
        )
        .withColumn("missed_ticks", gap_end_tick - col("tick") - 1)
        .filter(col("missed_ticks") > 0)
        .select("centre_id", "last_before", "first_after", "missed_ticks")
    )


def compute_trigger_reliability(captures: DataFrame) -> DataFrame:
    """Compute half-hour coverage and delay metrics per centre, date and trigger kind."""
    local_seconds = clock.to_local_seconds("captured_at")
    # Pre-aggregate by second so that each centre, date and kind has at most 86,400 rows.
    delays = captures.groupBy(
        "centre_id",
        clock.to_date(clock.to_local_time("captured_at")).alias("run_date"),
        clock.period_no(local_seconds, clock.HALF_HOUR).alias("tick"),
        trigger_kind(),
        pmod(local_seconds, lit(clock.HALF_HOUR)).alias("delay_s"),
    ).agg(count("*").alias("n_runs"))
    tick_window = Window.partitionBy("centre_id", "run_date", "tick")
    return (
        delays.repartition("centre_id", "run_date")
        .withColumn(
            "is_sole",
            F.min("kind").over(tick_window) == F.max("kind").over(tick_window),
        )
        .withColumn(
            "is_first",
            ~lag("kind").over(tick_window.orderBy("kind")).eqNullSafe(col("kind")),
        )
        .groupBy("centre_id", "run_date", "kind")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            count_if("is_first").alias("n_ticks"),
            count_if(col("is_first") & col("is_sole")).alias("sole_ticks"),
            percentile("delay_s", 0.5, col("n_runs")).alias("median_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def compute_week_coverage(captures: DataFrame) -> DataFrame:
    """Measure how completely each run's traffic response covers the requested week."""

    def to_hours_of_week(day: Column) -> Column:
        day_offset = datediff(day["datestamp"], "start_date")
        hours = transform(day["hours"]["hour_text"], hour_of_text)
        valid_hours = F.filter(
            hours, lambda h: h.between(0, 23) & day_offset.between(0, FORECAST_DAYS - 1)
        )
        return transform(valid_hours, lambda hour: day_offset * 24 + hour)

    covered_hours = array_distinct(flatten(transform("traffic.days", to_hours_of_week)))
    days_with_hours = F.filter("traffic.days", lambda day: array_size(day["hours"]) > 0)
    return (
        runs.with_start_date(runs.decode_traffic_runs(captures))
        .withColumn("n_covered", array_size(covered_hours).cast("bigint"))
        .select(
            "run_id",
            "centre_id",
            "retrieved_at",
            "start_date",
            array_min(days_with_hours["datestamp"]).alias("first_date"),
            (FORECAST_DAYS * 24 - col("n_covered")).alias("missing_hours"),
            (array_size(all_hours()) - col("n_covered")).alias("extra_rows"),
        )
    )


def profile_schema_drift(captures: DataFrame) -> DataFrame:
    """Profile each feed's JSON paths and types: run and centre counts, first and last seen."""
    responses = array("parking_body", minimize_traffic_payload(col("traffic_body")))
    bodies = explode(map_from_arrays(lit(list(FEEDS)), responses))
    group_cols = ["feed", "json_path", "json_type"]
    allow_duplicate_keys(captures.sparkSession)
    return (
        captures.select("centre_id", "captured_at", bodies.alias("feed", "body"))
        .select(
            "centre_id",
            "captured_at",
            "feed",
            inline(extract_json_path_types(col("body"))),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("centre_id").alias("n_centres"),
            clock.to_local_time(F.min("captured_at")).alias("first_seen"),
            clock.to_local_time(F.max("captured_at")).alias("last_seen"),
        )
    )
