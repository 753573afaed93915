"""Reports on fetch failure hot spots and frequently repeated responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_distinct,
    hour,
    inline,
    lit,
    octet_length,
    sha2,
    unhex,
)

from bayledger.functions import clock
from bayledger.functions.payloads import REJECT_REASONS
from bayledger.operators import runs
from bayledger.operators.cubes import iceberg_cube
from bayledger.operators.frequent import find_frequent_items
from bayledger.reports.collection import trigger_kind
from bayledger.schemas import FEEDS, RESPONSE_COLUMNS
from bayledger.workspace import materialise


def find_failure_hot_spots(captures: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find centre, trigger, hour, feed and reason groups with at least ``min_failures`` failures.

    A null attribute means it is rolled up over all values. Successful attempts have no reject
    reason, so ``n_attempts`` depends only on the other four attributes. Those are the cube's
    dimensions, and each reason is counted as a separate measure.
    """
    dimensions = ["centre_id", "hour", "kind", "feed"]
    reason = col("reject_reason")
    n_failed = col("n_failed")
    feed_reasons = array(*(f"{feed}.reject_reason" for feed in FEEDS))
    measures = {"n_attempts": lit(True), "n_any": reason.isNotNull()}
    measures |= {name: reason.eqNullSafe(name) for name in REJECT_REASONS}
    attempts = (
        runs.validate_runs(captures)
        .select(
            "centre_id",
            trigger_kind(),
            hour("retrieved_at").alias("hour"),
            inline(arrays_zip(lit(list(FEEDS)), feed_reasons)).alias(
                "feed", "reject_reason"
            ),
        )
        .withColumns(
            {name: condition.cast("int") for name, condition in measures.items()}
        )
    )
    counts_by_reason = arrays_zip(
        lit([None, *REJECT_REASONS]), array("n_any", *REJECT_REASONS)
    )
    return (
        iceberg_cube(attempts, dimensions, list(measures), "n_any", min_failures)
        .select(
            *("centre_id", "kind", "hour", "feed"),
            inline(counts_by_reason).alias("reject_reason", "n_failed"),
            "n_attempts",
        )
        .filter(n_failed >= min_failures)
        .withColumn("failure_rate", n_failed / col("n_attempts"))
    )


def find_frequent_responses(
    captures: DataFrame, inverse_support: int = 1000, min_runs: int = 2
) -> DataFrame:
    """Find bodies that make up at least ``1 / inverse_support`` of their source's responses.

    Counts span all centres. Bodies are identified by SHA-256 hash, so they are read once and never
    shuffled. ``sample_run_id`` is the lowest id among the runs that received the body.
    """
    fingerprints = (
        captures.withColumnsRenamed(
            {column: source for source, column in RESPONSE_COLUMNS.items()}
        )
        .unpivot(
            ["run_id", "centre_id", "captured_at"],
            list(RESPONSE_COLUMNS),
            "source",
            "body",
        )
        .filter(col("body").isNotNull())
        .withColumns(
            {"digest": unhex(sha2("body", 256)), "n_bytes": octet_length("body")}
        )
        .drop("body")
    )
    frequent_responses = find_frequent_items(
        materialise(fingerprints, "fingerprints"),
        ["source"],
        ["digest", "n_bytes"],
        inverse_support,
        F.min("run_id").alias("sample_run_id"),
        count_distinct("centre_id").alias("n_centres"),
        clock.to_local_time(F.min("captured_at")).alias("first_seen"),
        clock.to_local_time(F.max("captured_at")).alias("last_seen"),
    )
    return frequent_responses.filter(col("n_rows") >= min_runs).select(
        "source",
        "sample_run_id",
        col("n_bytes").cast("bigint"),
        col("n_rows").alias("n_runs"),
        "n_centres",
        (col("n_rows") / col("n_total")).alias("share"),
        "first_seen",
        "last_seen",
    )
