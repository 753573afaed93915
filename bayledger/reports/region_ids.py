"""Reports on how region ids, letters and names on the directions pages change over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count_distinct,
    inline,
    least,
    lit,
    map_entries,
    struct,
    transform,
    unix_micros,
    when,
)

from bayledger.functions import clock, pages
from bayledger.operators import parking, regions, runs
from bayledger.operators.components import find_connected_components
from bayledger.operators.groups import prepare_for_skew_join, with_group_aggregates
from bayledger.operators.sequences import (
    collapse_consecutive_rows,
    with_running_extremes,
    with_row_number,
)
from bayledger.schemas import PUBLIC_LETTERS, UNKNOWN_LETTER
from bayledger.workspace import materialise

REGION_KEYS = ["centre_id", "region_id"]


def build_letter_periods(captures: DataFrame) -> DataFrame:
    """Build numbered validity periods in which each region id mapped to the same page letter."""
    periods = collapse_consecutive_rows(
        regions.extract_page_letters(captures),
        REGION_KEYS,
        runs.capture_order(),
        ["car_park"],
    )
    return with_row_number(
        materialise(periods, "periods"),
        "period_no",
        REGION_KEYS,
        col("bucket"),
        position="first",
    ).select(
        *REGION_KEYS,
        col("period_no").cast("int"),
        "car_park",
        clock.to_local_time("first.captured_at").alias("valid_from"),
        clock.to_local_time("last.captured_at").alias("last_seen"),
        clock.to_local_time("next.captured_at").alias("valid_to"),
        col("n_rows").alias("n_runs"),
    )


def compute_fallback_changes(
    captures: DataFrame, fallback_regions: DataFrame
) -> DataFrame:
    """Diff each centre's fallback mapping against the mapping on its latest complete page.

    A page is complete if it has all public letters. A centre without one keeps its mapping.
    """
    letters = transform("entries", lambda entry: entry["value"])
    latest_pages = (
        runs.parse_page(captures)
        .withColumn("entries", map_entries("page_map"))
        .filter(array_size(array_except(lit(list(PUBLIC_LETTERS)), letters)) == 0)
        .groupBy("centre_id")
        .agg(F.max(struct("captured_at", "run_id", "entries")).alias("page"))
        .select("centre_id", col("page.run_id").alias("source_run_id"), "page.entries")
    )
    page_mapping = latest_pages.select(
        "centre_id", inline("entries").alias("region_id", "page_car_park")
    )
    current_mapping = fallback_regions.withColumnRenamed("car_park", "old_car_park")
    old_letter = col("old_car_park")
    new_letter = col("new_car_park")
    action = (
        when(old_letter.isNull(), "insert")
        .when(new_letter.isNull(), "delete")
        .when(old_letter != new_letter, "update")
        .otherwise("keep")
    )
    has_page = col("source_run_id").isNotNull()
    return (
        current_mapping.join(page_mapping, REGION_KEYS, "full")
        .join(prepare_for_skew_join(latest_pages.drop("entries")), "centre_id", "left")
        .withColumn(
            "new_car_park", when(has_page, col("page_car_park")).otherwise(old_letter)
        )
        .select(
            *REGION_KEYS,
            old_letter,
            new_letter,
            action.alias("action"),
            "source_run_id",
        )
    )


def filter_by_regions(df: DataFrame, target_regions: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``target_regions`` on centre and region id, splitting skewed keys."""
    return df.join(
        prepare_for_skew_join(target_regions.select(REGION_KEYS).distinct()),
        REGION_KEYS,
        "left_semi",
    )


def repair_unknown_ids(
    captures: DataFrame, fallback_regions: DataFrame, tolerance_s: int = clock.DAY
) -> DataFrame:
    """Resolve ``?`` entries to letters using the page nearest in time that lists their region id.

    This is a nearest-match as-of join. Entries and page observations of an id are unioned into one
    timeline and matched to their neighbours. This avoids a pairwise join and keeps the cost linear.
    """
    captured_micros = unix_micros("captured_at").alias("at")
    entries = parking.get_entries_with_letters(
        runs.decode_parking_runs(captures), fallback_regions
    )
    unresolved = materialise(
        parking.unknown_ids(entries).select("*", captured_micros), "unknown"
    )
    observations = filter_by_regions(
        regions.extract_page_letters(captures), unresolved
    ).select(
        *REGION_KEYS,
        captured_micros,
        struct(captured_micros, "run_id", "car_park").alias("sighting"),
    )
    timeline = (
        unresolved.filter(col("region_id").isNotNull())
        .select(*REGION_KEYS, "at")
        .unionByName(observations, allowMissingColumns=True)
        .groupBy(*REGION_KEYS, "at")
        .agg(F.min("sighting").alias("sighting"))
    )

    def build_candidate(col_name: str) -> Column:
        distance = F.abs(col(f"{col_name}.at") - col("at"))
        candidate = struct(
            distance.alias("distance"), f"{col_name}.run_id", f"{col_name}.car_park"
        )
        return when(distance <= tolerance_s * clock.MICROS_PER_SECOND, candidate)

    nearest = with_running_extremes(
        materialise(timeline, "timeline"),
        keys=REGION_KEYS,
        bucket=clock.period_no("at", clock.MINUTE * clock.MICROS_PER_SECOND),
        position="at",
        value="sighting",
    ).withColumn(
        "nearest", least(*map(build_candidate, ("before", "sighting", "after")))
    )
    return unresolved.join(nearest, [*REGION_KEYS, "at"], "left").select(
        "run_id",
        "pos",
        *REGION_KEYS,
        coalesce("nearest.car_park", lit(UNKNOWN_LETTER)).alias("car_park"),
        col("nearest.run_id").alias("source_run_id"),
    )


def build_region_lineages(captures: DataFrame) -> DataFrame:
    """Group region ids by physical car park, transitively linking ids that ever shared a name."""
    label = pages.extract_region_label(col("region_name")).alias("label")
    matches = regions.extract_regions(captures)
    region_labels = materialise(matches.select(*REGION_KEYS, label).distinct(), "names")
    # Link each id only to the minimum id with the same name, which avoids all-pairs edges.
    edges = (
        with_group_aggregates(
            region_labels, ["centre_id", "label"], F.min("region_id").alias("root")
        )
        .filter(col("region_id") != col("root"))
        .withColumnRenamed("region_id", "node")
    )
    roots = find_connected_components(edges, "centre_id").withColumnRenamed(
        "node", "region_id"
    )
    members = with_group_aggregates(
        region_labels.join(roots, REGION_KEYS, "left").withColumn(
            "lineage_id", coalesce("root", "region_id")
        ),
        ["centre_id", "lineage_id"],
        count_distinct("region_id").alias("n_ids"),
        count_distinct("label").alias("n_labels"),
    )
    return members.select(*REGION_KEYS, "lineage_id", "n_ids", "n_labels").distinct()
