"""Compact histograms and sketches of the histories that can be stored and merged for any period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    rint,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from bayledger.functions import clock
from bayledger.functions.numbers import row_hash
from bayledger.operators.histories import run_date
from bayledger.operators.readings import get_readings

# Fill ratios are rounded to the nearest thousandth, so a histogram has at most 1,001 bins.
FILL_BINS = 1000

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

# A theta sketch of 2**14 hashes takes 128 KB. It is exact up to that many values.
_THETA_LG_NOM_ENTRIES = 14


def build_daily_fill_histograms(parking: DataFrame) -> DataFrame:
    """Build a ``histogram`` per centre and date that maps each fill bin to its reading count."""
    fill_bin = rint(col("fill") * FILL_BINS).cast("int").alias("step")
    return (
        get_readings(parking)
        .groupBy("centre_id", run_date(), fill_bin)
        .count()
        .groupBy("centre_id", "run_date")
        .agg(map_from_entries(collect_list(struct("step", "count"))).alias("histogram"))
    )


def estimate_fill_quantiles(histograms: DataFrame) -> DataFrame:
    """Estimate fill percentiles per centre and overall (null centre) from any set of histograms.

    Ranks are exact, and each value is within half a bin width of the true percentile.
    """

    def percentile(percent: int) -> Column:
        reaches_rank = col("so_far") * 100 >= col("n_readings") * percent
        return (F.min(when(reaches_rank, col("step"))) / FILL_BINS).alias(
            f"p{percent}_fill"
        )

    centre_window = Window.partitionBy("centre_id")
    return (
        histograms.select("centre_id", explode("histogram").alias("step", "n"))
        .withColumn("centre_id", explode(array("centre_id", lit(None))))
        .groupBy("centre_id", "step")
        .agg(
            F.sum(F.sum("n")).over(centre_window.orderBy("step")).alias("so_far"),
            F.sum(F.sum("n")).over(centre_window).alias("n_readings"),
        )
        .groupBy("centre_id", "n_readings")
        .agg(percentile(50), percentile(90), percentile(99))
    )


def build_weekly_hll_sketches(traffic: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of forecast values per centre and retrieval week."""
    value_hash = xxhash64("centre_id", "datestamp", "hour", "occupancy", "alert_level")
    week = clock.week_start(clock.to_date("retrieved_at")).alias("week_start")
    return traffic.groupBy("centre_id", week).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(value_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_values(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct forecast value count per centre and week, per centre, and overall."""
    grains = lit(["centre_week", "centre", "all"])
    return (
        sketches.rollup("centre_id", "week_start")
        .agg(
            grains[bit_count(grouping_id())].alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
        .select("grain", "centre_id", "week_start", "n_rows", "n_distinct")
    )


def build_daily_theta_sketches(traffic: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of distinct forecast values per centre and retrieval date.

    Unlike HyperLogLog sketches, these keep a sample of hashes, so they can be intersected.
    """
    value_hash = row_hash("centre_id", "datestamp", "hour", "occupancy", "alert_level")
    sketch = theta_sketch_agg(value_hash, _THETA_LG_NOM_ENTRIES).alias("sketch")
    return traffic.groupBy("centre_id", run_date()).agg(sketch)


def estimate_carry_over(sketches: DataFrame, max_days_apart: int = 6) -> DataFrame:
    """Estimate retained, added and removed values between dates within ``max_days_apart`` days.

    Returns one row per centre and date pair, plus an overall row per pair with a null centre. Each
    count has a standard error of at most 0.8% of the two dates' union. A centre and date may have
    several sketches, so late-arriving runs can simply be sketched and appended.
    """
    date_window = Window.partitionBy("centre_id").orderBy(unix_date("run_date"))
    later_sketches = collect_list(struct("run_date", "sketch"))
    set_operations = {
        "n_kept": theta_intersection("sketch", "later.sketch"),
        "n_new": theta_difference("later.sketch", "sketch"),
        "n_gone": theta_difference("sketch", "later.sketch"),
    }
    return (
        sketches.withColumn("centre_id", explode(array("centre_id", lit(None))))
        .groupBy("centre_id", "run_date")
        .agg(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .withColumn(
            "later", later_sketches.over(date_window.rangeBetween(1, max_days_apart))
        )
        .withColumn("later", explode("later"))
        .select(
            "centre_id",
            col("run_date").alias("from_date"),
            col("later.run_date").alias("to_date"),
            *(
                theta_sketch_estimate(sketch).alias(name)
                for name, sketch in set_operations.items()
            ),
        )
    )
