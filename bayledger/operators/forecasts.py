"""Extract clean forecasts from the traffic history, which contains duplicate and conflicting rows.

A *forecast* is one retrieval's unambiguous prediction for one hour at one centre. The history is
shuffled once, by centre and forecast date. Rows are deduplicated by retrieval time, to the second,
so each forecast hour has at most one row for each second in which it was published.

A string aggregate would force a sort-based aggregation of the whole history. Alert levels are
therefore encoded as a 64-bit hash, ``level_code``, and decoded only in results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, max_by, when, xxhash64

from bayledger.functions import clock
from bayledger.operators.shuffles import CategoricalColumn, aggregate_by_centre
from bayledger.schemas import ALERT_LEVELS
from bayledger.workspace import materialise

FORECAST_HOUR_KEYS = ("centre_id", "datestamp", "hour")


def is_red() -> Column:
    return col("alert_level") == "RED"


def has_valid_date_and_hour() -> Column:
    """Return whether a history row has a non-null date and an hour from 0 to 23."""
    return col("datestamp").isNotNull() & col("hour").between(0, 23)


def target_hour_no() -> Column:
    """Return the index of the hour that a row forecasts."""
    return clock.make_hour_index("datestamp", "hour")


def lead_days() -> Column:
    """Return the days from the retrieval date to the forecast date, negative for past dates."""
    return datediff("datestamp", clock.to_date("retrieved_at"))


def level(code: Column | None = None) -> Column:
    """Decode a ``level_code`` to its alert level, or to ``OTHER`` if the level is undocumented."""
    return coalesce(
        _decode_alert_level(col("level_code") if code is None else code), lit("OTHER")
    )


def forecasts(traffic: DataFrame) -> DataFrame:
    """Deduplicate to one row per forecast hour and retrieval, dropping those with conflicting values.

    The result is partitioned by ``centre_id`` and ``datestamp``.
    """
    valid_rows = traffic.filter(
        has_valid_date_and_hour() & (col("occupancy") >= 0)
    ).select(
        "retrieved_at",
        *FORECAST_HOUR_KEYS,
        "occupancy",
        _encode_alert_level(col("alert_level")).alias("level_code")
    )
    level_codes = CategoricalColumn(
        "level_code", [_encode_alert_level(lit(name)) for name in ALERT_LEVELS]
    )
    return aggregate_by_centre(
        valid_rows, ["datestamp"], _drop_conflicting_forecasts, level_codes
    )


def _drop_conflicting_forecasts(claims: DataFrame) -> DataFrame:
    code = col("level_code")
    is_consistent = (F.min("occupancy") == F.max("occupancy")) & (
        F.min(code) == F.max(code)
    )
    return (
        claims.groupBy("retrieved_at", *FORECAST_HOUR_KEYS)
        .agg(
            F.max("occupancy").alias("occupancy"),
            F.max(code).alias("level_code"),
            is_consistent.alias("agree"),
        )
        .filter("agree")
        .drop("agree")
    )


def spell_levels(rows: DataFrame, traffic: DataFrame) -> DataFrame:
    """Replace ``level_code`` with the corresponding ``alert_level`` string from ``traffic``.

    Only undocumented levels are looked up. Other rows use their row hash as the join key, which
    matches nothing and avoids skew. The lookup table is materialised first so that Spark knows its
    size and can broadcast it instead of shuffling ``rows``.
    """
    code = col("level_code")
    label = col("alert_level")
    lookup = traffic.filter(~label.isin(*ALERT_LEVELS)).select(label).distinct()
    is_undocumented = _decode_alert_level(code).isNull() & (
        code != _encode_alert_level(lit(None))
    )
    join_key = when(is_undocumented, code).otherwise(xxhash64(*rows.columns))
    return (
        rows.join(
            materialise(lookup, "spellings"),
            is_undocumented & (join_key == _encode_alert_level(label)),
            "left",
        )
        .withColumn("level_code", coalesce(_decode_alert_level(code), label))
        .drop("alert_level")
        .withColumnRenamed("level_code", "alert_level")
    )


def get_latest_forecasts(traffic: DataFrame) -> DataFrame:
    """Return the ``occupancy`` and :func:`level` of the latest forecast for each hour."""
    return (
        forecasts(traffic)
        .groupBy(*FORECAST_HOUR_KEYS)
        .agg(
            max_by("occupancy", "retrieved_at").alias("occupancy"),
            level(max_by("level_code", "retrieved_at")).alias("level"),
        )
        .withColumn("hour_no", target_hour_no())
    )


def get_day_ahead_forecasts(traffic: DataFrame) -> DataFrame:
    """Return each hour's latest forecast among those retrieved before the forecast date."""
    return get_latest_forecasts(traffic.filter(lead_days() > 0))


def _encode_alert_level(label: Column) -> Column:
    return xxhash64(label.cast("string"))


def _decode_alert_level(code: Column) -> Column:
    return coalesce(
        *(when(code == _encode_alert_level(lit(name)), name) for name in ALERT_LEVELS)
    )
