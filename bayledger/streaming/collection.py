"""Live views that monitor data collection: duplicate runs, fetch failures and late arrivals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, unix_micros, unix_seconds

from bayledger.functions import clock
from bayledger.jobs.upsert import LayeredUpsert, Upsert
from bayledger.operators import runs
from bayledger.operators.histories import run_date
from bayledger.operators.sequences import with_running_extremes
from bayledger.schemas import RESPONSE_COLUMNS
from bayledger.sources.versioned import WriteId, VersionedTable
from bayledger.streaming.view import LiveView

_TICK_KEYS = ["centre_id", "tick_at", "run_date"]


def _add_tick_columns(captures: DataFrame) -> DataFrame:
    return runs.with_retrieved_at(captures).select(
        "*",
        clock.truncate_to_period("retrieved_at", clock.HALF_HOUR).alias("tick_at"),
        run_date(),
    )


class KeptRuns(LiveView):
    """Runs deduplicated per centre and half hour, preferring the most responses, then the earliest."""

    streams = ("captures",)
    upsert = Upsert(
        keys=_TICK_KEYS, split_by="run_date", measures={"best": F.min, "n_runs": F.sum}
    )

    def prepare(self, captures: DataFrame) -> DataFrame:
        n_missing = sum(
            col(column).isNull().cast("int") for column in RESPONSE_COLUMNS.values()
        )
        sort_key = struct(n_missing.alias("n_missing"), "captured_at", "run_id")
        return _add_tick_columns(captures).select(
            *_TICK_KEYS, sort_key.alias("best"), lit(1).alias("n_runs")
        )

    def read(self) -> DataFrame:
        return self.state().select(
            "centre_id",
            "tick_at",
            "best.run_id",
            (len(RESPONSE_COLUMNS) - col("best.n_missing")).alias("n_responses"),
            (col("n_runs") - 1).alias("n_dropped"),
        )


class FetchAlarms(LiveView):
    """Sliding windows in which at least half of a centre's fetches from one source failed.

    The state holds counts per half hour, which are rolled up into windows at read time.
    """

    streams = ("captures",)
    upsert = Upsert(
        keys=_TICK_KEYS,
        split_by="run_date",
        measures=dict.fromkeys(["n_runs", *RESPONSE_COLUMNS], F.sum),
    )
    window_s = 2 * clock.HOUR
    min_failures = 2

    def prepare(self, captures: DataFrame) -> DataFrame:
        failures = [
            col(c).isNull().cast("int").alias(source)
            for source, c in RESPONSE_COLUMNS.items()
        ]
        return _add_tick_columns(captures).select(
            *_TICK_KEYS, lit(1).alias("n_runs"), *failures
        )

    def read(self) -> DataFrame:
        offsets = lit(list(range(0, self.window_s, clock.HALF_HOUR)))
        window_start = clock.from_seconds(clock.to_seconds("tick_at") - col("offset_s"))
        n_failed = col("n_failed")
        return (
            self.state()
            .withColumn("offset_s", explode(offsets))
            .groupBy("centre_id", window_start.alias("window_start"))
            .agg(*[F.sum(name).alias(name) for name in self.upsert.measures])
            .unpivot(
                ["centre_id", "window_start", "n_runs"], None, "source", "n_failed"
            )
            .filter((n_failed >= self.min_failures) & (2 * n_failed >= col("n_runs")))
            .select("centre_id", "source", "window_start", "n_runs", "n_failed")
        )


class LateRuns(LiveView):
    """Runs that landed well after newer runs of the same centre, so their hours need recomputing.

    A run's *high-water mark* is the latest capture time among its centre's runs that landed before
    it. Three tables are partitioned by landing date: each run's capture and landing times, each
    centre's latest capture (the state), and the late runs. A batch re-evaluates the runs that
    landed on or after its earliest landing date. That covers only the current day as long as files
    are processed in landing order.
    """

    streams = ("captures",)
    upsert = Upsert(
        keys=["centre_id", "landing_date"],
        split_by="landing_date",
        measures={"landed_at": F.max, "captured_at": F.max},
    )
    landings = LayeredUpsert(
        keys=["run_id", "centre_id", "landing_date"],
        split_by="landing_date",
        measures=upsert.measures,
    )
    late_after_s = clock.HOUR

    def prepare(self, captures: DataFrame) -> DataFrame:
        landing_date = clock.to_date(clock.to_local_time("landed_at")).alias(
            "landing_date"
        )
        return captures.select(
            "run_id", "centre_id", "captured_at", "landed_at", landing_date
        )

    def write_batch(self, batch_df: DataFrame, write_id: WriteId) -> None:
        landings_dir = f"{self.view_dir}/landings"
        self.landings.apply(batch_df, landings_dir, write_id)
        super().write_batch(batch_df, write_id)

        min_date = batch_df.agg(F.min("landing_date")).first()[0] or date.max
        dates = [
            day
            for day in self.landings.dates(self.spark, landings_dir)
            if day >= min_date
        ]
        affected_df = self.landings.unmerged(self.spark, landings_dir, dates)
        prior_state_df = self.state().filter(col("landing_date") < min_date)
        self._late().replace_dates(
            self._late_among(affected_df, prior_state_df), dates, write_id
        )

    def read(self) -> DataFrame:
        return self._late().read().drop("landing_date")

    def _late(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.view_dir}/late", "landing_date")

    def _late_among(
        self, landings_df: DataFrame, prior_state_df: DataFrame
    ) -> DataFrame:
        latest_captures_df = (
            landings_df.unionByName(prior_state_df, allowMissingColumns=True)
            .groupBy("centre_id", "landed_at")
            .agg(F.max("captured_at").alias("newest"))
        )
        minute = clock.period_no(unix_seconds("landed_at"), clock.MINUTE)
        high_water_df = with_running_extremes(
            latest_captures_df, ["centre_id"], minute, "landed_at", "newest"
        )
        lag_micros = unix_micros("before") - unix_micros("captured_at")
        return (
            runs.with_retrieved_at(landings_df)
            .join(high_water_df, ["centre_id", "landed_at"])
            .filter(lag_micros > self.late_after_s * clock.MICROS_PER_SECOND)
            .select(
                "run_id",
                "centre_id",
                "retrieved_at",
                clock.period_no(lag_micros, clock.MICROS_PER_SECOND).alias("behind_s"),
                "landing_date",
            )
        )
