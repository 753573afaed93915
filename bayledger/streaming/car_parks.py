"""Live views of car park availability and occupancy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lag, lit, struct, when

from bayledger.functions import clock
from bayledger.functions.numbers import occupancy_ratio
from bayledger.jobs.upsert import LayeredUpsert, Upsert
from bayledger.operators import parking, readings
from bayledger.operators.histories import latest_retrieved_at, run_date
from bayledger.reports.occupancy import with_car_park_names
from bayledger.schemas import CAR_PARK_KEYS, PRIVATE_LETTER, UNKNOWN_LETTER
from bayledger.sources.versioned import WriteId
from bayledger.streaming.view import LiveView
from bayledger.workspace import run_concurrently

_HALF_HOUR_KEYS = [*CAR_PARK_KEYS, "run_date", "tick_at"]


class AvailabilityBoard(LiveView):
    """The latest reading per public car park, flagged as stale if it lags the latest overall.

    State is bounded at one row per car park, regardless of how long the stream runs. Names are
    joined at read time, so renaming a car park takes effect immediately.
    """

    streams = ("parking_history",)
    lookups = ("car_parks",)
    upsert = Upsert(keys=CAR_PARK_KEYS, split_by=None, measures={"newest": F.max})
    stale_after_s = clock.HOUR

    def prepare(self, parking_history: DataFrame) -> DataFrame:
        public_df = parking_history.filter(
            readings.is_valid_reading() & (col("car_park") != PRIVATE_LETTER)
        )
        reading = struct("retrieved_at", "occupied", "vacant")
        return public_df.select(*CAR_PARK_KEYS, reading.alias("newest"))

    def read(self) -> DataFrame:
        latest_df = self.state().select(*CAR_PARK_KEYS, "newest.*")
        age_s = clock.to_seconds(latest_retrieved_at(latest_df)) - clock.to_seconds(
            "retrieved_at"
        )
        return with_car_park_names(latest_df, self.tables["car_parks"]).select(
            *CAR_PARK_KEYS,
            "car_park_name",
            "retrieved_at",
            "vacant",
            occupancy_ratio("occupied", "vacant").alias("fill"),
            (age_s > self.stale_after_s).alias("is_stale"),
        )


class HourlyOccupancy(LiveView):
    """Occupied spaces per car park and clock hour, aggregated directly from the raw captures."""

    streams = ("captures",)
    lookups = ("fallback_regions",)
    upsert = Upsert(
        keys=[*CAR_PARK_KEYS, "hour_start", "run_date"],
        split_by="run_date",
        measures={
            "n_rows": F.sum,
            "sum_occupied": F.sum,
            "min_occupied": F.min,
            "max_occupied": F.max,
        },
    )

    def prepare(self, captures: DataFrame) -> DataFrame:
        occupied = col("occupied")
        return (
            parking.snapshots(captures, self.tables["fallback_regions"])
            .filter((col("car_park") != UNKNOWN_LETTER) & occupied.isNotNull())
            .select(
                *CAR_PARK_KEYS,
                clock.truncate_to_period("retrieved_at", clock.HOUR).alias(
                    "hour_start"
                ),
                run_date(),
                lit(1).alias("n_rows"),
                occupied.cast("double").alias("sum_occupied"),
                occupied.alias("min_occupied"),
                occupied.alias("max_occupied"),
            )
        )

    def read(self) -> DataFrame:
        return self.state().select(
            *CAR_PARK_KEYS,
            "hour_start",
            "n_rows",
            (col("sum_occupied") / col("n_rows")).alias("avg_occupied"),
            "min_occupied",
            "max_occupied",
        )


class FullEpisodes(LiveView):
    """Episodes during which a car park stayed full.

    A late row can supersede a reading with the same timestamp, creating or invalidating an episode,
    so every batch is appended to a state table of all readings. Full readings within a half hour
    are too close together to belong to different episodes, so each half hour has at most one
    *span*, and none if it was never full. Each batch recomputes only the spans it can affect, and
    spans are merged into episodes at read time.
    """

    streams = ("parking_history",)
    upsert = LayeredUpsert(
        keys=[*_HALF_HOUR_KEYS, "retrieved_at"],
        split_by="run_date",
        measures={"counts": F.max},
    )
    spans = LayeredUpsert(
        keys=_HALF_HOUR_KEYS, split_by="run_date", measures={"span": F.max}
    )
    ends_after_s = readings.EPISODE_MAX_GAP_S

    def prepare(self, parking_history: DataFrame) -> DataFrame:
        return parking_history.filter(readings.is_valid_reading()).select(
            *CAR_PARK_KEYS,
            run_date(),
            clock.truncate_to_period("retrieved_at", clock.HALF_HOUR).alias("tick_at"),
            "retrieved_at",
            readings.counts().alias("counts"),
        )

    def write_batch(self, batch_df: DataFrame, write_id: WriteId) -> None:
        spans_df = self._changed_spans(batch_df, write_id.number)
        run_concurrently(
            self.spark,
            lambda: self.upsert.add_layer(batch_df, self.state_dir, write_id),
            lambda: self.spans.apply(spans_df, f"{self.view_dir}/spans", write_id),
        )
        # Compaction drops superseded readings, so it must run after their spans are retracted.
        self.upsert.merge_deep_dates(self.spark, self.state_dir)

    def _changed_spans(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the spans where the batch touches a timestamp that has or had a full reading."""
        is_full = (
            occupancy_ratio("counts.occupied", "counts.vacant")
            >= readings.FULL_THRESHOLD
        )
        full_at = when(is_full, col("retrieved_at"))
        span = struct(
            lit(batch_id).cast("bigint").alias("batch_no"),
            F.min(full_at).alias("started_at"),
            F.max(full_at).alias("last_full_at"),
            count(full_at).alias("n_readings"),
            F.min(when(is_full, col("counts.vacant"))).alias("min_vacant"),
        )
        is_new = F.max("is_new").alias("is_new")
        return (
            self._with_stored_neighbours(batch_df)
            .groupBy(*self.upsert.keys)
            .agg(
                F.max("counts").alias("counts"),
                F.max(is_full).alias("ever_full"),
                is_new,
            )
            .filter("ever_full")
            .groupBy(_HALF_HOUR_KEYS)
            .agg(span.alias("span"), is_new)
            .filter("is_new")
        )

    def _with_stored_neighbours(self, batch_df: DataFrame) -> DataFrame:
        """Union the batch, flagged ``is_new``, with the stored rows in the same time range."""
        new_df = batch_df.withColumn("is_new", lit(True))
        if not self.upsert.dates(self.spark, self.state_dir):
            return new_df
        tick_s = clock.to_seconds("tick_at")
        dates, *bounds = batch_df.agg(
            collect_set("run_date"), F.min(tick_s), F.max(tick_s)
        ).first()
        # Literal bounds are pushed down, so the scan can skip files from the day's other batches.
        in_range = col("tick_at").between(
            *(clock.from_seconds(lit(bound or 0)) for bound in bounds)
        )
        stored_df = self.upsert.unmerged(self.spark, self.state_dir, dates).filter(
            in_range
        )
        return new_df.unionByName(stored_df.withColumn("is_new", lit(False)))

    def read(self) -> DataFrame:
        car_park_window = Window.partitionBy(*CAR_PARK_KEYS).orderBy("started_at")
        prev_end = lag("last_full_at").over(car_park_window)
        gap_s = clock.to_seconds("started_at") - clock.to_seconds(prev_end)
        return (
            self.spans.read(self.spark, f"{self.view_dir}/spans")
            .select(*CAR_PARK_KEYS, "span.*")
            .filter(col("n_readings") > 0)
            .withColumn("starts", when(gap_s < self.ends_after_s, 0).otherwise(1))
            .withColumn("episode_no", F.sum("starts").over(car_park_window))
            .groupBy(*CAR_PARK_KEYS, "episode_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("last_full_at").alias("last_full_at"),
                F.sum("n_readings").alias("n_readings"),
                F.min("min_vacant").alias("min_vacant"),
            )
            .drop("episode_no")
        )
