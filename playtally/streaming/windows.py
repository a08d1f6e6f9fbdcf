"""Streaming aggregations over time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest.responses import (
    FETCH_ORDER,
    filter_valid,
    validate_counts,
    filter_by_origin,
    get_valid_counts,
)
from playtally.ingest.rows import deduplicate_counts_by_slot, assign_slots
from playtally.operators.picking import first_per_group
from playtally.reports.rollups import (
    roll_up_totals,
    distinct_game_genres,
    aggregate_samples,
)
from playtally.runtime import run_concurrently
from playtally.schemas import COUNTS_ORIGIN, RESPONSE_SCHEMA, SAMPLE_SCHEMA, SAMPLE_KEY
from playtally.store import Store
from playtally.store.table import distinct_dates
from playtally.streaming.job import StreamJob


class FirstSamplePerHour(StreamJob):
    """Track the earliest valid count per app and UTC hour, including late-arriving data.

    The table is append-only: a batch writes a count only if its hourly slot is new or it precedes
    the stored row. ``result`` deduplicates on read, keeping the earliest row per slot.
    """

    name = "first_sample_per_hour"

    def __init__(self, store: Store):
        super().__init__(store)
        self.firsts = store.table(
            self.name,
            f"{SAMPLE_SCHEMA}, fetched_at timestamp, seq bigint",
            key=SAMPLE_KEY,
            by_date="sample_date",
        )

    def select(self, responses: DataFrame) -> DataFrame:
        return get_valid_counts(filter_by_origin(responses, COUNTS_ORIGIN)).drop(
            "landed_at"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        counts_df = assign_slots(batch)
        dates = distinct_dates(counts_df, "sample_date")
        existing_df = self.firsts.read(dates).withColumn("is_new", F.lit(False))
        candidates_df = existing_df.unionByName(
            counts_df.withColumn("is_new", F.lit(True))
        )
        earliest_df = first_per_group(
            candidates_df, SAMPLE_KEY, [*FETCH_ORDER, "is_new"]
        )
        self.firsts.append(earliest_df.where("is_new"), label, dates=dates)

    def result(self) -> DataFrame:
        return first_per_group(self.firsts.read(), SAMPLE_KEY, FETCH_ORDER).select(
            F.col("game_id").alias("appid"),
            clock.epoch_hour_to_timestamp(clock.slot_to_epoch_hour()).alias(
                "window_start"
            ),
            "seq",
            "player_count",
        )


class GenreHourlyTotals(StreamJob):
    """Aggregate players per genre and UTC hour, using each app's first sample to arrive for that hour.

    Genres are reloaded from the store for every batch, so new games are included once ingested.
    """

    name = "genre_hourly_totals"

    def __init__(self, store: Store):
        super().__init__(store)
        self.counted = store.table(
            f"{self.name}_samples", SAMPLE_SCHEMA, key=SAMPLE_KEY, by_date="sample_date"
        )
        self.totals = store.table(
            self.name,
            "genre string, sample_date date, sample_hour int, games bigint, total_players bigint",
            key=["genre", "sample_date", "sample_hour"],
            by_date="sample_date",
        )

    def select(self, responses: DataFrame) -> DataFrame:
        return get_valid_counts(filter_by_origin(responses, COUNTS_ORIGIN)).drop(
            "landed_at"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        dates = distinct_dates(batch, clock.to_utc_date("fetched_at"))
        self.counted.append_new(
            deduplicate_counts_by_slot(batch, ["seq"]), label, dates
        )
        genres_df = distinct_game_genres(self.store.genres.read())
        new_samples_df = self.counted.written_by(label).join(genres_df, "game_id")
        partials_df = new_samples_df.withColumns(
            {"games": F.lit(1), "total_players": F.col("player_count")}
        )
        self.totals.merge(partials_df, self._add_up, label, dates)

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(self.totals.key).agg(
            F.sum("games").alias("games"), F.sum("total_players").alias("total_players")
        )

    def result(self) -> DataFrame:
        window_start = clock.epoch_hour_to_timestamp(clock.slot_to_epoch_hour()).alias(
            "window_start"
        )
        return self.totals.read().select(
            "genre", window_start, "games", "total_players"
        )


class SlidingDayAverage(StreamJob):
    """Track each app's average and peak players over 24-hour windows that slide every six hours.

    Responses that landed more than ``max_delay_hours`` after their request go to ``too_late``.
    """

    name = "sliding_day_average"

    def __init__(self, store: Store, max_delay_hours: int = 24):
        super().__init__(store)
        self.max_delay = max_delay_hours * clock.MICROS_PER_HOUR
        self.too_late = store.table(
            f"{self.name}_too_late",
            f"{RESPONSE_SCHEMA}, landed_on date",
            key=["seq"],
            by_date="landed_on",
        )
        self.counted = store.table(
            f"{self.name}_polls",
            "seq bigint, appid bigint, fetched_at timestamp, player_count int, landed_on date",
            key=["seq"],
            by_date="landed_on",
        )
        self.windows = store.table(
            self.name,
            "appid bigint, window_start timestamp, samples bigint, total_players bigint, "
            "avg_players double, peak_players int, start_date date",
            key=["appid", "window_start"],
            by_date="start_date",
        )

    def select(self, responses: DataFrame) -> DataFrame:
        is_late = clock.micros_between("fetched_at", "landed_at") > self.max_delay
        return validate_counts(filter_by_origin(responses, COUNTS_ORIGIN)).withColumns(
            {
                "is_late": is_late,
                "body": F.when(is_late, F.col("body")),
                "landed_on": clock.to_utc_date("landed_at"),
            }
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        dates = distinct_dates(batch, "landed_on")
        late_df = batch.where("is_late").distinct()
        on_time_df = filter_valid(batch.where(~F.col("is_late"))).select(
            self.counted.schema.names
        )
        run_concurrently(
            self.store.spark,
            lambda: self.too_late.append_new(late_df, label, dates),
            lambda: self.counted.append_new(on_time_df.distinct(), label, dates),
        )
        polls_df = self.counted.written_by(label)
        # Every window containing a poll starts on its fetch date or the previous day.
        fetch_dates = distinct_dates(polls_df, clock.to_utc_date("fetched_at"))
        start_dates = {
            day - timedelta(days=offset) for day in fetch_dates for offset in (0, 1)
        }
        self.windows.merge(self._by_window(polls_df), self._add_up, label, start_dates)

    @staticmethod
    def _by_window(polls_df: DataFrame) -> DataFrame:
        """Pre-aggregate polls into six-hour buckets, then expand each bucket into its four sliding windows."""
        bucketed_df = polls_df.withColumn(
            "step", F.window("fetched_at", "6 hours").start
        )
        bucket_totals_df = aggregate_samples(bucketed_df, "appid", "step")
        partials_df = bucket_totals_df.withColumn(
            "window_start", F.window("step", "24 hours", "6 hours").start
        )
        return partials_df.withColumn("start_date", clock.to_utc_date("window_start"))

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        return roll_up_totals(partials_df, "appid", "window_start", "start_date")

    def result(self) -> DataFrame:
        windows_df = self.windows.read().withColumnRenamed("samples", "polls")
        return windows_df.drop("total_players", "start_date")
