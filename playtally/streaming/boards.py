"""Incrementally updated tables with one row per app or game name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest.responses import (
    FETCH_ORDER,
    validate_counts,
    filter_by_origin,
    get_valid_counts,
)
from playtally.ingest.rows import deduplicate_counts_by_slot
from playtally.operators.shares import with_share
from playtally.reports.charts import totals_by_game_name
from playtally.reports.rollups import daily_totals, filter_by_games
from playtally.schemas import COUNTS_ORIGIN, SAMPLE_SCHEMA, SAMPLE_KEY
from playtally.store import Store
from playtally.store.table import REPLACE, distinct_dates
from playtally.streaming.job import HISTORY, StreamJob


class LiveGameBoard(StreamJob):
    """Tracks each app's latest player count, its peak, and whether its last poll succeeded.

    All three are max aggregates, so duplicates, replays and arrival order do not affect them. Each
    batch appends one row per app in the batch, and reads aggregate again. After ``fold_after``
    batches the table is compacted to one row per app.
    """

    name = "live_game_board"
    rereads_batch = False

    def __init__(self, store: Store, fold_after: int = 24):
        super().__init__(store)
        self.fold_after = fold_after
        self.board = store.table(
            self.name,
            "appid bigint, last_count struct<fetched_at: timestamp, seq: bigint, players: int>, "
            "peak_players int, last_poll struct<fetched_at: timestamp, seq: bigint, ok: boolean>",
            key=["appid"],
        )

    def select(self, responses_df: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        return validate_counts(filter_by_origin(responses_df, COUNTS_ORIGIN)).select(
            "appid",
            F.when(is_valid, F.struct(*FETCH_ORDER, "player_count")).alias(
                "last_count"
            ),
            F.when(is_valid, F.col("player_count")).alias("peak_players"),
            F.struct(*FETCH_ORDER, is_valid).alias("last_poll"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if not self.board.has(label):
            self.board.append(self._maxima(batch_df), label)
        snapshot = self.board.snapshot()
        if (
            sum(version.mode != REPLACE for version in snapshot.versions())
            >= self.fold_after
        ):
            snapshot.replace(
                self._maxima(snapshot.read()), f"{label}-folded", keep_appends=True
            )

    @staticmethod
    def _maxima(df: DataFrame) -> DataFrame:
        metric_cols = ("last_count", "peak_players", "last_poll")
        return df.groupBy("appid").agg(
            *(F.max(name).alias(name) for name in metric_cols)
        )

    def result(self, games_df: DataFrame) -> DataFrame:
        """Return the board with game names joined from ``games_df`` where available."""
        names_df = games_df.select(F.col("game_id").alias("appid"), "game_name")
        return names_df.join(self._maxima(self.board.read()), "appid", "right").select(
            "appid",
            "game_name",
            F.col("last_count.players").alias("current_players"),
            F.col("last_count.fetched_at").alias("counted_at"),
            "peak_players",
            F.col("last_poll.ok").alias("last_poll_ok"),
        )


class GameDailyShare(StreamJob):
    """Incrementally updates the per-game chart from historical samples and incoming counts.

    ``history_df`` is copied and aggregated once, before the first batch. Each batch reads only the
    date partitions it affects. Names come from the store's games table. Every batch changes every
    share, so the report is fully overwritten.
    """

    name = "game_daily_share"

    def __init__(self, store: Store, history_df: DataFrame):
        super().__init__(store)
        self.history = history_df
        self.counted = store.table(
            f"{self.name}_samples", SAMPLE_SCHEMA, key=SAMPLE_KEY, by_date="sample_date"
        )
        self.report = store.table(
            self.name,
            "game_name string, total_players bigint, day_count bigint, "
            "avg_players_per_day double, share double",
            key=["game_name"],
        )

    def prepare(self) -> None:
        if not self.report.versions():
            self.counted.replace(self.history, HISTORY)
            totals_df = totals_by_game_name(self.store.games.read(), self.history)
            self.report.replace(with_share(totals_df, "avg_players_per_day"), HISTORY)

    def select(self, responses_df: DataFrame) -> DataFrame:
        return get_valid_counts(filter_by_origin(responses_df, COUNTS_ORIGIN)).drop(
            "landed_at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        dates = distinct_dates(batch_df, clock.to_utc_date("fetched_at"))
        games_df = self.store.games.read().where(F.col("game_name").isNotNull())
        self.counted.append_new(
            filter_by_games(deduplicate_counts_by_slot(batch_df, ["seq"]), games_df),
            label,
            dates,
        )
        existing_df = self.counted.read(dates, without=label)
        increments_df = self._gains(
            games_df, existing_df, self.counted.written_by(label)
        )
        self.report.merge(increments_df, self._add_up, label)

    @staticmethod
    def _gains(
        games_df: DataFrame, existing_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Sum new players per name and date. ``day_count`` is 1 if the name lacked that date."""
        existing_days_df = (
            existing_df.select("game_id", "sample_date")
            .distinct()
            .withColumn("is_new", F.lit(0))
        )
        daily_df = daily_totals(new_df).withColumn("is_new", F.lit(1))
        joined_df = daily_df.unionByName(
            existing_days_df, allowMissingColumns=True
        ).join(games_df, "game_id")
        increments_df = joined_df.groupBy("game_name", "sample_date").agg(
            F.sum("total_players").alias("total_players"),
            F.min("is_new").alias("day_count"),
        )
        return increments_df.where(F.col("total_players").isNotNull())

    @staticmethod
    def _add_up(partial_totals_df: DataFrame) -> DataFrame:
        totals_df = partial_totals_df.groupBy("game_name").agg(
            F.sum("total_players").alias("total_players"),
            F.sum("day_count").alias("day_count"),
            (F.sum("total_players") / F.sum("day_count")).alias("avg_players_per_day"),
        )
        return with_share(totals_df, "avg_players_per_day")

    def result(self) -> DataFrame:
        return self.report.read()
