"""Reload dates of the sample table and incrementally maintain its daily summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally import folders
from playtally.functions.numbers import earliest_peak_hour
from playtally.ingest.responses import get_valid_counts
from playtally.ingest.rows import deduplicate_counts_by_slot
from playtally.maintenance.rollup import Rollup
from playtally.reports.rollups import daily_totals, filter_by_games
from playtally.store import Store
from playtally.store.table import APPEND, REPLACE, Version, new_label


def build_samples(
    responses: DataFrame, games: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return the first valid count in each hourly slot for each game in ``games``."""
    deduplicated = deduplicate_counts_by_slot(
        get_valid_counts(responses), zone=zone, size=responses.count()
    )
    return filter_by_games(deduplicated, games)


def compute_daily_totals(samples: DataFrame) -> DataFrame:
    """Return the number of ``samples``, distinct ``games`` and ``total_players`` per date."""
    per_date = daily_totals(samples).groupBy("sample_date")
    return per_date.agg(
        F.sum("samples").alias("samples"),
        F.count("*").alias("games"),
        F.sum("total_players").alias("total_players"),
    )


def reload_dates(
    store: Store, responses: DataFrame, zone: str | None = None
) -> DataFrame:
    """Overwrite each date covered by the count ``responses`` with samples built only from them.

    Files for other dates are left untouched, and rolled-up dates are skipped. Returns a
    before/after comparison for every date that has samples.
    """
    table = store.samples.snapshot()
    label = new_label()
    before_df, rollup = table.read(), Rollup(store)
    rebuilt_df = build_samples(responses, store.games.read(), store.clock(zone))
    closed_dates = rollup.closed(rollup.days.dates())
    table.replace_dates(
        rebuilt_df.where(~F.col("sample_date").isin(closed_dates)), label
    )
    replaced_dates = store.samples.dates(
        [v for v in store.samples.begun() if v.label == label]
    )
    rows_before = before_df.groupBy("sample_date").agg(
        F.count("*").alias("rows_before")
    )
    comparison = compute_daily_totals(store.samples.read()).join(
        rows_before, "sample_date", "left"
    )
    return comparison.select(
        "sample_date",
        F.col("sample_date").isin(replaced_dates).alias("replaced"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.col("samples").alias("rows_after"),
        F.col("games").alias("games_after"),
        F.col("total_players").alias("players_after"),
    )


class DailySummary:
    """Summary per game and date: sample count, total players, peak and earliest peak hour."""

    def __init__(self, store: Store):
        self.samples = store.samples
        self.table = store.table(
            "daily_game_summary",
            "game_id bigint, sample_date date, samples bigint, total_players bigint, "
            "peak_players int, peak_hour int",
            key=["game_id", "sample_date"],
            by_date="sample_date",
        )

    def refresh(self) -> DataFrame:
        """Apply the sample table's changes since the last refresh and return the summary.

        Each refresh stores the latest sample version it saw in its label as a high-water mark and
        records the versions still in progress, so every sample is counted exactly once. Appended
        samples are merged into the affected dates, and replaced dates are recomputed.
        """
        summary = self.table.snapshot()
        started = self.samples.begun()
        unprocessed = self._uncovered(started, summary.versions())
        pending = self.samples.versions(unprocessed)
        if not pending:
            return summary.read()
        label = f"{started[-1].number}-{new_label()}"
        in_progress = {*unprocessed} - {*pending}
        for version in in_progress:
            folders.write_text(
                summary.spark, f"{self._awaited_by(label)}/{version.folder}"
            )

        def read_committed() -> DataFrame:
            return self.samples.written_in([v for v in started if v not in in_progress])

        if any(version.mode == REPLACE for version in pending):
            summary.replace(self._add_up(self._as_parts(read_committed())), label)
            return self.table.read()
        affected_dates = self.samples.dates(pending)
        changes_df = self.samples.written_in(pending)
        replaced_dates = self.samples.dates([v for v in pending if v.mode != APPEND])
        if replaced_dates:
            # Reread replaced dates in full, since they also retain concurrently appended rows.
            is_replaced = F.col("sample_date").isin(replaced_dates)
            changes_df = changes_df.where(~is_replaced).union(
                read_committed().where(is_replaced)
            )
        partial_aggs = summary.read(affected_dates - replaced_dates).unionByName(
            self._as_parts(changes_df)
        )
        summary.replace_dates(self._add_up(partial_aggs), label, affected_dates)
        return self.table.read()

    def _uncovered(
        self, started: list[Version], refreshes: list[Version]
    ) -> list[Version]:
        """Return the sample versions that were in progress or not started at the last refresh."""
        if not refreshes:
            return started
        label = refreshes[-1].label
        high_water_mark = int(label.partition("-")[0])
        markers = folders.matching(self.table.spark, f"{self._awaited_by(label)}/*")
        in_progress = set(map(Version.of, markers))
        return [v for v in started if v.number > high_water_mark or v in in_progress]

    def _awaited_by(self, label: str) -> str:
        return f"{self.table.path}/awaited/{label}"

    @staticmethod
    def _as_parts(samples: DataFrame) -> DataFrame:
        """Convert each sample to a partial aggregate with the summary's columns."""
        return samples.select(
            "game_id",
            "sample_date",
            F.lit(1).alias("samples"),
            F.col("player_count").alias("total_players"),
            F.col("player_count").alias("peak_players"),
            F.col("sample_hour").alias("peak_hour"),
        )

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("game_id", "sample_date").agg(
            F.sum("samples").alias("samples"),
            F.sum("total_players").alias("total_players"),
            F.max("peak_players").alias("peak_players"),
            earliest_peak_hour(F.col("peak_hour"), F.col("peak_players")).alias(
                "peak_hour"
            ),
        )
