"""Roll up old hourly samples into summary tables without changing any of the four charts."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally import folders
from playtally.reports import charts
from playtally.reports.rollups import roll_up_totals, daily_totals, aggregate_samples
from playtally.runtime import empty_dataframe, run_concurrently
from playtally.store import Store, Table
from playtally.store.table import distinct_dates

METRICS_SCHEMA = "samples bigint, total_players bigint, peak_players int"

# Rejection reason for a count whose date has already been rolled up.
ROLLED_UP = "rolled_up"

# The daily and hourly DataFrames passed to ``charts.make_chart_builders``.
History = tuple[DataFrame, DataFrame]


class ReportMismatchError(RuntimeError):
    """Raised, before any samples are deleted, when a rollup would change a chart."""


class Rollup:
    """Manage a store's summaries of old samples, by game and date and by game, month and hour.

    A run writes both summaries and then deletes the source samples, all under one label. Readers
    ignore the run's summaries until the delete commits, so every sample is counted exactly once.
    """

    def __init__(self, store: Store):
        self.store = store
        self.days = store.table(
            "old_sample_days",
            f"game_id bigint, sample_date date, {METRICS_SCHEMA}",
            key=["game_id", "sample_date"],
            by_date="sample_date",
        )
        self.month_hours = store.table(
            "old_sample_hours",
            f"game_id bigint, month date, sample_hour int, {METRICS_SCHEMA}",
            key=["game_id", "month", "sample_hour"],
            by_date="month",
        )

    def run(self, kept_days: int = 14) -> None:
        """Roll up samples older than the ``kept_days`` window ending on the latest sample date.

        The retention window should exceed the maximum delay of a late-arriving response, because
        rolled-up dates are ``closed`` to new samples.
        """
        if self.store.samples.has(label := f"rollup-{len(self._closed_runs())}"):
            self._close(label)
        samples = self.store.samples.snapshot()
        label = self._open_label()
        dates = distinct_dates(samples.files(), samples.by_date)
        expired_dates = {
            day for day in dates if day <= max(dates) - timedelta(days=kept_days)
        }
        if not expired_dates:
            return

        expired_df = samples.read(expired_dates).withColumn(
            "month", F.trunc("sample_date", "month")
        )
        by_month_hour = aggregate_samples(expired_df, *self.month_hours.key)
        months = {day.replace(day=1) for day in expired_dates}
        run_concurrently(
            self.store.spark,
            partial(
                _merge_into_summary,
                self.days,
                daily_totals(expired_df),
                expired_dates,
                label,
            ),
            partial(
                _merge_into_summary, self.month_hours, by_month_hour, months, label
            ),
        )
        self._verify(
            self._with_summaries(samples.read(), without=label),
            self._with_summaries(
                samples.read(set(dates) - expired_dates), without=None
            ),
        )
        empty_df = empty_dataframe(self.store.spark, samples.schema)
        samples.replace_dates(empty_df, label, expired_dates, keep_appends=True)
        self._close(label)

    def closed(self, dates: Collection[date]) -> set[date]:
        """Return the subset of ``dates`` that has been rolled up.

        These dates accept no new samples, because a summary does not record which hourly slots
        were filled.
        """
        days = self.days.snapshot(dates)
        if not days.versions():
            return set()
        label = self._open_label()
        return days.dates([v for v in days.versions() if v.label != label]) & set(dates)

    def hand_over(self, games: DataFrame, archive: "Rollup", label: str) -> None:
        """Move the summaries of ``games`` to ``archive``, skipping rows it already has."""
        open_label = self._open_label()
        for source, target in (
            (self.days, archive.days),
            (self.month_hours, archive.month_hours),
        ):
            table = source.snapshot()
            removed_df = table.read(without=open_label).join(
                games, "game_id", "left_semi"
            )
            if dates := distinct_dates(removed_df, table.by_date):
                target.append(
                    removed_df.subtract(target.read(dates)), label, dates=dates
                )
                retained_df = table.read(dates, without=open_label).join(
                    games, "game_id", "left_anti"
                )
                table.replace_dates(retained_df, label, dates)

    def summaries(self, samples: Table) -> tuple[DataFrame, DataFrame]:
        """Return the ``days`` and ``month_hours`` rows consistent with the ``samples`` snapshot."""
        open_label = self._open_label(samples)
        return self.days.read(without=open_label), self.month_hours.read(
            without=open_label
        )

    def taken_months(self, dates: Collection[date]) -> set[date]:
        """Return the months that conflict with another store's summaries of ``dates``.

        These months already have summaries, or samples on one of ``dates``, so importing into them
        could double count.
        """
        sampled_dates = distinct_dates(self.store.samples.read(dates), "sample_date")
        return {day.replace(day=1) for day in (*sampled_dates, *self.days.dates())}

    def history(self, samples: DataFrame | None = None) -> History:
        """Combine the summaries with ``samples``, which defaults to the store's samples."""
        table = self.store.samples.snapshot()
        samples_df = table.read() if samples is None else samples
        return self._with_summaries(samples_df, self._open_label(table))

    def rows(self) -> DataFrame:
        """Return the union of the remaining samples and both summaries, tagged by ``grain``."""
        samples = self.store.samples.read()
        label = self._open_label()
        players = F.col("player_count")
        metrics = {
            "samples": F.lit(1),
            "total_players": players,
            "peak_players": players,
        }
        days = self.days.read(without=label)
        month_hours = self.month_hours.read(without=label)
        grains = {
            "sample": samples.withColumns(metrics),
            "day": days.withColumn("sample_hour", F.lit(None)),
            "month_hour": month_hours.withColumn("sample_date", F.col("month")),
        }
        period = F.col("sample_date").alias("period_start")
        sample_df, day_df, month_hour_df = (
            df.select(
                F.lit(grain).alias("grain"), "game_id", period, "sample_hour", *metrics
            )
            for grain, df in grains.items()
        )
        return sample_df.union(day_df).union(month_hour_df)

    def _with_summaries(self, samples: DataFrame, without: str | None) -> History:
        days = self.days.read(without=without).withColumnRenamed(
            "total_players", "player_count"
        )
        hours = aggregate_samples(samples, "game_id", "sample_hour")
        return (
            samples.unionByName(days, allowMissingColumns=True),
            hours.unionByName(
                self.month_hours.read(without=without), allowMissingColumns=True
            ),
        )

    def _verify(self, before: History, after: History) -> None:
        catalogue = self.store.games.read(), self.store.genres.read()
        old_charts, new_charts = (
            charts.make_chart_builders(*catalogue, *history)
            for history in (before, after)
        )

        def has_changed(name: str) -> bool:
            # Ignore share: it is derived from the other columns and varies with summation order.
            combined = old_charts[name]().withColumn("side", F.lit(1))
            combined = combined.union(
                new_charts[name]().withColumn("side", F.lit(-1))
            ).drop("share")
            diff = combined.groupBy(combined.drop("side").columns).agg(
                F.sum("side").alias("side")
            )
            return not diff.where(F.col("side") != 0).isEmpty()

        results = run_concurrently(
            self.store.spark, *(partial(has_changed, name) for name in old_charts)
        )
        if changed := [
            name for name, is_changed in zip(old_charts, results) if is_changed
        ]:
            raise ReportMismatchError(f"Rolling up would change the charts {changed}.")

    def _closed_runs(self) -> list[str]:
        return folders.matching(self.store.spark, self.store.path("rollups/rollup-*"))

    def _close(self, label: str) -> None:
        """Write a completion marker outside the tables, since the delete's version may expire."""
        folders.write_text(self.store.spark, self.store.path(f"rollups/{label}"))

    def _open_label(self, samples: Table | None = None) -> str:
        """Return the label of the first run that has not yet deleted its samples."""
        num_closed = len(self._closed_runs())
        return f"rollup-{num_closed + (samples or self.store.samples).has(f'rollup-{num_closed}')}"


def _merge_into_summary(
    summary: Table, totals: DataFrame, dates: set[date], label: str
) -> None:
    """Merge ``totals`` into ``dates``, discarding any interrupted attempt under ``label``."""
    table = summary.snapshot()
    dates = dates | table.dates([v for v in table.begun() if v.label == label])
    partial_aggs = table.read(dates, without=label).unionByName(
        totals, allowMissingColumns=True
    )
    table.replace_dates(roll_up_totals(partial_aggs, *table.key), label, dates)
