"""Idempotent, resumable ingestion of a batch of responses into a store.

Parquet does not enforce unique keys, so only rows with new keys are appended to each table. Tables
are written in the order genres, games, samples. This guarantees that a stored game has all its
genres, and that an interrupted ingest can be completed by rerunning it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.ingest import rows
from playtally.ingest.responses import (
    FETCH_ORDER,
    filter_valid,
    validate_details,
    union_with_origin,
)
from playtally.maintenance.rollup import ROLLED_UP, Rollup
from playtally.runtime import portioned, spread, staging, run_concurrently
from playtally.schemas import COUNTS_ORIGIN
from playtally.store import Store
from playtally.store.table import new_label


@dataclass(frozen=True)
class BatchOrdering:
    """The order in which the responses in a batch are applied.

    ``turn`` assigns each response to a processing step. Within a step, all details are applied
    before any counts. ``order`` lists the sort columns used to pick the first response per game
    or slot.
    """

    turn: Callable[[], Column]
    order: tuple[str, ...]


# Process the whole batch in one step, so a count may precede the details of its game.
SINGLE_STEP_ORDERING = BatchOrdering(lambda: F.lit(0).cast("bigint"), FETCH_ORDER)
# Simulate a run at the top of every hour over the responses that had landed by then.
HOURLY_ORDERING = BatchOrdering(
    lambda: clock.ceil_epoch_hour("landed_at"), ("turn", *FETCH_ORDER)
)
# Simulate ingesting each response as soon as it landed.
ARRIVAL_ORDERING = BatchOrdering(lambda: F.unix_micros("landed_at"), ("turn", "seq"))


@dataclass(frozen=True)
class Batch:
    """Candidate rows derived from a batch of responses. Only rows with new keys are written."""

    games: DataFrame
    genres: DataFrame
    samples: DataFrame
    # Responses from both services, each with its reject ``reason`` (null if valid).
    responses: DataFrame
    # Date partitions that the batch can affect. No other partitions are read.
    dates: set[date]
    # Number of responses, including duplicates.
    size: int

    def without_closed_dates(self, store: Store) -> "Batch":
        """Reject counts for dates that ``store`` has already rolled up, to avoid double counting."""
        closed_dates = Rollup(store).closed(self.dates)
        if not closed_dates:
            return self
        sample_date = clock.date_of(
            clock.to_local_epoch_hour("fetched_at", store.clock())
        )
        late_reason = F.when(
            (F.col("origin") == COUNTS_ORIGIN) & sample_date.isin(closed_dates),
            ROLLED_UP,
        )
        return replace(
            self,
            samples=self.samples.where(~F.col("sample_date").isin(closed_dates)),
            responses=self.responses.withColumn(
                "reason", F.coalesce("reason", late_reason)
            ),
        )

    def write_samples(self, store: Store, label: str) -> None:
        store.samples.append_new(self.samples, label, self.dates)

    def write_rejects(self, store: Store, label: str) -> None:
        responses = portioned(self.responses, *store.rejects.key, size=self.size)
        store.rejects.append_new(rows.rejected(responses), label, self.dates)

    def write(self, store: Store, label: str) -> None:
        """Write all tables. Only the quarantine, which nothing depends on, is written concurrently."""

        def write_tables() -> None:
            if not self.games.isEmpty():
                store.genres.append_new(self.genres, label)
                store.games.append_new(self.games, label)
            self.write_samples(store, label)

        run_concurrently(
            store.spark, write_tables, lambda: self.write_rejects(store, label)
        )


@contextmanager
def checked_batch(
    games: DataFrame,
    details: DataFrame,
    counts: DataFrame,
    sequencing: BatchOrdering = SINGLE_STEP_ORDERING,
    zone: str = "UTC",
) -> Iterator[Batch]:
    """Validate responses against the stored ``games``. Use the batch only inside the ``with`` block.

    Each input is read and parsed once, then staged with nearly all bodies dropped except those of
    rejected responses. Every output table is derived from the staged data.
    """
    spark = games.sparkSession
    order_by = sequencing.order
    details, counts = (
        df.withColumn("turn", sequencing.turn()) for df in (details, counts)
    )
    with staging(spark) as stage:

        def prepare_games() -> tuple[DataFrame, DataFrame]:
            body_if_rejected = F.when(F.col("reason").isNotNull(), F.col("body"))
            validated = stage(
                validate_details(details).withColumn("body", body_if_rejected)
            )
            return validated, stage(
                rows.find_new_games(filter_valid(validated), games, order_by)
            )

        (validated_details, new_games), compact_counts = run_concurrently(
            spark,
            prepare_games,
            lambda: stage(rows.validate_and_compact_counts(spread(counts, "seq"))),
        )
        unmatched_apps, (dates, num_responses) = run_concurrently(
            spark,
            lambda: stage(rows.find_unmatched_apps(compact_counts, games, new_games)),
            lambda: _get_dates_and_count(
                union_with_origin(validated_details, compact_counts), zone
            ),
        )
        validated_counts = rows.reject_unknown_game_counts(
            compact_counts, unmatched_apps
        )
        yield Batch(
            games=new_games,
            genres=rows.deduplicate_genres(new_games, order_by),
            samples=rows.deduplicate_counts_by_slot(
                filter_valid(validated_counts), order_by, zone, num_responses
            ),
            responses=union_with_origin(validated_details, validated_counts),
            dates=dates,
            size=num_responses,
        )


def _get_dates_and_count(responses: DataFrame, zone: str) -> tuple[set[date], int]:
    """Return the distinct partition dates and the row count of ``responses``.

    Samples are partitioned by their local date in ``zone``, and rejects by their UTC date.
    """
    date_cols = [
        clock.date_of(clock.to_local_epoch_hour("fetched_at", tz))
        for tz in (zone, "UTC")
    ]
    date_counts = responses.groupBy(*date_cols).count().collect()
    return {day for *dates, _ in date_counts for day in dates}, sum(
        count for *_, count in date_counts
    )


def ingest(
    store: Store,
    details: DataFrame,
    counts: DataFrame,
    sequencing: BatchOrdering = SINGLE_STEP_ORDERING,
    zone: str | None = None,
    label: str | None = None,
) -> str:
    """Append new games, genres and samples to ``store`` and quarantine invalid responses.

    Samples are keyed by request date and hour in the store's time zone (``Store.clock``), which must
    match ``zone`` if given. Returns the write label; pass it to ``Table.written_by`` to read the
    written rows. With a multi-step ordering, a retry must reuse the same ``label``, or games written
    by the first attempt would be treated as pre-existing.
    """
    label = label or new_label()
    games = store.games.read(without=label)
    with checked_batch(games, details, counts, sequencing, store.clock(zone)) as batch:
        batch.without_closed_dates(store).write(store, label)
    return label
