"""Archive and delete games that are no longer tracked."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.summaries import summarize_game_totals
from playtally.maintenance.rollup import Rollup
from playtally.reports.rollups import filter_by_games
from playtally.runtime import staging, run_concurrently
from playtally.sources.tracked_list import distinct_ids
from playtally.store import Store, Table
from playtally.store.table import distinct_dates, new_label


def get_removed_games_store(store: Store) -> Store:
    """Return the archive of removed games, a separate store nested inside ``store``."""
    archive = Store(store.spark, store.path("removed"))
    # A genre key freed by a removal may be reused by another game, so add game_id to the key.
    archive.genres.key.append("game_id")
    return archive


def remove_untracked(store: Store, tracked_df: DataFrame) -> None:
    """Move all rows of games that are not listed in ``tracked_df`` to the archive store.

    The archive is written first, skipping rows it already has. Samples, summaries and genres are
    deleted before their games, so an interrupted run leaves no orphaned rows and a rerun completes
    the removal.
    """
    games, genres, samples = map(
        Table.snapshot, (store.games, store.genres, store.samples)
    )
    archive = get_removed_games_store(store)
    label = new_label()
    with staging(store.spark) as stage:
        tracked_ids = distinct_ids(tracked_df).toDF("game_id")
        untracked_df = stage(games.read().join(tracked_ids, "game_id", "left_anti"))
        if untracked_df.isEmpty():
            return
        game_dates = samples.read().select("game_id", "sample_date").distinct()
        dates = distinct_dates(filter_by_games(game_dates, untracked_df), "sample_date")
        affected_df = samples.read(dates)
        run_concurrently(
            store.spark,
            partial(archive.games.append_new, untracked_df, label),
            partial(
                archive.genres.append_new,
                filter_by_games(genres.read(), untracked_df),
                label,
            ),
            partial(
                archive.samples.append_new,
                filter_by_games(affected_df, untracked_df),
                label,
                dates,
            ),
        )
        Rollup(store).hand_over(untracked_df, Rollup(archive), label)
        samples.replace_dates(
            affected_df.join(untracked_df, "game_id", "left_anti"), label, dates
        )
        for table in (genres, games):
            table.replace(
                table.read().join(untracked_df, "game_id", "left_anti"), label
            )


def summarize_removal_status(store: Store) -> DataFrame:
    """Return each game's outcome (``kept`` or ``removed``) and its store and archive totals."""
    archive = get_removed_games_store(store)
    games = store.games.read().withColumn("outcome", F.lit("kept"))
    games = games.union(archive.games.read().withColumn("outcome", F.lit("removed")))
    games = games.select("game_id", "game_name", "outcome")
    for source, suffix in ((store, "left"), (archive, "archived")):
        renames = {
            "genre_count": "genres",
            "sample_count": "samples",
            "total_players": "players",
        }
        games = summarize_game_totals(
            games, source.genres.read(), source.samples.read()
        )
        games = games.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in renames.items()}
        )
    return games
