"""Pre-aggregations that reports apply to the samples before joining other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_samples(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``samples``, ``total_players``, ``peak_players`` and ``avg_players`` per group."""
    return samples.groupBy(*group_cols).agg(
        F.count("*").alias("samples"),
        F.sum("player_count").alias("total_players"),
        F.max("player_count").alias("peak_players"),
        (F.sum("player_count") / F.count("*")).alias("avg_players"),
    )


def roll_up_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up the output of ``aggregate_samples`` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        F.sum("samples").alias("samples"),
        F.sum("total_players").alias("total_players"),
        F.max("peak_players").alias("peak_players"),
        (F.sum("total_players") / F.sum("samples")).alias("avg_players"),
    )


def aggregate_by_game(samples: DataFrame) -> DataFrame:
    """Aggregate samples by game."""
    return aggregate_samples(samples, "game_id")


def daily_totals(samples: DataFrame) -> DataFrame:
    """Aggregate samples by game and date."""
    return aggregate_samples(samples, "game_id", "sample_date")


def filter_by_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the rows whose ``game_id`` exists in ``games``."""
    return df.join(games, "game_id", "left_semi")


def distinct_game_genres(genres: DataFrame) -> DataFrame:
    """Return the distinct (``game_id``, ``genre``) pairs, excluding null genres."""
    return (
        genres.where(F.col("genre").isNotNull()).select("game_id", "genre").distinct()
    )


def collect_genres_per_game(genres: DataFrame) -> DataFrame:
    """Return a sorted ``genres`` array for each game that has a non-null genre.

    All of a game's genres come from a single response, which bounds the size of the array.
    """
    non_null_genres = genres.where(F.col("genre").isNotNull())
    return non_null_genres.groupBy("game_id").agg(
        F.sort_array(F.collect_set("genre")).alias("genres")
    )
