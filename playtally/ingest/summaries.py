"""Summaries of a store's contents after ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.reports.rollups import aggregate_by_game


def summarize_game_totals(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return every game with its genre count, sample count and total players, defaulting to 0."""
    genre_counts = genres.groupBy("game_id").agg(F.count("*").alias("genre_count"))
    sample_counts = aggregate_by_game(samples).select(
        "game_id", F.col("samples").alias("sample_count"), "total_players"
    )
    return (
        games.join(genre_counts, "game_id", "left")
        .join(sample_counts, "game_id", "left")
        .fillna(0, ["genre_count", "sample_count", "total_players"])
    )


def summarize_game_details(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return every game with its ``genres`` sorted by key, and its sample totals and time range."""
    sorted_genres = F.sort_array(F.collect_list(F.struct("genre_id", "genre")))
    genre_lists = genres.groupBy("game_id").agg(sorted_genres["genre"].alias("genres"))
    sample_stats = samples.groupBy("game_id").agg(
        F.count("*").alias("sample_count"),
        F.sum("player_count").alias("total_players"),
        clock.epoch_hour_to_timestamp(F.min(clock.slot_to_epoch_hour())).alias(
            "first_sample_at"
        ),
        clock.epoch_hour_to_timestamp(F.max(clock.slot_to_epoch_hour())).alias(
            "last_sample_at"
        ),
    )
    joined = games.join(genre_lists, "game_id", "left").join(
        sample_stats, "game_id", "left"
    )
    filled = joined.withColumn("genres", F.coalesce("genres", F.array()))
    return filled.fillna(0, ["sample_count", "total_players"])


def count_added_rows_by_game(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Given the rows added to each table, count them and sum their player counts per game."""
    added_rows = (
        games.select("game_id", F.lit(1).alias("game"))
        .unionByName(genres.select("game_id", "genre_id"), allowMissingColumns=True)
        .unionByName(
            samples.select("game_id", "player_count"), allowMissingColumns=True
        )
    )
    return added_rows.groupBy("game_id").agg(
        F.count("game").alias("games_added"),
        F.count("genre_id").alias("genres_added"),
        F.count("player_count").alias("samples_added"),
        F.coalesce(F.sum("player_count"), F.lit(0)).alias("players_added"),
    )


def join_game_names(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each sample to its game name."""
    return samples.join(games.select("game_id", "game_name"), "game_id")
