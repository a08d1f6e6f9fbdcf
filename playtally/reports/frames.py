"""Row-level data for the charts, and the options for the dashboard's filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.ranking import with_row_number
from playtally.reports.rollups import filter_by_games
from playtally.schemas import SAMPLE_KEY


def game_samples(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Return every sample with its game name and weekday, numbered from 0 for Sunday."""
    return samples.join(games, "game_id").select(
        *SAMPLE_KEY,
        "game_name",
        clock.weekday_number("sample_date").alias("weekday_number"),
        clock.weekday_name(clock.weekday_position("sample_date")).alias("weekday_name"),
        "player_count",
    )


def genre_samples(games: DataFrame, genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Join each sample to its game's genre rows, sorted by genre (nulls last), date and hour."""
    joined = filter_by_games(genres, games).join(samples, "game_id")
    # The last sort key lets Spark split one hour of a skewed genre across range partitions.
    return joined.select("genre_id", "genre", *SAMPLE_KEY, "player_count").orderBy(
        F.asc_nulls_last("genre"), "sample_date", "sample_hour", "genre_id"
    )


def filter_options(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the distinct names and genres of sampled games, numbered per kind with nulls last."""
    sampled_games = filter_by_games(games, samples.select("game_id").distinct())
    name_options = sampled_games.select(
        F.lit("name").alias("kind"), F.col("game_name").alias("choice")
    )
    genre_options = filter_by_games(genres, sampled_games).select(
        F.lit("genre").alias("kind"), F.col("genre").alias("choice")
    )
    options = with_row_number(
        name_options.unionByName(genre_options).distinct(),
        ["kind"],
        [F.asc_nulls_last("choice")],
    )
    return options.select("kind", "place", "choice")
