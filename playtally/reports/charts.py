"""The four dashboard charts. Samples with no matching row in the games table are excluded."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.numbers import divide_and_round
from playtally.operators.ranking import with_row_number
from playtally.operators.shares import with_share
from playtally.reports.rollups import (
    roll_up_totals,
    daily_totals,
    aggregate_by_game,
    distinct_game_genres,
    filter_by_games,
    aggregate_samples,
)

# The values selected in a dashboard filter. Passing ``None`` instead of a collection selects
# everything, while a ``None`` element selects the rows where the value is null.
Selection = Collection[str | None] | None


def _filter_by_selection(df: DataFrame, column: str, selection: Selection) -> DataFrame:
    if selection is None:
        return df
    is_selected = F.col(column).isin(
        [value for value in selection if value is not None]
    )
    return df.where(
        is_selected | F.col(column).isNull() if None in selection else is_selected
    )


def _average_per_observed_day(daily: DataFrame, group_col: Column | str) -> DataFrame:
    """Divide summed counts by the number of sampled dates, approximating player-hours per day."""
    totals = daily.groupBy(group_col).agg(
        F.sum("total_players").alias("total_players"),
        F.count_distinct("sample_date").alias("day_count"),
    )
    return totals.withColumn(
        "avg_players_per_day", F.col("total_players") / F.col("day_count")
    )


def hourly_profile(
    games: DataFrame, samples: DataFrame, names: Selection = None
) -> DataFrame:
    """Return the mean player count by hour of day across all samples of the selected games."""
    return hourly_profile_from(
        games, aggregate_samples(samples, "game_id", "sample_hour"), names
    )


def hourly_profile_from(
    games: DataFrame, hours: DataFrame, names: Selection = None
) -> DataFrame:
    """Compute ``hourly_profile`` from totals per game and hour, to avoid joining raw samples."""
    by_hour = roll_up_totals(
        filter_by_games(hours, _filter_by_selection(games, "game_name", names)),
        "sample_hour",
    )
    return by_hour.select("sample_hour", "samples", "avg_players").orderBy(
        "sample_hour"
    )


def totals_by_game_name(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Return players per observed day for each game name.

    Games with the same name are aggregated together, and games with a null name are excluded.
    """
    named_games = games.where(F.col("game_name").isNotNull()).select(
        "game_id", "game_name"
    )
    return _average_per_observed_day(
        daily_totals(samples).join(named_games, "game_id"), "game_name"
    )


def game_daily_share(
    games: DataFrame, samples: DataFrame, names: Selection = None
) -> DataFrame:
    """Return ``totals_by_game_name`` for the selected names, with each one's share of their sum."""
    totals = totals_by_game_name(
        _filter_by_selection(games, "game_name", names), samples
    ).withColumn(
        "avg_rounded", divide_and_round("total_players", "day_count", 0).cast("bigint")
    )
    return with_share(totals, "avg_players_per_day").orderBy("game_name")


def weekday_profile(
    games: DataFrame, samples: DataFrame, names: Selection = None
) -> DataFrame:
    """Return players per observed day for each weekday, Monday to Sunday.

    The result always has seven rows, with nulls for weekdays that have no samples.
    """
    weekday_position = clock.weekday_position("sample_date").alias("weekday_position")
    selected_totals = filter_by_games(
        daily_totals(samples), _filter_by_selection(games, "game_name", names)
    )
    weekday_averages = _average_per_observed_day(selected_totals, weekday_position)
    weekdays = games.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("weekday_position"),
        clock.weekday_name(F.col("id").cast("int")).alias("weekday_name"),
    )
    avg_rounded = divide_and_round("total_players", "day_count", 2).cast(
        "decimal(20,2)"
    )
    return (
        weekdays.join(F.broadcast(weekday_averages), "weekday_position", "left")
        .withColumn("avg_rounded", avg_rounded)
        .orderBy("weekday_position")
    )


def genre_players(games: DataFrame, genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Sum player counts per genre. A game's full total counts toward each of its genres."""
    per_game = filter_by_games(aggregate_by_game(samples), games).join(
        distinct_game_genres(genres), "game_id"
    )
    return per_game.groupBy("genre").agg(F.sum("total_players").alias("total_players"))


def genre_totals(
    games: DataFrame, genres: DataFrame, samples: DataFrame, picked: Selection = None
) -> DataFrame:
    """Rank the selected genres by their ``genre_players`` totals, breaking ties by name."""
    totals = genre_players(
        games, _filter_by_selection(genres, "genre", picked), samples
    )
    ranked = with_row_number(totals, [], [F.desc("total_players"), "genre"])
    return ranked.withColumn("place", F.col("place").cast("int")).orderBy("place")


def make_chart_builders(
    games: DataFrame,
    genres: DataFrame,
    days: DataFrame,
    hours: DataFrame,
    selection: Selection = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the four charts, over history that may be partly pre-aggregated.

    ``days`` holds samples, where a single row may represent a game's total for a whole date.
    ``hours`` is the output of ``aggregate_samples`` by game and hour. ``selection`` filters genres
    in the genre chart and game names in the other charts.
    """
    return {
        "hour": partial(hourly_profile_from, games, hours, selection),
        "game": partial(game_daily_share, games, days, selection),
        "weekday": partial(weekday_profile, games, days, selection),
        "genre": partial(genre_totals, games, genres, days, selection),
    }
