"""Dashboard report queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.reports import charts, frames, selections
from playtally.sources.dataset import Dataset


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean player count by hour of day."""
    data = Dataset(spark, folder)
    return charts.hourly_profile(data.games, data.samples)


def game_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return players per observed day and share of the total for each game name."""
    data = Dataset(spark, folder)
    return charts.game_daily_share(data.games, data.samples)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return players per observed day for each weekday, Monday to Sunday."""
    data = Dataset(spark, folder)
    return charts.weekday_profile(data.games, data.samples)


def genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by their all-time total player count."""
    data = Dataset(spark, folder)
    return charts.genre_totals(data.games, data.genres, data.samples)


def hourly_profile_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hour-of-day chart for every saved selection of names."""
    data = Dataset(spark, folder)
    return selections.hourly_profiles(data.selections, data.games, data.samples)


def game_daily_share_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-game chart for every saved list of names."""
    data = Dataset(spark, folder)
    return selections.game_daily_shares(data.selections, data.games, data.samples)


def genre_totals_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the genre ranking for every saved selection of genres."""
    data = Dataset(spark, folder)
    return selections.genre_rankings(
        data.selections, data.games, data.genres, data.samples
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names and genres available in the dashboard's filters."""
    data = Dataset(spark, folder)
    return frames.filter_options(data.games, data.genres, data.samples)


def game_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sample with its game name and weekday."""
    data = Dataset(spark, folder)
    return frames.game_samples(data.games, data.samples)


def genre_samples_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sample once per genre of its game, sorted by genre and time."""
    data = Dataset(spark, folder)
    return frames.genre_samples(data.games, data.genres, data.samples)
