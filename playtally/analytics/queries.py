"""Query entry points that run the analytics on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import genres, prices, rankings, studios, trends
from playtally.sources.dataset import Dataset


def game_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank games by all-time peak players, with their latest count and 24-hour peak."""
    dataset = Dataset(spark, folder)
    return rankings.build_leaderboard(dataset.games, dataset.samples)


def daily_top_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top ten games by peak players, with their previous-day rank."""
    dataset = Dataset(spark, folder)
    return rankings.rank_daily_top_games(dataset.games, dataset.samples)


def top_games_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five games in each genre by total players."""
    dataset = Dataset(spark, folder)
    return rankings.rank_top_games_by_genre(
        dataset.games, dataset.genres, dataset.samples
    )


def audience_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each day's players are in the top games."""
    return rankings.compute_player_concentration(Dataset(spark, folder).samples)


def weekly_game_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute week-over-week growth in each game's average player count."""
    return trends.compute_weekly_growth(Dataset(spark, folder).samples)


def rolling_player_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 24-hour and 7-day rolling averages of each game's hourly player count."""
    return trends.compute_rolling_averages(Dataset(spark, folder).samples)


def game_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each game's daily average player count."""
    return trends.fit_trend_lines(Dataset(spark, folder).samples)


def audience_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Split each day's week-over-week change into game turnover, poll coverage and real change."""
    return trends.decompose_player_change(Dataset(spark, folder).samples)


def launch_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly player retention relative to launch week, by release cohort."""
    dataset = Dataset(spark, folder)
    return trends.compute_cohort_retention(dataset.games, dataset.samples)


def genre_weekday_hour_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate players by genre, weekday and hour, including all subtotals."""
    dataset = Dataset(spark, folder)
    return genres.build_genre_time_cube(dataset.games, dataset.genres, dataset.samples)


def genre_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's daily share of total players."""
    dataset = Dataset(spark, folder)
    return genres.compute_daily_genre_shares(dataset.genres, dataset.samples)


def genre_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap in games and players between pairs of genres."""
    dataset = Dataset(spark, folder)
    return genres.compute_genre_overlap(dataset.genres, dataset.samples)


def frequent_genre_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find genre combinations shared by at least 1% of games."""
    dataset = Dataset(spark, folder)
    return genres.find_frequent_genre_sets(dataset.genres, dataset.samples)


def publisher_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank publishers by total players."""
    dataset = Dataset(spark, folder)
    return studios.rank_publishers(dataset.games, dataset.samples)


def studio_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group developers and publishers connected by shared games, with player totals per group."""
    dataset = Dataset(spark, folder)
    return studios.group_linked_studios(dataset.details, dataset.samples)


def audience_by_price_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean and median audience size by price band and release year."""
    dataset = Dataset(spark, folder)
    return prices.compute_audience_by_price_band(dataset.games, dataset.samples)


def players_by_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each app's average player count at each historical price, to show discount lift."""
    dataset = Dataset(spark, folder)
    return prices.compute_players_by_price(dataset.details, dataset.counts)
