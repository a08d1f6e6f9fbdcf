"""Run the estimators and models on a dataset folder. Side outputs go to the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    audience,
    forecast,
    genre_suggestions,
    rhythm,
    sketches,
    week_profile,
)
from playtally.models.scoring import report_score
from playtally.runtime import checkpoint_to_shared_folder, new_scratch_path
from playtally.sources.dataset import Dataset
from playtally.store.table import publish


def approx_active_games(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active games per genre by day, week and month."""
    dataset = Dataset(spark, folder)
    daily_sketches = sketches.build_daily_activity_sketches(
        dataset.genres, dataset.samples
    )
    return sketches.active_games(
        publish(daily_sketches, new_scratch_path(spark, "activity-sketches"))
    )


def approx_player_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate player count percentiles per genre and hour of day."""
    dataset = Dataset(spark, folder)
    return sketches.compute_player_quantiles(dataset.genres, dataset.samples)


def coverage_adjusted_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekday and hour profile, adjusted for added or removed games and missed polls."""
    return week_profile.fit_adjusted_week_profile(Dataset(spark, folder).samples)


def similar_games_by_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Find five games with a similar hourly activity profile for each game."""
    return rhythm.find_similar_games(Dataset(spark, folder).samples)


def cluster_games_by_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Group games into four clusters by hourly activity profile, a proxy for player region."""
    games, centroids = rhythm.cluster_games(Dataset(spark, folder).samples)
    publish(centroids, new_scratch_path(spark, "cluster-shapes"))
    return games


def forecast_hourly_players(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out the last stored week and return its hourly forecasts with the actual counts."""
    backtest_df = checkpoint_to_shared_folder(
        forecast.backtest(Dataset(spark, folder).samples)
    )
    report_score(forecast.score(backtest_df), new_scratch_path(spark, "forecast-score"))
    return backtest_df.drop("baseline")


def forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly forecasts for the week after the last stored date."""
    return forecast.next_week(Dataset(spark, folder).samples)


def predict_audience_from_details(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each game's audience from its details and return it with the actual audience."""
    dataset = Dataset(spark, folder)
    predictions = checkpoint_to_shared_folder(
        audience.predict_audience(dataset.games, dataset.genres, dataset.samples)
    )
    report_score(audience.score(predictions), new_scratch_path(spark, "audience-score"))
    return predictions


def suggest_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a genre for every game and evaluate the suggestions on labelled games."""
    dataset = Dataset(spark, folder)
    suggestions = checkpoint_to_shared_folder(
        genre_suggestions.suggest_genres(dataset.games, dataset.genres, dataset.samples)
    )
    report_score(
        genre_suggestions.score(suggestions, dataset.genres),
        new_scratch_path(spark, "genre-score"),
    )
    return suggestions
