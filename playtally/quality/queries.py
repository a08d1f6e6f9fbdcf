"""Data quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.quality import constraints, names, polling, series
from playtally.sources.dataset import Dataset


def store_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit key constraints on the store as is and after a simulated unchecked append."""
    data = Dataset(spark, folder)
    tables = data.games, data.genres, data.samples
    stored_audit = constraints.audit_constraints(*tables)
    appended_audit = constraints.audit_unchecked_append(
        *tables, data.details, data.counts
    )
    return stored_audit.select(F.lit("stored").alias("stage"), "*").union(
        appended_audit.select(F.lit("appended"), "*")
    )


def genre_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find (game, genre) pairs whose hash keys collide."""
    data = Dataset(spark, folder)
    return constraints.find_key_collisions(data.genres, data.details)


def lookalike_game_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find games whose names are identical or within an edit distance of two."""
    return names.lookalikes(Dataset(spark, folder).games)


def tracked_app_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which ids were never ingested, are stale, or are stored but no longer tracked."""
    data = Dataset(spark, folder)
    return polling.list_coverage(data.tracked_apps, data.games, data.samples)


def fetch_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed, throttled, redelivered and late requests per service and hour."""
    data = Dataset(spark, folder)
    return polling.fetch_health(data.details, data.counts)


def count_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more consecutive failed count requests per app."""
    return polling.find_failure_streaks(Dataset(spark, folder).counts)


def sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each game's hourly series."""
    return series.find_gaps(Dataset(spark, folder).samples)


def fill_short_sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly series with gaps of up to six hours interpolated."""
    return series.fill_gaps(Dataset(spark, folder).samples)


def player_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes and drops relative to each game's baseline for the same hour of day."""
    return series.detect_anomalies(Dataset(spark, folder).samples)
