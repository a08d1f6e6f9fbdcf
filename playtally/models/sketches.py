"""Approximate metrics from fixed-size sketches, where exact results would need every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.reports.rollups import collect_genres_per_game

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most about 2 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _explode_by_genre(df: DataFrame, genres: DataFrame) -> DataFrame:
    return df.join(collect_genres_per_game(genres), "game_id").withColumn(
        "genre", F.explode("genres")
    )


def build_daily_activity_sketches(genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the games with at least one player, per genre and date."""
    active_df = (
        samples.where(F.col("player_count") > 0)
        .select("game_id", "sample_date")
        .distinct()
    )
    sketch = F.hll_sketch_agg("game_id", HLL_LOG_REGISTERS).alias("sketch")
    return (
        _explode_by_genre(active_df, genres).groupBy("genre", "sample_date").agg(sketch)
    )


def active_games(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct active games per genre by day, week and month."""
    period_starts = {
        "day": F.col("sample_date"),
        "week": F.trunc("sample_date", "week"),
        "month": F.trunc("sample_date", "month"),
    }
    periods = daily_sketches.withColumns(period_starts).unpivot(
        ["genre", "sketch"], list(period_starts), "grain", "period_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_games")
    return periods.groupBy("genre", "grain", "period_start").agg(estimate)


def compute_player_quantiles(genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the exact sample count and maximum, and approximate quantiles, per genre and hour."""
    estimates = F.percentile_approx(
        "player_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = _explode_by_genre(samples, genres).groupBy("genre", "sample_hour")
    return grouped.agg(
        F.count("*").alias("samples"),
        F.max("player_count").alias("max_players"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
