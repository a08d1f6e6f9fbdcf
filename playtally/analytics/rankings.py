"""Game rankings and player concentration metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.numbers import earliest_peak_hour
from playtally.operators.picking import top_n_per_group
from playtally.operators.ranking import with_global_rank
from playtally.operators.running import sum_before, with_running_metrics
from playtally.reports.rollups import (
    daily_totals,
    aggregate_by_game,
    distinct_game_genres,
    filter_by_games,
)
from playtally.runtime import checkpoint_to_shared_folder


def _select_game_names(games: DataFrame) -> DataFrame:
    return games.select("game_id", "game_name")


def build_leaderboard(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Rank all sampled games by all-time peak player count. Ties share a rank.

    ``peak_24h`` covers the last 24 hours of the whole table, so it is null for games with no
    samples in that window.
    """
    hour = clock.slot_to_epoch_hour()
    player_count = F.col("player_count")
    is_recent = hour > samples.select(F.max(hour)).scalar() - clock.HOURS_PER_DAY
    per_game = samples.withColumn("is_recent", is_recent).groupBy("game_id")
    game_stats = per_game.agg(
        F.max_by(player_count, hour).alias("latest_players"),
        F.max(F.when(F.col("is_recent"), player_count)).alias("peak_24h"),
        F.max(player_count).alias("peak_players"),
        clock.date_of(earliest_peak_hour(hour, player_count)).alias("peak_date"),
        clock.hour_of_day(earliest_peak_hour(hour, player_count)).alias("peak_hour"),
    )
    return with_global_rank(
        _select_game_names(games).join(game_stats, "game_id"), "peak_players"
    )


def rank_daily_top_games(
    games: DataFrame, samples: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` games per date by peak players, with their previous-day rank.

    The previous rank may fall outside the top ``size``. To avoid a full sort per day, it is
    computed only for the top games, by counting the games that ranked ahead of them.
    """
    peaks = checkpoint_to_shared_folder(
        filter_by_games(daily_totals(samples), games).select(
            "sample_date", "game_id", "peak_players"
        )
    )
    # Everything derived from ``top_games`` has at most ``size`` rows per date, so it is broadcast.
    top_games = checkpoint_to_shared_folder(
        top_n_per_group(
            peaks, ["sample_date"], [F.desc("peak_players"), "game_id"], size
        )
    )
    previous_day_keys = top_games.select(
        F.date_sub("sample_date", 1).alias("sample_date"), "game_id"
    )
    previous_peaks = peaks.join(
        F.broadcast(previous_day_keys), ["sample_date", "game_id"], "left_semi"
    )

    other_peaks = peaks.toDF("sample_date", "rival_id", "rival_peak")
    ranks_at_or_above = (F.col("rival_peak") > F.col("peak_players")) | (
        (F.col("rival_peak") == F.col("peak_players"))
        & (F.col("rival_id") <= F.col("game_id"))
    )
    previous_ranks = (
        other_peaks.join(F.broadcast(previous_peaks), "sample_date")
        .where(ranks_at_or_above)
        .groupBy(F.date_add("sample_date", 1).alias("sample_date"), "game_id")
        .agg(F.count("*").alias("previous_place"))
    )
    ranked = top_games.join(
        F.broadcast(previous_ranks), ["sample_date", "game_id"], "left"
    )
    return games.join(F.broadcast(ranked), "game_id").select(
        "sample_date", "place", "game_id", "game_name", "peak_players", "previous_place"
    )


def rank_top_games_by_genre(
    games: DataFrame, genres: DataFrame, samples: DataFrame, size: int = 5
) -> DataFrame:
    """Return the top ``size`` games per genre by total players, with their share of the genre."""
    game_totals = (
        aggregate_by_game(samples)
        .select("game_id", "total_players")
        .join(_select_game_names(games), "game_id")
    )
    games_with_genre = game_totals.join(distinct_game_genres(genres), "game_id")
    genre_totals = games_with_genre.groupBy("genre").agg(
        F.sum("total_players").alias("genre_players")
    )
    top_games = top_n_per_group(
        games_with_genre, ["genre"], [F.desc("total_players"), "game_id"], size
    )
    share = F.try_divide("total_players", "genre_players").alias("genre_share")
    return top_games.join(genre_totals, "genre").select(
        "genre", "place", "game_id", "game_name", "total_players", share
    )


def compute_player_concentration(samples: DataFrame) -> DataFrame:
    """Compute the daily top-ten share, games needed for 90% of players, and Gini coefficient.

    Games with equal player totals form one tier, which reduces the long tail to a few rows.
    """
    weight = F.col("weight")
    tier_size = F.col("count")
    weights = daily_totals(samples).select(
        "sample_date", F.col("total_players").alias("weight")
    )
    tiers = with_running_metrics(
        weights.where(weight > 0).groupBy("sample_date", "weight").count(),
        ["sample_date"],
        [weight.desc()],
        games_ahead=sum_before(tier_size),
        players_ahead=sum_before(tier_size * weight),
    )
    per_date = tiers.groupBy("sample_date").agg(
        F.sum(tier_size).alias("games"),
        F.sum(tier_size * weight).alias("total_players"),
    )
    game_count = F.col("games")
    total = F.col("total_players")
    games_ahead = F.col("games_ahead")

    def clamp_to_tier_size(num_games: Column) -> Column:
        return F.greatest(F.lit(0), F.least(num_games, tier_size))

    target_players = total - F.expr("total_players div 10")
    remaining_players = target_players - F.col("players_ahead")
    games_needed = F.call_function("div", remaining_players + weight - 1, weight)
    gini_terms = (
        weight.cast("decimal(19,0)")
        * tier_size
        * (game_count - 2 * games_ahead - tier_size)
    )
    return (
        tiers.join(F.broadcast(per_date), "sample_date")
        .groupBy("sample_date", game_count, total)
        .agg(
            (F.sum(weight * clamp_to_tier_size(10 - games_ahead)) / total).alias(
                "top_ten_share"
            ),
            F.sum(clamp_to_tier_size(games_needed)).alias("games_for_90_percent"),
            (F.sum(gini_terms).cast("double") / game_count / total).alias("gini"),
        )
    )
