"""Analytics on the relationship between price and player counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.catalogue import price_band
from playtally.ingest.responses import get_valid_counts, get_valid_details
from playtally.ingest.rows import deduplicate_counts_by_slot
from playtally.operators.joins import as_of_join
from playtally.operators.picking import last_per_group
from playtally.operators.ranking import with_median_flag
from playtally.reports.rollups import aggregate_by_game, aggregate_samples


def compute_audience_by_price_band(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the mean and median of per-game average players by price band and release year."""
    group_cols = ["price_band", "release_year"]
    audiences = games.join(aggregate_by_game(samples), "game_id", "left").select(
        price_band(F.col("price")).alias("price_band"),
        F.year("release_date").alias("release_year"),
        F.col("avg_players").alias("audience"),
        "game_id",
    )
    return (
        with_median_flag(audiences, group_cols, "audience", tie_break="game_id")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("games"),
            F.count("audience").alias("sampled_games"),
            F.avg("audience").alias("mean_audience"),
            F.avg(F.when(F.col("is_middle"), F.col("audience"))).alias(
                "median_audience"
            ),
        )
    )


def compute_players_by_price(details: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each app's average hourly player count by the price in effect at sample time.

    ``lift`` is the ratio of that average to the average at the app's highest price.
    """
    price_history = last_per_group(
        get_valid_details(details), ["appid", "fetched_at"], ["seq"]
    )
    samples = deduplicate_counts_by_slot(get_valid_counts(counts), size=counts.count())
    samples = samples.withColumnRenamed("game_id", "appid")
    samples_with_price = as_of_join(
        samples.select("appid", "fetched_at", "player_count"),
        price_history.select("appid", "fetched_at", "price"),
        key=["appid"],
        time="fetched_at",
    )
    full_price_avg = F.max_by("avg_players", "price").over(Window.partitionBy("appid"))
    lift = F.try_divide("avg_players", full_price_avg).alias("lift")
    per_price = aggregate_samples(samples_with_price, "appid", "price")
    return per_price.select("appid", "price", "samples", "avg_players", lift)
