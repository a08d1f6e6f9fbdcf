"""Developer and publisher analytics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import get_valid_details
from playtally.operators.components import connected_components
from playtally.operators.joins import skew_join
from playtally.reports.rollups import aggregate_by_game
from playtally.runtime import checkpoint_to_shared_folder, portioned


def rank_publishers(games: DataFrame, samples: DataFrame) -> DataFrame:
    """Rank publishers by total players, with their combined hourly peak and their top game.

    Each sample contributes to both a per-game and a per-hour total. Game totals are aggregated in
    the same partitions as the publisher join; hourly totals need a shuffle by publisher and date.
    """
    partition_by = partial(portioned, size=samples.count())
    game_publishers = partition_by(
        games.select("game_id", "publisher"), "game_id"
    ).hint("shuffle_hash")
    publisher_samples = game_publishers.join(
        partition_by(samples, "game_id"), "game_id", "left"
    )
    hour_cols = ["sample_date", "sample_hour"]
    is_game_level = F.col("for_game")
    partial_totals = (
        publisher_samples.withColumn("for_game", F.explode(F.lit([True, False])))
        .withColumns({name: F.when(~is_game_level, F.col(name)) for name in hour_cols})
        .groupBy("game_id", "publisher", "for_game", *hour_cols)
        .agg(F.sum("player_count").alias("players"))
        .withColumn("game_id", F.when(is_game_level, F.col("game_id")))
    )
    totals = partition_by(
        partial_totals, "publisher", "game_id", "sample_date"
    ).groupBy("publisher", "game_id", *hour_cols)
    totals = totals.agg(F.sum("players").alias("players"))
    game_players = F.when(F.col("game_id").isNotNull(), F.col("players"))
    # Break ties by lowest id. Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    sort_key = F.when(
        game_players.isNotNull(), F.struct("players", F.bitwise_not("game_id"))
    )
    publishers = totals.groupBy("publisher").agg(
        F.count("game_id").alias("games"),
        F.count(game_players).alias("sampled_games"),
        F.coalesce(F.sum(game_players), F.lit(0)).alias("total_players"),
        F.max(F.when(F.col("game_id").isNull(), F.col("players"))).alias(
            "peak_players"
        ),
        F.max_by("game_id", sort_key).alias("top_game_id"),
    )
    return publishers.orderBy(F.desc("total_players"), "publisher")


def group_linked_studios(details: DataFrame, samples: DataFrame) -> DataFrame:
    """Assign each studio to its connected component, where shared games are the edges.

    Each group is named after its first studio in sort order. Group totals count each game and its
    players once.
    """
    exploded_studios = get_valid_details(details).select(
        F.col("appid").alias("game_id"), F.explode("studios").alias("studio")
    )
    game_studios = checkpoint_to_shared_folder(
        exploded_studios.where(F.col("studio") != "").distinct()
    )
    # Linking each studio to the game's first studio gives the same components as linking all pairs.
    lead_studios = game_studios.groupBy("game_id").agg(F.min("studio").alias("lead"))
    components = connected_components(
        skew_join(game_studios, lead_studios, "game_id").select("studio", "lead")
    )

    lead_totals = (
        lead_studios.join(aggregate_by_game(samples), "game_id", "left")
        .groupBy(F.col("lead").alias("studio"))
        .agg(
            F.count("*").alias("led_games"), F.sum("total_players").alias("led_players")
        )
    )
    studios = checkpoint_to_shared_folder(
        game_studios.groupBy("studio")
        .agg(F.count("*").alias("games"))
        .join(lead_totals, "studio", "left")
        .join(components.withColumnRenamed("node", "studio"), "studio", "left")
        .withColumn("component", F.coalesce("component", "studio"))
    )
    groups = studios.groupBy("component").agg(
        F.min("studio").alias("group_name"),
        F.count("*").alias("group_studios"),
        F.sum("led_games").alias("group_games"),
        F.coalesce(F.sum("led_players"), F.lit(0)).alias("group_players"),
    )
    return skew_join(studios, groups, "component").drop(
        "component", "led_games", "led_players"
    )
