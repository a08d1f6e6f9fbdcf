"""Find duplicate and near-duplicate game names, which reports by name would merge or confuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.edit_distance import find_pairs_within_distance
from playtally.operators.joins import find_hot_keys, skew_join
from playtally.operators.picking import top_n_per_group
from playtally.runtime import checkpoint_to_shared_folder, spread


def lookalikes(games: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find games named within ``max_distance`` edits of another game, with their nearest match.

    Names are normalized by lowercasing and collapsing whitespace. They are deduplicated before
    matching, so a name shared by many games costs no more than any other.
    """
    normalized_name = F.trim(
        F.regexp_replace(F.lower("game_name"), r"[ \t\r\n]+", " ")
    ).alias("text")
    named_games = games.select("game_id", "game_name", normalized_name).where(
        F.col("text") != ""
    )
    lowest_ids = top_n_per_group(named_games, ["text"], ["game_id"], 2).groupBy("text")
    lowest_ids = lowest_ids.agg(
        F.min("game_id").alias("id"), F.max("game_id").alias("second_id")
    )
    name_counts = named_games.groupBy("text").count().hint("shuffle_hash")
    distinct_names = checkpoint_to_shared_folder(
        spread(lowest_ids.join(name_counts, "text"))
    )

    both_directions = F.array(
        F.struct("id", "other_id"), F.expr("struct(other_id AS id, id AS other_id)")
    )
    edges = find_pairs_within_distance(distinct_names, max_distance).select(
        "distance", F.inline(both_directions)
    )
    neighbors = edges.join(
        distinct_names.select(F.col("id").alias("other_id"), "count"), "other_id"
    )
    neighbor_stats = neighbors.groupBy("id").agg(
        F.sum("count").alias("near_games"),
        F.min(F.struct("distance", "other_id")).alias("nearest"),
    )
    exact_match_counts = named_games.groupBy("game_name").agg(
        (F.count("*") - 1).alias("same_name_games")
    )
    enriched_games = skew_join(
        named_games,
        distinct_names.join(neighbor_stats, "id", "left"),
        "text",
        find_hot_keys(distinct_names, "text"),
    )

    has_duplicate = F.col("count") > 1
    duplicate_id = F.when(
        F.col("game_id") == F.col("id"), F.col("second_id")
    ).otherwise(F.col("id"))
    matches = skew_join(enriched_games, exact_match_counts, "game_name").select(
        "game_id",
        "game_name",
        (F.col("count") - 1 + F.zeroifnull("near_games")).alias("lookalikes"),
        "same_name_games",
        F.when(has_duplicate, duplicate_id)
        .otherwise(F.col("nearest.other_id"))
        .alias("nearest_game_id"),
        F.when(has_duplicate, 0).otherwise(F.col("nearest.distance")).alias("distance"),
    )
    return matches.where(F.col("lookalikes") > 0)
