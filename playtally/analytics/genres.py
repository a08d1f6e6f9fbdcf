"""Genre analytics. A game can have several genres, so per-genre totals overlap."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.reports.rollups import (
    daily_totals,
    aggregate_by_game,
    collect_genres_per_game,
    aggregate_samples,
)
from playtally.runtime import checkpoint_to_shared_folder


def build_genre_time_cube(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Aggregate players by genre, weekday and hour, including all subtotals.

    ``rolled_up`` is a grouping id bitmask: 4 for genre, 2 for weekday and 1 for hour. When genre
    is rolled up, each sample counts once rather than once per genre. The time dimensions are cubed
    per game first, so the distinct game count reduces to a row count.
    """

    def explode_with_subtotal(values: Column) -> Column:
        return F.explode(F.array_append(values, F.lit(None)))

    weekday = clock.weekday_position("sample_date")
    # Unlike ``cube``, ``explode`` preserves the game partitioning for the aggregation and the join.
    exploded_samples = (
        samples.repartition("game_id")
        .withColumn("weekday_position", explode_with_subtotal(F.array(weekday)))
        .withColumn("sample_hour", explode_with_subtotal(F.array("sample_hour")))
    )
    per_game = aggregate_samples(
        exploded_samples, "game_id", "weekday_position", "sample_hour"
    )
    game_genres = games.select("game_id").join(
        collect_genres_per_game(genres), "game_id", "left"
    )
    dimensions = ["genre", "weekday_position", "sample_hour"]
    cube = (
        per_game.join(game_genres, "game_id")
        .withColumn("genre", explode_with_subtotal(F.coalesce("genres", F.array())))
        .groupBy(dimensions)
        .agg(
            F.sum("samples").alias("samples"),
            F.count("*").alias("games"),
            F.sum("total_players").alias("total_players"),
            (F.sum("total_players") / F.sum("samples")).alias("avg_players"),
        )
    )
    grouping_id = sum(
        bit * F.isnull(dim).cast("int") for bit, dim in zip((4, 2, 1), dimensions)
    )
    return cube.select(grouping_id.alias("rolled_up"), "*")


def compute_daily_genre_shares(genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each genre's daily player share, splitting a game's players evenly across its genres.

    Games without a genre are grouped under a null genre, so each day's shares sum to 1.
    """
    game_totals = daily_totals(samples).join(
        collect_genres_per_game(genres), "game_id", "left"
    )
    allocations = game_totals.select(
        "sample_date",
        F.posexplode_outer("genres").alias("position", "genre"),
        "total_players",
        (F.col("total_players") / F.coalesce(F.array_size("genres"), F.lit(1))).alias(
            "portion"
        ),
    )
    # Count each game only under its first genre, so the daily total has no double counting.
    first_genre_players = F.when(F.zeroifnull("position") == 0, F.col("total_players"))
    per_genre = allocations.groupBy("sample_date", "genre").agg(
        F.sum("total_players").alias("full_players"),
        F.sum("portion").alias("split_players"),
        F.sum(first_genre_players).alias("counted_once"),
    )
    day_total = F.sum("counted_once").over(Window.partitionBy("sample_date"))
    return per_genre.withColumn("share", F.try_divide("split_players", day_total)).drop(
        "counted_once"
    )


def _build_genre_baskets(genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per distinct genre list, with its game count and total players.

    There are far fewer distinct lists than games, which keeps itemset generation cheap.
    ``chosen`` is the current itemset, and ``rest`` holds the genres that sort after it.
    """
    game_totals = collect_genres_per_game(genres).join(
        aggregate_by_game(samples), "game_id", "left"
    )
    baskets = game_totals.groupBy(F.col("genres").alias("rest")).agg(
        F.count("*").alias("games"),
        F.coalesce(F.sum("total_players"), F.lit(0)).alias("total_players"),
    )
    return checkpoint_to_shared_folder(
        baskets.withColumn("chosen", F.array().cast("array<string>"))
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("*", F.posexplode("rest").alias("position", "genre"))
    return exploded.select(
        F.array_append("chosen", F.col("genre")).alias("chosen"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "games",
        "total_players",
    )


def _compute_support(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("chosen").agg(
        F.sum("games").alias("games"), F.sum("total_players").alias("total_players")
    )


def compute_genre_overlap(genres: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute shared games, shared players and Jaccard similarities for co-occurring genre pairs."""
    singletons = _extend_itemsets(_build_genre_baskets(genres, samples))
    support = _compute_support(singletons).withColumn("chosen", F.col("chosen")[0])
    pairs = _compute_support(_extend_itemsets(singletons)).select(
        F.col("chosen")[0].alias("genre_a"),
        F.col("chosen")[1].alias("genre_b"),
        F.col("games").alias("shared_games"),
        F.col("total_players").alias("shared_players"),
    )
    pairs_with_support = pairs.join(
        support.toDF("genre_a", "games_a", "players_a"), "genre_a"
    ).join(support.toDF("genre_b", "games_b", "players_b"), "genre_b")
    union_games = F.col("games_a") + F.col("games_b") - F.col("shared_games")
    union_players = F.col("players_a") + F.col("players_b") - F.col("shared_players")
    return pairs_with_support.select(
        *pairs.columns,
        (F.col("shared_games") / union_games).alias("game_overlap"),
        F.try_divide("shared_players", union_players).alias("player_overlap"),
    )


def find_frequent_genre_sets(
    genres: DataFrame, samples: DataFrame, min_percent: float = 1, min_games: int = 2
) -> DataFrame:
    """Find sets of two or more genres shared by at least ``min_percent`` of games with a genre.

    Uses Apriori (Agrawal and Srikant, 1994): each pass extends only the frequent itemsets by one
    genre. Unlike Spark's FP-growth, this also sums the players for each itemset.
    """
    baskets = _build_genre_baskets(genres, samples)
    total_games = baskets.select(F.sum("games")).first()[0] or 0
    is_frequent = (F.col("games") >= min_games) & (
        F.col("games") * 100 >= total_games * min_percent
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = _extend_itemsets(baskets)
        levels.append(
            checkpoint_to_shared_folder(_compute_support(candidates).where(is_frequent))
        )
        baskets = candidates.where(F.size("rest") > 0).join(
            levels[-1], "chosen", "left_semi"
        )
        baskets = checkpoint_to_shared_folder(baskets)
    itemsets = reduce(DataFrame.union, levels).withColumnRenamed("chosen", "genres")
    itemsets = itemsets.select(
        "genres", F.size("genres").alias("set_size"), "games", "total_players"
    )
    return itemsets.where(F.col("set_size") >= 2)
