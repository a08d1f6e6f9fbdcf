"""Suggest a genre for each game from its studios, price and player activity.

The model is a decision list (Yarowsky, 1994). Each rule maps a categorical feature value (the
``clue`` column) to the most common genre among games with that value, and a game is classified by
its most reliable matching rule. Training is a count aggregation and prediction is one lookup per
feature, regardless of the number of genres and studios.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.catalogue import price_band
from playtally.models.scoring import fold, explode_training_folds
from playtally.operators.joins import skew_join
from playtally.operators.picking import first_per_group
from playtally.reports.rollups import collect_genres_per_game, distinct_game_genres
from playtally.runtime import checkpoint_to_shared_folder

# Smoothing: estimate each rule's reliability as if it had misclassified this many extra games.
PRIOR_MISSES = 3

# Bin widths for discretising the activity features, all on a log scale.
FEATURE_BIN_WIDTHS = {"audience": 1.5, "weekend_lift": 0.2, "daily_swing": 0.15}


def suggest_genres(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each game's ``suggested_genre`` and, for labelled games, whether it ``is_hit``.

    Suggestions are out-of-fold: they never use the genres of any game in the same ``fold``.
    """
    features_df = checkpoint_to_shared_folder(
        games.join(_compute_activity_features(samples), "game_id", "left")
        .join(collect_genres_per_game(genres), "game_id", "left")
        .select("game_id", "genres", _build_rule_keys().alias("clues"))
    )
    exploded_df = features_df.select(
        "game_id", "genres", F.explode("clues").alias("clue")
    )
    rule_key = F.concat_ws(":", "fold", "clue").alias("rule")
    train_df = exploded_df.withColumn("fold", explode_training_folds()).select(
        rule_key, "genres"
    )
    test_df = exploded_df.withColumn("fold", fold()).select(
        "game_id", "fold", "genres", rule_key
    )

    best_rules = first_per_group(
        skew_join(test_df, _learn_rules(train_df), "rule"),
        ["game_id"],
        [F.desc("reliability"), "genre"],
    )
    is_hit = F.array_contains("genres", F.col("genre")).eqNullSafe(True)
    return best_rules.select(
        "game_id",
        "fold",
        F.col("genres").isNotNull().alias("is_labelled"),
        F.col("genre").alias("suggested_genre"),
        F.when(F.col("genres").isNotNull(), is_hit).alias("is_hit"),
    )


def _compute_activity_features(samples: DataFrame) -> DataFrame:
    """Compute each game's audience size, weekend lift and intraday variation on a log scale."""
    y = F.log1p(F.greatest("player_count", F.lit(0)))
    is_weekend = clock.weekday_position("sample_date") >= 6
    hourly_df = samples.groupBy("game_id", "sample_hour").agg(
        F.avg(y).alias("level"),
        (F.avg(F.when(is_weekend, y)) - F.avg(F.when(~is_weekend, y))).alias("lift"),
    )
    return hourly_df.groupBy("game_id").agg(
        F.avg("level").alias("audience"),
        F.avg("lift").alias("weekend_lift"),
        F.stddev("level").alias("daily_swing"),
    )


def _build_rule_keys() -> Column:
    # Round first so that floating-point summation order cannot move a game across a bin boundary.
    bins = {
        name: F.floor(F.round(F.col(name) / width, 9))
        for name, width in FEATURE_BIN_WIDTHS.items()
    }
    feature_groups = {
        "developer": [F.col("developer")],
        "publisher": [F.col("publisher")],
        "market": [bins["audience"], price_band(F.col("price"))],
        "rhythm": [bins["weekend_lift"], bins["daily_swing"]],
        "any": [],
    }
    return F.array(
        *(
            F.struct(F.lit(name), *cols).cast("string")
            for name, cols in feature_groups.items()
        )
    )


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Return each rule's most common ``genre`` among its labelled games and its ``reliability``."""
    rule_genres = train_df.select(
        "rule", F.posexplode("genres").alias("position", "genre")
    )
    counts = rule_genres.groupBy("rule", "genre").agg(
        F.count("*").alias("hits"), F.count_if(F.col("position") == 0).alias("games")
    )
    return counts.groupBy("rule").agg(
        F.min_by("genre", F.struct(-F.col("hits"), "genre")).alias("genre"),
        (F.max("hits") / (F.sum("games") + PRIOR_MISSES)).alias("reliability"),
    )


def score(suggestions: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the hit rate on labelled games for the model and a most-common-genre baseline."""
    game_genres = distinct_game_genres(genres).join(suggestions, "game_id", "left_semi")
    top_genre_count = (
        game_genres.groupBy("genre").count().select(F.max("count")).scalar()
    )
    totals = suggestions.select(
        F.count("is_hit").alias("games"), F.count_if("is_hit").alias("hits")
    )
    return totals.select(
        "games",
        F.try_divide("hits", "games").alias("hit_rate"),
        F.try_divide(top_genre_count, F.col("games")).alias("baseline_hit_rate"),
    )
