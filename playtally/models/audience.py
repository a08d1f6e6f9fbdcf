"""Predict a game's audience from its genres, price, release date and studios.

A ridge regression is first fitted on genres, price and date. Studios have too high a cardinality
to be features, so each studio's effect is the mean residual of its games, shrunk towards zero.
"""

from functools import partial, reduce

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.catalogue import price_band
from playtally.models.scoring import NUM_FOLDS, fold
from playtally.operators.joins import skew_join
from playtally.reports.rollups import aggregate_by_game, collect_genres_per_game
from playtally.runtime import checkpoint_to_shared_folder, run_concurrently

NUM_HASHED_FEATURES = 512
RIDGE_PENALTY = 0.02
# Shrinkage: estimate each studio's effect as if it had this many extra games with zero residual.
STUDIO_PRIOR_GAMES = 10


def predict_audience(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each game's ``actual`` and ``predicted`` audience, defined as ln(1 + mean count).

    Predictions are out-of-fold: they never use the samples of any game in the same ``fold``.
    """
    features_df = _build_features(games, genres, samples)
    fold_predictions = run_concurrently(
        games.sparkSession,
        *(partial(_fit_and_predict_fold, features_df, n) for n in range(NUM_FOLDS))
    )
    predictions = reduce(DataFrame.union, fold_predictions)
    for studio_col in ("developer", "publisher"):
        predictions = _with_studio_effect(
            checkpoint_to_shared_folder(predictions), studio_col
        )
    held_out_df = predictions.where(F.col("fold") == F.col("held_out"))
    return held_out_df.select("game_id", "fold", "actual", "predicted")


def _build_features(
    games: DataFrame, genres: DataFrame, samples: DataFrame
) -> DataFrame:
    actual = F.log1p(F.greatest("avg_players", F.lit(0))).alias("actual")
    numeric_features = {
        "log_price": F.log1p(F.greatest("price", F.lit(0))),
        "release_day": F.zeroifnull(F.unix_date("release_date")),
        "is_undated": F.isnull("release_date"),
    }
    tags = F.array_append(F.coalesce("genres", F.array()), price_band(F.col("price")))
    rows = checkpoint_to_shared_folder(
        games.drop("game_name")
        .join(collect_genres_per_game(genres), "game_id", "left")
        .join(aggregate_by_game(samples).select("game_id", actual), "game_id", "left")
        .withColumns({"fold": fold(), "tags": tags, **numeric_features})
    )
    hashing_tf = HashingTF(
        inputCol="tags", outputCol="hashed", numFeatures=NUM_HASHED_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["hashed", *numeric_features], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(rows))


def _fit_and_predict_fold(rows: DataFrame, held_out: int) -> DataFrame:
    """Fit a regression on every fold except ``held_out`` and return predictions for all games."""
    train_df = rows.where((F.col("fold") != held_out) & F.col("actual").isNotNull())
    if train_df.isEmpty():
        predictions = rows.withColumn("predicted", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="actual",
            predictionCol="predicted",
            regParam=RIDGE_PENALTY,
            solver="normal",
        )
        predictions = regression.fit(train_df).transform(rows)
    output_cols = ("game_id", "developer", "publisher", "fold", "actual", "predicted")
    return predictions.select(*output_cols, F.lit(held_out).alias("held_out"))


def _with_studio_effect(predictions: DataFrame, studio_col: str) -> DataFrame:
    keyed_df = predictions.withColumn(
        "studio", F.concat_ws(":", "held_out", studio_col)
    )
    residual = F.col("actual") - F.col("predicted")
    train_df = keyed_df.where(F.col("fold") != F.col("held_out"))
    effects = train_df.groupBy("studio").agg(
        (F.sum(residual) / (F.count(residual) + STUDIO_PRIOR_GAMES)).alias("effect")
    )
    adjusted = F.col("predicted") + F.zeroifnull("effect")
    return (
        skew_join(keyed_df, effects, "studio")
        .withColumn("predicted", adjusted)
        .select(predictions.columns)
    )


def score(predictions: DataFrame) -> DataFrame:
    """Return the RMSE of the model and of a baseline that always predicts the overall mean."""
    return predictions.select(
        F.count("actual").alias("games"),
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("error"),
        F.stddev_pop("actual").alias("baseline_error"),
    )
