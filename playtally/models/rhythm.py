"""Similarity search and clustering of games by their hourly activity profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.clock import HOURS_PER_DAY
from playtally.operators.neighbours import nearest_neighbours
from playtally.runtime import checkpoint_to_shared_folder, run_concurrently

HOURS = range(HOURS_PER_DAY)

# Normalised profiles differ only by hundredths, so k-means needs stricter convergence criteria
# than its defaults.
CONVERGENCE_PARAMS = {"maxIter": 100, "tol": 1e-5}


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(_array_sum(F.transform(vector, lambda x: x * x)))


def build_day_profiles(samples: DataFrame) -> DataFrame:
    """Return the ``profile`` (mean count per hour) of each game with samples in all 24 hours."""
    hour = F.col("sample_hour")
    hourly_means = [F.avg(F.when(hour == h, F.col("player_count"))) for h in HOURS]
    profiles = samples.groupBy("game_id").agg(
        F.array_compact(F.array(*hourly_means)).alias("profile")
    )
    return profiles.where(F.size("profile") == HOURS_PER_DAY)


def find_similar_games(samples: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` most correlated games for each game with a non-constant profile.

    Profiles are mean-centred and L2-normalised, so their dot product is their Pearson correlation.
    """
    vectors_df = (
        build_day_profiles(samples)
        .where(F.array_min("profile") < F.array_max("profile"))
        .withColumn("mean", _array_sum(F.col("profile")) / HOURS_PER_DAY)
        .withColumn("centred", F.transform("profile", lambda x: x - F.col("mean")))
        .withColumn("length", _l2_norm(F.col("centred")))
        .withColumn("vector", F.transform("centred", lambda x: x / F.col("length")))
        .withColumnRenamed("game_id", "id")
    )
    return nearest_neighbours(vectors_df, k).toDF(
        "game_id", "place", "other_game_id", "similarity"
    )


def cluster_games(
    samples: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster games by ``shape``, their hourly profile normalised to sum to 1.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` runs is kept. Returns
    the games with their cluster and distance to its centroid, and the centroids themselves.
    """
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    normalised_df = checkpoint_to_shared_folder(
        build_day_profiles(samples)
        .withColumn("total", _array_sum(F.col("profile")))
        .where(F.col("total") > 0)
        .select(
            "game_id",
            peak_hour.cast("int").alias("peak_hour"),
            F.transform("profile", lambda x: x / F.col("total")).alias("shape"),
        )
    )
    k = normalised_df.select("shape").distinct().limit(num_clusters).count()
    if k < 2:
        clustered_df = normalised_df.withColumn("cluster_no", F.lit(0))
    else:
        normalised_df = normalised_df.withColumn("features", array_to_vector("shape"))
        kmeans = partial(
            KMeans, predictionCol="cluster_no", k=k, initSteps=k, **CONVERGENCE_PARAMS
        )
        fit_tasks = [
            partial(kmeans(seed=seed).fit, normalised_df) for seed in range(num_runs)
        ]
        models = run_concurrently(samples.sparkSession, *fit_tasks)
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(normalised_df)

    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in HOURS)).alias(
        "mean_shape"
    )
    cluster_size = F.count("*").alias("games")
    centroids = checkpoint_to_shared_folder(
        clustered_df.groupBy("cluster_no").agg(cluster_size, centroid)
    )
    distance = _l2_norm(F.zip_with("shape", "mean_shape", lambda x, mean: x - mean))
    games = clustered_df.join(F.broadcast(centroids), "cluster_no")
    return (
        games.select("game_id", "peak_hour", "cluster_no", distance.alias("distance")),
        centroids,
    )
