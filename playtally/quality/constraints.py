"""Audit unique and foreign key constraints, which Parquet does not enforce."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.ingest.responses import parse_counts, get_valid_details
from playtally.ingest.rows import explode_genres_with_keys
from playtally.runtime import checkpoint_to_shared_folder, portioned
from playtally.schemas import SAMPLE_KEY


def _summarize_violations(rule_name: str, key_counts: DataFrame) -> DataFrame:
    """Return one summary row for a rule, given each key's total and ``bad`` row counts."""
    return key_counts.select(
        F.lit(rule_name).alias("rule_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.count_if(F.col("bad") > 0).alias("bad_keys"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_rows"),
    )


def _check_unique_key(rule_name: str, df: DataFrame, *key_cols: str) -> DataFrame:
    return _summarize_violations(
        rule_name, df.groupBy(*key_cols).count().withColumn("bad", F.col("count") - 1)
    )


def _check_game_foreign_key(
    rule_name: str, df: DataFrame, games: DataFrame
) -> DataFrame:
    parent_keys = games.select("game_id", F.lit(0).alias("bad")).distinct()
    key_counts = df.groupBy("game_id").count().join(parent_keys, "game_id", "left")
    return _summarize_violations(
        rule_name, key_counts.withColumn("bad", F.coalesce("bad", "count"))
    )


def audit_constraints(
    games: DataFrame,
    genres: DataFrame,
    samples: DataFrame,
    sample_size: int | None = None,
) -> DataFrame:
    """Check the store's three unique keys and two foreign keys, returning one row per constraint.

    ``bad_keys`` counts duplicate keys or missing games, and ``bad_rows`` counts the rows that would
    have to be removed to satisfy the constraint. Pass an estimated row count as ``sample_size`` to
    avoid counting the samples.
    """
    results = [
        _check_unique_key("game_key", games, "game_id"),
        _check_unique_key("genre_key", genres, "genre_id"),
        _check_unique_key(
            "sample_key", portioned(samples, *SAMPLE_KEY, size=sample_size), *SAMPLE_KEY
        ),
        _check_game_foreign_key("genre_game", genres, games),
        _check_game_foreign_key("sample_game", samples, games),
    ]
    return reduce(DataFrame.union, results)


def audit_unchecked_append(
    games: DataFrame,
    genres: DataFrame,
    samples: DataFrame,
    details: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Run ``audit_constraints`` as if every valid response were appended without key checks."""
    game_id = F.col("appid").alias("game_id")
    valid_details = checkpoint_to_shared_folder(
        get_valid_details(details).select("seq", game_id, "genres").distinct()
    )
    parsed_counts = parse_counts(counts).withColumnRenamed("appid", "game_id")
    return audit_constraints(
        games.select("game_id").union(valid_details.select("game_id")),
        genres.select("genre_id", "game_id").union(
            explode_genres_with_keys(valid_details).select("genre_id", "game_id")
        ),
        samples.select(*SAMPLE_KEY).union(parsed_counts.select(*SAMPLE_KEY)),
        samples.count() + counts.count(),
    )


def find_key_collisions(genres: DataFrame, details: DataFrame) -> DataFrame:
    """Find distinct (game, genre) pairs, stored or in ``details``, that share a ``genre_id``.

    With 10^9 possible keys, the first collision is expected at about 37,000 pairs. Ingest keeps
    only the first pair per key, so each additional row is a genre that is or would be dropped.
    """
    valid_details = (
        get_valid_details(details)
        .select(F.col("appid").alias("game_id"), "genres")
        .distinct()
    )
    genre_cols = ["genre_id", "game_id", "genre"]
    incoming = explode_genres_with_keys(valid_details).select(
        *genre_cols, F.lit(False).alias("is_stored")
    )
    stored = genres.select(*genre_cols, F.lit(True).alias("is_stored"))
    distinct_pairs = (
        stored.union(incoming)
        .groupBy(genre_cols)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    pairs_per_key = F.count("*").over(Window.partitionBy("genre_id"))
    return distinct_pairs.withColumn("pairs", pairs_per_key).where(F.col("pairs") > 1)
