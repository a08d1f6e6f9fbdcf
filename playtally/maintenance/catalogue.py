"""Refresh the games and genres tables, which ingest only inserts into and never updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.catalogue import genre_key
from playtally.ingest.responses import FETCH_ORDER, get_valid_details
from playtally.operators.picking import last_per_group
from playtally.operators.running import (
    max_before,
    next_value,
    sum_before,
    with_running_metrics,
)
from playtally.runtime import checkpoint_to_shared_folder
from playtally.schemas import GAME_ATTRIBUTES
from playtally.store import Store
from playtally.store.table import publish

# A change to any of these columns starts a new version in a game's history.
VERSIONED_COLUMNS = ("game_name", "publisher", "price")


def get_latest_details(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched valid details for each app."""
    latest = last_per_group(get_valid_details(responses), ["appid"], FETCH_ORDER)
    return latest.withColumnRenamed("appid", "game_id")


def upsert_games(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the latest details into the games table. Games without details are left unchanged.

    Returns the merged games with an ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    table = store.games.snapshot()
    attributes = F.struct(*GAME_ATTRIBUTES)
    stored = table.read().select("game_id", attributes.alias("stored"))
    latest = get_latest_details(responses).select("game_id", attributes.alias("latest"))
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("latest") != F.col("stored"), "updated")
        .otherwise("unchanged")
    )
    merged = checkpoint_to_shared_folder(
        stored.join(latest, "game_id", "full")
        .withColumn("game", F.coalesce("latest", "stored"))
        .select("game_id", "game.*", outcome.alias("outcome"))
    )
    if not merged.where(F.col("outcome") != "unchanged").isEmpty():
        table.replace(merged)
    return merged


def sync_genres(store: Store, responses: DataFrame) -> DataFrame:
    """Replace each stored game's genres with those in its latest details, if it has any details.

    Rows are matched on (game, genre), and null genres are dropped. Returns every pair with an
    ``outcome``: ``kept``, ``inserted``, ``deleted``, or ``collided`` if its hash key is taken by a
    pair that is kept or was fetched earlier. Collisions are written to ``collided_genres``.
    """
    table = store.genres.snapshot()
    latest = get_latest_details(responses).join(
        store.games.read(), "game_id", "left_semi"
    )
    non_null_genres = table.read().where(F.col("genre").isNotNull())
    genre_keys = non_null_genres.groupBy("game_id", "genre").agg(
        F.min("genre_id").alias("genre_id")
    )
    stored = genre_keys.groupBy("game_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "genre_id"))).alias("keys")
    )
    games = stored.join(
        latest.select("game_id", "genres", *FETCH_ORDER), "game_id", "full"
    )

    stored_genres = F.coalesce(F.map_keys("keys"), F.array())
    target_genres = F.coalesce("genres", stored_genres)
    stored_key = F.try_element_at("keys", F.col("genre"))
    pairs = games.withColumn(
        "genre", F.explode(F.array_union(stored_genres, target_genres))
    ).select(
        "game_id",
        "genre",
        F.coalesce(stored_key, genre_key("game_id", "genre")).alias("genre_id"),
        stored_key.isNull().alias("is_new"),
        F.array_position(target_genres, F.col("genre")).alias("position"),
        *FETCH_ORDER,
    )
    is_deleted = F.col("position") == 0
    key_window = Window.partitionBy("genre_id").orderBy(
        is_deleted, "is_new", *FETCH_ORDER, "position"
    )
    outcome = (
        F.when(is_deleted, "deleted")
        .when(~F.col("is_new"), "kept")
        .when(F.row_number().over(key_window) == 1, "inserted")
        .otherwise("collided")
    )
    pairs = checkpoint_to_shared_folder(
        pairs.select("game_id", "genre", "genre_id", outcome.alias("outcome"))
    )
    publish(pairs.where(F.col("outcome") == "collided"), store.path("collided_genres"))
    table.replace(pairs.where(F.col("outcome").isin("kept", "inserted")))
    return pairs


def details_history(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each game's name, publisher and price.

    If responses have the same fetch time, the one that landed last is used.
    """
    details = get_valid_details(responses).select(
        "appid", *FETCH_ORDER, *VERSIONED_COLUMNS
    )
    snapshots = last_per_group(details, ["appid", "fetched_at"], ["seq"]).select(
        F.col("appid").alias("game_id"),
        F.col("fetched_at").alias("valid_from"),
        F.struct(*VERSIONED_COLUMNS).alias("state"),
    )
    with_previous = with_running_metrics(
        snapshots,
        ["game_id"],
        ["valid_from"],
        before=max_before(F.struct("valid_from", "state")),
    )
    changes = with_previous.where(
        ~F.col("state").eqNullSafe(F.col("before.state"))
    ).drop("before")
    versions = with_running_metrics(
        changes,
        ["game_id"],
        ["valid_from"],
        earlier_versions=sum_before(F.lit(1)),
        valid_to=next_value(F.col("valid_from")),
    )
    version_no = (F.col("earlier_versions") + 1).cast("int").alias("version_no")
    return versions.select("game_id", version_no, "state.*", "valid_from", "valid_to")
