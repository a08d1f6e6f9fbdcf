"""Transform validated responses into table rows, keeping the first valid record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.catalogue import genre_key
from playtally.ingest.responses import (
    FETCH_ORDER,
    validate_counts,
    build_canonical_body,
    get_valid_counts,
)
from playtally.operators.joins import join_numeric_lookup
from playtally.operators.picking import first_per_group
from playtally.runtime import portioned
from playtally.schemas import SAMPLE_KEY

# ``known_from`` value for apps with no game record; greater than any real ``turn``.
NEVER_KNOWN_SENTINEL = 2**63 - 1


def find_new_games(
    details: DataFrame, games: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the first of the valid ``details`` rows for each app that is not in ``games``."""
    first_details = first_per_group(details, ["appid"], order_by).withColumnRenamed(
        "appid", "game_id"
    )
    return first_details.join(games, "game_id", "left_anti")


def explode_genres_with_keys(games: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per element, with its ``position`` and hashed ``genre_id``."""
    exploded = games.select(
        "*", F.posexplode("genres").alias("position", "genre")
    ).drop("genres")
    return exploded.withColumn("genre_id", genre_key("game_id", "genre"))


def deduplicate_genres(
    games: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the genre rows of ``games``, keeping the first on a key collision, even across games."""
    return first_per_group(
        explode_genres_with_keys(games), ["genre_id"], [*order_by, "position"]
    )


def assign_slots(counts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the slot key to each count: its game id and its request date and hour in ``zone``."""
    slot_cols = clock.epoch_hour_to_slot_columns(
        clock.to_local_epoch_hour("fetched_at", zone)
    )
    return counts.withColumnRenamed("appid", "game_id").withColumns(slot_cols)


def deduplicate_counts_by_slot(
    counts: DataFrame,
    order_by: Sequence[str] = FETCH_ORDER,
    zone: str = "UTC",
    size: int | None = None,
) -> DataFrame:
    """Keep the first of the valid ``counts`` per slot. An estimated ``size`` avoids a ``count()``."""
    return first_per_group(
        portioned(assign_slots(counts, zone), *SAMPLE_KEY, size=size),
        SAMPLE_KEY,
        order_by,
    )


def find_unmatched_apps(
    counts: DataFrame, stored_games: DataFrame, new_games: DataFrame
) -> DataFrame:
    """Find apps with a count before their game is known; ``known_from`` is the step where it first is.

    The result is normally small, so joining the counts to it, rather than to all ``stored_games``
    and ``new_games``, avoids shuffling the largest table.
    """
    apps = counts.groupBy(F.col("appid").alias("game_id")).agg(
        F.min("turn").alias("first_turn")
    )
    apps_not_in_store = apps.join(stored_games, "game_id", "left_anti").join(
        new_games, "game_id", "left"
    )
    known_from = F.coalesce("turn", F.lit(NEVER_KNOWN_SENTINEL))
    return apps_not_in_store.where(F.col("first_turn") < known_from).select(
        F.col("game_id").alias("appid"), known_from.alias("known_from")
    )


def validate_and_compact_counts(counts: DataFrame) -> DataFrame:
    """Run ``validate_counts`` and null out valid bodies that ``build_canonical_body`` can rebuild."""
    is_canonical = F.col("reason").isNull() & (F.col("body") == build_canonical_body())
    return validate_counts(counts).withColumn(
        "body", F.when(~is_canonical, F.col("body"))
    )


def reject_unknown_game_counts(
    compact_counts: DataFrame, unmatched_apps: DataFrame
) -> DataFrame:
    """Reject otherwise valid counts whose game is unknown at their ``turn``, restoring their bodies."""
    is_unknown_game = F.col("reason").isNull() & (F.col("turn") < F.col("known_from"))
    flagged = join_numeric_lookup(compact_counts, unmatched_apps, "appid").withColumns(
        {
            "reason": F.when(is_unknown_game, "unknown_game").otherwise(
                F.col("reason")
            ),
            "body": F.coalesce("body", F.when(is_unknown_game, build_canonical_body())),
        }
    )
    return flagged.drop("known_from")


def rejected(validated: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows for the responses that have a reject ``reason``."""
    rejects = validated.where(F.col("reason").isNotNull())
    return rejects.select(
        "origin",
        "seq",
        "appid",
        "fetched_at",
        "landed_at",
        "status",
        "body",
        "reason",
        clock.to_utc_date("fetched_at").alias("fetch_date"),
    ).distinct()


def aggregate_local_slots(responses: DataFrame, zone: str) -> DataFrame:
    """Return the first valid count per app and local hour in ``zone``.

    The ``responses`` column counts the slot's valid responses and ``utc_hours`` their distinct UTC
    hours, which shows where a backward clock change, such as the end of DST, merged two hours.
    """
    counts = (
        get_valid_counts(responses)
        .select("appid", *FETCH_ORDER, "player_count")
        .distinct()
    )
    # A slot spans few UTC hours, so a bitmask gives their distinct count without an extra shuffle.
    utc_hour_bit = F.pow(2, F.pmod(clock.to_epoch_hour("fetched_at"), F.lit(32))).cast(
        "bigint"
    )
    slots = counts.groupBy(
        "appid", clock.to_local_epoch_hour("fetched_at", zone).alias("hour")
    ).agg(
        F.min_by("player_count", F.struct(*FETCH_ORDER)).alias("player_count"),
        F.count("*").alias("responses"),
        F.bit_count(F.bit_or(utc_hour_bit)).alias("utc_hours"),
    )
    return slots.select(
        "appid",
        clock.date_of(F.col("hour")).alias("local_date"),
        clock.hour_of_day(F.col("hour")).alias("local_hour"),
        "player_count",
        "responses",
        "utc_hours",
    )
