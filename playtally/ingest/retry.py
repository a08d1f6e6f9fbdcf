"""Retry quarantined counts that arrived before their game's details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import FETCH_ORDER, filter_by_origin, get_valid_counts
from playtally.ingest.rows import assign_slots
from playtally.maintenance.rollup import ROLLED_UP, Rollup
from playtally.operators.joins import skew_join
from playtally.operators.picking import first_per_group
from playtally.runtime import checkpoint_to_shared_folder
from playtally.schemas import COUNTS_ORIGIN, SAMPLE_SCHEMA, SAMPLE_KEY
from playtally.store import Store
from playtally.store.table import distinct_dates

UNKNOWN_GAME_REASON = "unknown_game"


def retry_counts(store: Store) -> DataFrame:
    """Reprocess counts that were quarantined as ``unknown_game``, in request order.

    Returns each count with an ``outcome``: ``added``, ``slot_taken``, ``rolled_up``, or still
    ``unknown_game``. The first three are final: they are recorded in the ``retried_counts`` table
    and not retried again. The quarantine is not modified, and samples are never overwritten.
    """
    retry_log = store.table(
        "retried_counts", f"seq bigint, {SAMPLE_SCHEMA}, outcome string"
    )
    # The retry log is written last, so a rerun after a failure gets the same label and store state.
    label = f"retry-{len(retry_log.versions())}"
    quarantined = filter_by_origin(store.rejects.read(), COUNTS_ORIGIN).where(
        F.col("reason") == UNKNOWN_GAME_REASON
    )
    pending = quarantined.drop("reason").join(retry_log.read(), "seq", "left_anti")
    counts = assign_slots(get_valid_counts(pending), store.clock())
    counts = checkpoint_to_shared_folder(
        counts.select(*FETCH_ORDER, *SAMPLE_KEY, "player_count")
    )
    dates = distinct_dates(counts, "sample_date")

    known_games = store.games.read().select("game_id", F.lit(True).alias("is_known"))
    existing_samples = store.samples.read(dates, without=label)
    new_samples = first_per_group(counts, SAMPLE_KEY, FETCH_ORDER).join(
        existing_samples, list(SAMPLE_KEY), "left_anti"
    )
    outcome = (
        F.when(F.col("is_known").isNull(), UNKNOWN_GAME_REASON)
        .when(F.col("sample_date").isin(Rollup(store).closed(dates)), ROLLED_UP)
        .when(F.col("wins"), "added")
        .otherwise("slot_taken")
    )
    retried = checkpoint_to_shared_folder(
        skew_join(counts, known_games, "game_id")
        .join(new_samples.select("seq", F.lit(True).alias("wins")), "seq", "left")
        .select("seq", *SAMPLE_KEY, "player_count", outcome.alias("outcome"))
    )
    store.samples.append_new(retried.where(F.col("outcome") == "added"), label, dates)
    retry_log.append(retried.where(F.col("outcome") != UNKNOWN_GAME_REASON), label)
    return retried
