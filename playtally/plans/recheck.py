"""Detect stale records in the append-only game catalogue without modifying it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.ingest.responses import validate_details
from playtally.reports.rollups import collect_genres_per_game
from playtally.schemas import GAME_ATTRIBUTES
from playtally.sources.services import Service, fetch
from playtally.sources.tracked_list import distinct_ids
from playtally.store import Store
from playtally.store.table import new_label, publish


def recheck_details(
    store: Store, service: Service, entries: DataFrame, run: str | None = None
) -> DataFrame:
    """Fetch the details of every listed id and compare them with the store, field by field.

    Responses are written to the landing table, as in any poll. The report, also saved as
    ``last_recheck_report``, gives each id an ``outcome``: ``failed`` (see ``problem``), ``new``,
    ``changed`` (see ``changed_fields``) or ``unchanged``. To resume an interrupted run, pass its
    name as ``run``.
    """

    def build_game_struct(genres: Column) -> Column:
        return F.struct(*GAME_ATTRIBUTES, genres.alias("genres"))

    responses = fetch(
        service, distinct_ids(entries), store.landing, f"recheck-{run or new_label()}"
    )
    valid_game = F.when(
        F.col("reason").isNull(),
        build_game_struct(F.sort_array(F.array_distinct("genres"))),
    )
    polled = validate_details(responses).select(
        "appid", "reason", valid_game.alias("polled")
    )
    stored = store.games.read().join(
        collect_genres_per_game(store.genres.read()), "game_id", "left"
    )
    stored = stored.select(
        F.col("game_id").alias("appid"),
        build_game_struct(F.coalesce("genres", F.array())).alias("stored"),
    )

    old, new = F.col("stored"), F.col("polled")
    is_comparable = old.isNotNull() & new.isNotNull()
    field_diffs = [
        F.when(is_comparable & ~old[field].eqNullSafe(new[field]), field)
        for field in (*GAME_ATTRIBUTES, "genres")
    ]
    changed_fields = F.array_compact(F.array(*field_diffs))
    outcome = (
        F.when(new.isNull(), "failed")
        .when(old.isNull(), "new")
        .when(F.size(changed_fields) > 0, "changed")
        .otherwise("unchanged")
    )
    report = polled.join(stored, "appid", "left").select(
        "appid",
        outcome.alias("outcome"),
        changed_fields.alias("changed_fields"),
        old["price"].alias("stored_price"),
        new["price"].alias("polled_price"),
        F.col("reason").alias("problem"),
    )
    return publish(report, store.path("last_recheck_report"))
