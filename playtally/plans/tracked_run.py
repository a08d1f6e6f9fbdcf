"""A single tracker run: read the tracked list, call both services, and store the new records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playtally.ingest.batch import ingest
from playtally.runtime import checkpoint_to_shared_folder, run_concurrently
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.sources.services import Service, fetch, fetch_missing_details
from playtally.sources.tracked_list import distinct_ids, read_records
from playtally.store import Store
from playtally.store.table import new_label, publish

logger = logging.getLogger(__name__)


def run_tracked_list(
    spark: SparkSession,
    list_path: str,
    store_folder: str,
    details_service: Service,
    count_service: Service,
    zone: str | None = None,
    run: str | None = None,
    skip_stored_details: bool = False,
) -> DataFrame:
    """Poll every id in the CSV list at ``list_path`` once and add the results to the store.

    Returns a report of each id's outcome, which is also saved in the store as ``last_run_report``.
    A failing id is reported there and does not affect the others. To resume an interrupted run,
    pass its name as ``run``.
    """
    run = f"run-{run or new_label()}"
    store = Store(spark, store_folder)
    zone = store.clock(zone)
    ids, _ = run_concurrently(
        spark, lambda: load_tracked_ids(store, list_path), store.create
    )

    details, counts = fetch_details_and_counts(
        store, ids, details_service, count_service, run, skip_stored_details
    )
    ingest(store, details, counts, zone=zone, label=run)

    observation = Observation()
    report = _classify_outcomes(ids, store, run).observe(
        observation, F.count("*").alias("ids"), F.count("count_problem").alias("failed")
    )
    report = publish(report, store.path("last_run_report"))
    logger.info(
        "%s is done: %s. See last_run_report for each id.", run, observation.get
    )
    return report


def load_tracked_ids(store: Store, list_path: str) -> DataFrame:
    """Parse a CSV list once and return its ids. Invalid entries go to ``bad_list_entries``."""
    records = checkpoint_to_shared_folder(
        read_records(store.spark, list_path).drop("place")
    )
    observation = Observation()
    invalid_records = records.where(F.col("appid").isNull()).observe(
        observation, F.count("*").alias("entries")
    )
    publish(invalid_records.drop("appid"), store.path("bad_list_entries"))
    if observation.get["entries"]:
        logger.warning(
            "%s has %s without an id. See bad_list_entries.", list_path, observation.get
        )
    return distinct_ids(records)


def fetch_details_and_counts(
    store: Store,
    ids: DataFrame,
    details_service: Service,
    count_service: Service,
    run: str,
    skip_stored_details: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the details and then the counts of ``ids`` into the landing table, and return both.

    ``skip_stored_details`` halves the requests, but changes to stored games then go undetected.
    """
    if skip_stored_details:
        stored_games = store.games.read(without=run)
        details = fetch_missing_details(
            details_service, ids, stored_games, store.landing, run
        )
    else:
        details = fetch(details_service, ids, store.landing, run)
    return details, fetch(count_service, ids, store.landing, run)


def _classify_outcomes(ids: DataFrame, store: Store, run: str) -> DataFrame:
    """Derive each id's game and sample outcome from the rows written by the run."""

    def tag_with_outcome(games: DataFrame, outcome: str) -> DataFrame:
        return games.select(
            F.col("game_id").alias("appid"), F.lit(outcome).alias("game_outcome")
        )

    def get_reject_reasons(origin: str, output_col: str) -> DataFrame:
        rejects = store.rejects.written_by(run).where(F.col("origin") == origin)
        return rejects.select("appid", F.col("reason").alias(output_col))

    known_games = tag_with_outcome(store.games.read(without=run), "known")
    added_games = tag_with_outcome(store.games.written_by(run), "added")
    samples = store.samples.written_by(run).withColumnRenamed("game_id", "appid")
    sample_outcome = (
        F.when(F.col("game_outcome").isNull(), "unknown_game")
        .when(F.col("count_problem").isNotNull(), "failed")
        .when(F.col("player_count").isNull(), "slot_taken")
        .otherwise("added")
    )
    return (
        ids.join(known_games.union(added_games), "appid", "left")
        .join(samples, "appid", "left")
        .join(get_reject_reasons(DETAILS_ORIGIN, "details_problem"), "appid", "left")
        .join(get_reject_reasons(COUNTS_ORIGIN, "count_problem"), "appid", "left")
        .select(
            "appid",
            F.coalesce("game_outcome", F.lit("failed")).alias("game_outcome"),
            sample_outcome.alias("sample_outcome"),
            "sample_date",
            "sample_hour",
            "player_count",
            "details_problem",
            "count_problem",
        )
    )
