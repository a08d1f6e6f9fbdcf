"""Run ingestion or its individual steps on a dataset folder. Writes go to a working copy of the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.ingest import responses, rows, summaries
from playtally.ingest.batch import ARRIVAL_ORDERING, checked_batch, ingest
from playtally.ingest.retry import retry_counts
from playtally.runtime import empty_dataframe, run_concurrently
from playtally.schemas import RESPONSE_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.store import Store
from playtally.store.table import new_label


def parse_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid details responses into typed game records."""
    return responses.parse_details(Dataset(spark, folder).details)


def parse_player_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid count responses into typed counts with their UTC date and hour."""
    return responses.parse_counts(Dataset(spark, folder).counts)


def local_time_samples(
    spark: SparkSession, folder: str, zone: str = "Europe/Stockholm"
) -> DataFrame:
    """Return hourly samples bucketed by local time in ``zone``."""
    return rows.aggregate_local_slots(Dataset(spark, folder).counts, zone)


def insert_new_games(spark: SparkSession, folder: str) -> DataFrame:
    """Append games that are not yet in the store and return them."""
    dataset = Dataset(spark, folder)
    label = new_label()
    store = dataset.copy_of_store("games")
    new_games = rows.find_new_games(
        responses.get_valid_details(dataset.details), store.games.read()
    )
    store.games.append(new_games, label)
    return store.games.written_by(label)


def insert_new_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Append the genres of new games, skipping existing hash keys, and return the inserted rows."""
    dataset = Dataset(spark, folder)
    label = new_label()
    store = dataset.copy_of_store("genres")
    new_games = rows.find_new_games(
        responses.get_valid_details(dataset.details), dataset.games
    )
    store.genres.append_new(rows.deduplicate_genres(new_games), label)
    return store.genres.written_by(label)


def insert_hourly_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Append the first count per stored game and hour with no sample yet, and return the inserted rows."""
    dataset = Dataset(spark, folder)
    label = new_label()
    store = dataset.copy_of_store("samples")
    with checked_batch(
        dataset.games, empty_dataframe(spark, RESPONSE_SCHEMA), dataset.counts
    ) as batch:
        write_fns = (batch.write_samples, batch.write_rejects)
        run_concurrently(
            spark, *(partial(write_fn, store, label) for write_fn in write_fns)
        )
    return store.samples.written_by(label)


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every response that fails validation and return the reject reasons."""
    dataset = Dataset(spark, folder)
    store = Store.working_copy(spark)
    with checked_batch(dataset.games, dataset.details, dataset.counts) as batch:
        batch.write_rejects(store, new_label())
    return store.rejects.read().select("origin", "seq", "appid", "reason")


def ingest_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed responses and return the resulting totals per game."""
    dataset = Dataset(spark, folder)
    store = dataset.copy_of_store()
    ingest(store, dataset.details, dataset.counts)
    return summaries.summarize_game_totals(
        store.games.read(), store.genres.read(), store.samples.read()
    )


def create_store_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new store from the landed responses and return its samples."""
    dataset = Dataset(spark, folder)
    store = Store.working_copy(spark)
    store.create()
    ingest(store, dataset.details, dataset.counts)
    return summaries.join_game_names(store.games.read(), store.samples.read())


def retry_quarantined_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in arrival order, then retry counts that arrived before their game's details."""
    dataset = Dataset(spark, folder)
    store = dataset.copy_of_store()
    ingest(store, dataset.details, dataset.counts, ARRIVAL_ORDERING)
    return retry_counts(store)
