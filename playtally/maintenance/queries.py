"""Run maintenance jobs on a folder of tables. Writes go to a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.clock import to_utc_date
from playtally.ingest import summaries
from playtally.ingest.responses import union_with_origin
from playtally.maintenance import archive, backup, catalogue, removal, samples
from playtally.maintenance.rollup import Rollup
from playtally.maintenance.zones import migrate_to_timezone
from playtally.plans.catch_up import catch_up
from playtally.runtime import new_scratch_path
from playtally.sources.dataset import Dataset
from playtally.store import Store
from playtally.store.table import distinct_dates, new_label, publish


def upsert_game_details(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each app's latest details into the games table and return each game's outcome."""
    dataset = Dataset(spark, folder)
    return catalogue.upsert_games(dataset.copy_of_store("games"), dataset.details)


def sync_game_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the genres table with the latest details and return each game-genre pair's outcome."""
    dataset = Dataset(spark, folder)
    return catalogue.sync_genres(
        dataset.copy_of_store("games", "genres"), dataset.details
    )


def game_details_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of each game's name, publisher and price."""
    history = catalogue.details_history(Dataset(spark, folder).details)
    return publish(history, new_scratch_path(spark, "details-history"))


def reload_sample_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the date partitions covered by the landed counts and return stats for every date."""
    dataset = Dataset(spark, folder)
    return samples.reload_dates(
        dataset.copy_of_store("games", "samples"), dataset.counts
    )


def merge_daily_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored samples, then append the landed counts and merge them incrementally."""
    dataset = Dataset(spark, folder)
    store = dataset.copy_of_store("samples")
    summary = samples.DailySummary(store)
    summary.refresh()
    dates = distinct_dates(dataset.counts, to_utc_date("fetched_at"))
    store.samples.append_new(
        samples.build_samples(dataset.counts, dataset.games), new_label(), dates
    )
    return summary.refresh()


def move_store_to_zone(
    spark: SparkSession, folder: str, zone: str = "Europe/Stockholm"
) -> DataFrame:
    """Migrate the store to a local time zone, run catch-up in that zone, and return all samples."""
    dataset = Dataset(spark, folder)
    store = dataset.copy_of_store()
    migrate_to_timezone(store, zone)
    migrated = store.samples.read()
    prior_labels = store.samples.begun()
    catch_up(store, dataset.details, dataset.counts)
    added = store.samples.written_in(
        [label for label in store.samples.begun() if label not in prior_labels]
    )
    combined = migrated.withColumn("origin", F.lit("moved")).union(
        added.select("*", F.lit("added"))
    )
    return combined.withColumnsRenamed(
        {"sample_date": "local_date", "sample_hour": "local_hour"}
    )


def export_and_restore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store to CSV, restore it into an empty store, and summarize each restored game."""
    export_path = new_scratch_path(spark, "export")
    restored = Store.working_copy(spark)
    backup.export_store(Dataset(spark, folder).copy_of_store(), export_path)
    backup.restore_store(restored, export_path)
    tables = restored.games, restored.genres, restored.samples
    return summaries.summarize_game_details(*(table.read() for table in tables))


def archive_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all but the last week of responses and return live and archived counts per date."""
    dataset = Dataset(spark, folder)
    store = Store.working_copy(spark)
    store.land(union_with_origin(dataset.details, dataset.counts))
    group_cols = ["origin", "landing_date"]
    counts_before = (
        store.landing.read().groupBy(group_cols).agg(F.count("*").alias("rows_before"))
    )
    archive.archive_responses(store)
    return counts_before.join(archive.summarize_response_inventory(store), group_cols)


def roll_up_old_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up all but the last two weeks of samples and return the store's resulting rows."""
    rollup = Rollup(Dataset(spark, folder).copy_of_store())
    rollup.run()
    return rollup.rows()


def remove_untracked_games(spark: SparkSession, folder: str) -> DataFrame:
    """Archive games that are not on the tracked list and return each game's removal status."""
    dataset = Dataset(spark, folder)
    store = dataset.copy_of_store()
    removal.remove_untracked(store, dataset.tracked_apps)
    return removal.summarize_removal_status(store)
