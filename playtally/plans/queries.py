"""End-to-end jobs over a folder of tables. Writes go to a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession

from playtally.ingest.batch import ingest
from playtally.plans.catch_up import catch_up
from playtally.plans.dashboard import combine_chart_points, publish_reports
from playtally.plans.list_import import import_lists
from playtally.runtime import new_scratch_path
from playtally.sources.dataset import Dataset


def hourly_runs_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed responses as hourly ingest runs and return the run log."""
    data = Dataset(spark, folder)
    return catch_up(data.copy_of_store(), data.details, data.counts)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed responses, publish the four charts, and return all their data points."""
    data = Dataset(spark, folder)
    store = data.copy_of_store()
    ingest(store, data.details, data.counts)
    return combine_chart_points(publish_reports(store))


def import_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the submitted CSV lists and write out the ids that are not tracked yet."""
    data = Dataset(spark, folder)
    return import_lists(
        data.list_files, data.tracked_apps, new_scratch_path(spark, "list-import")
    )
