"""Queries that run the streaming jobs on a dataset directory.

Each query replays the dataset's responses through its job in several batches, restarting from the
checkpoint between them, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.ingest.responses import union_with_origin
from playtally.ingest.summaries import join_game_names
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.sources.dataset import Dataset
from playtally.store import Store
from playtally.store.layout import LOADED_MARKER
from playtally.streaming.boards import GameDailyShare, LiveGameBoard
from playtally.streaming.feeds import PriceChanges, RecordAlerts
from playtally.streaming.ingest import StreamIngest
from playtally.streaming.job import StreamJob
from playtally.streaming.outages import OutageSessions
from playtally.streaming.replay import replay
from playtally.streaming.windows import (
    FirstSamplePerHour,
    GenreHourlyTotals,
    SlidingDayAverage,
)


def _replay_counts(job: StreamJob, dataset: Dataset, by: str = "seq") -> None:
    replay(job, dataset.counts.withColumn("origin", F.lit(COUNTS_ORIGIN)), by)


def _replay_both(job: StreamJob, dataset: Dataset) -> None:
    replay(job, union_with_origin(dataset.details, dataset.counts), "landed_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they land into a copy of the store, and return the added samples."""
    dataset = Dataset(spark, data_dir)
    store = dataset.copy_of_store()
    _replay_both(StreamIngest(store), dataset)
    return join_game_names(
        store.games.read(), store.samples.read(without=LOADED_MARKER)
    )


def stream_first_sample_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid count per app and hour, regardless of arrival order."""
    job = FirstSamplePerHour(Store.working_copy(spark))
    _replay_counts(job, Dataset(spark, data_dir))
    return job.result()


def stream_game_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-game chart incrementally."""
    dataset = Dataset(spark, data_dir)
    job = GameDailyShare(dataset.copy_of_store("games"), dataset.samples)
    _replay_counts(job, dataset)
    return job.result()


def stream_genre_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player totals per genre and hour incrementally."""
    dataset = Dataset(spark, data_dir)
    job = GenreHourlyTotals(dataset.copy_of_store("genres"))
    _replay_counts(job, dataset)
    return job.result()


def stream_live_game_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's current player count, its peak, and the status of its last poll."""
    dataset = Dataset(spark, data_dir)
    job = LiveGameBoard(Store.working_copy(spark))
    _replay_counts(job, dataset)
    return job.result(dataset.games)


def stream_sliding_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's 24-hour mean and peak every 6 hours, dropping responses over a day late."""
    job = SlidingDayAverage(Store.working_copy(spark))
    _replay_counts(job, Dataset(spark, data_dir), by="landed_at")
    return job.result()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed requests into incidents per service and app."""
    job = OutageSessions(Store.working_copy(spark))
    _replay_both(job, Dataset(spark, data_dir))
    return job.result()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every count that exceeds its game's all-time peak."""
    dataset = Dataset(spark, data_dir)
    job = RecordAlerts(Store.working_copy(spark), dataset.samples)
    _replay_counts(job, dataset)
    return job.result()


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change events detected in the details responses."""
    dataset = Dataset(spark, data_dir)
    job = PriceChanges(Store.working_copy(spark), dataset.games)
    replay(job, dataset.details.withColumn("origin", F.lit(DETAILS_ORIGIN)), "seq")
    return job.result()
