"""Keep a store up to date without an external scheduler by polling and ingesting every hour."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions import clock
from playtally.plans.tracked_run import fetch_details_and_counts, load_tracked_ids
from playtally.schemas import COUNTS_ORIGIN, DETAILS_ORIGIN
from playtally.sources.services import Service
from playtally.store import Store, Table
from playtally.streaming.ingest import StreamIngest

logger = logging.getLogger(__name__)


def poll_log(store: Store) -> Table:
    """Return the poll log table, which has one row per hour since the first poll.

    Each row's ``outcome`` is ``done``, ``overran`` or ``missed``.
    """
    return store.table(
        "poll_log", "hour_start timestamp, outcome string, seconds double"
    )


@dataclass(frozen=True)
class Poller:
    """Polls the ids in the CSV list at ``list_path``, reloading the list for every poll.

    ``now`` returns the current time in epoch seconds, and ``every`` is the trigger interval at
    which it is checked.
    """

    store: Store
    list_path: str
    details_service: Service
    count_service: Service
    zone: str | None = None
    skip_stored_details: bool = False
    now: Callable[[], float] = time.time
    every: str = "1 hour"

    def poll(self, hour: int) -> None:
        """Land the responses for one epoch hour, run the streaming ingest, and log the poll.

        Retrying the same hour, e.g. after a restart, only requests ids that have no response yet.
        """
        if self.has_polled(hour):
            return
        start_time = self.now()
        stream_ingest = StreamIngest(self.store, self.store.clock(self.zone))
        ids = load_tracked_ids(self.store, self.list_path)
        services = self.details_service, self.count_service
        fetch_details_and_counts(
            self.store, ids, *services, f"poll-{hour}", self.skip_stored_details
        )
        stream_ingest.drain()
        self._log(hour, start_time, self.now())

    def has_polled(self, hour: int) -> bool:
        """Return whether the poll for the given epoch hour has completed."""
        return poll_log(self.store).has(str(hour))

    def start(self) -> StreamingQuery:
        """Poll immediately and then at the start of every UTC hour, until the query is stopped.

        Spark aligns processing-time triggers to multiples of their interval, so a rate stream
        works as an hourly scheduler. Missed hours stay empty because counts cannot be backfilled.
        """
        self.store.create()
        rate_stream = self.store.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return (
            rate_stream.writeStream.foreachBatch(self._on_tick)
            .trigger(processingTime=self.every)
            .start(checkpointLocation=self.store.path("progress/poller"))
        )

    def _on_tick(self, batch_df: DataFrame, batch_id: int) -> None:
        self.poll(int(self.now()) // clock.SECONDS_PER_HOUR)

    def _log(self, hour: int, start_time: float, end_time: float) -> None:
        log_table = poll_log(self.store)
        previous_polls = (
            write
            for write in reversed(log_table.begun())
            if log_table.versions([write])
        )
        first_hour = min(
            hour, next((int(write.label) + 1 for write in previous_polls), hour)
        )
        overran = (
            end_time // clock.SECONDS_PER_HOUR > start_time // clock.SECONDS_PER_HOUR
        )
        if overran or first_hour < hour:
            message = "%d hours went without a poll, and this one took %.0f seconds. See poll_log."
            logger.warning(message, hour - first_hour, end_time - start_time)
        is_polled_hour = F.col("id") == hour
        entries = self.store.spark.range(first_hour, hour + 1, numPartitions=1).select(
            clock.epoch_hour_to_timestamp(F.col("id")).alias("hour_start"),
            F.when(is_polled_hour, "overran" if overran else "done")
            .otherwise("missed")
            .alias("outcome"),
            F.when(is_polled_hour, end_time - start_time).alias("seconds"),
        )
        log_table.append(entries, str(hour))


def summarize_polling(store: Store) -> DataFrame:
    """Count each polled app's requests per service, rejected responses and samples."""
    requests = (
        store.landing.read()
        .groupBy("appid")
        .agg(
            F.count_if(F.col("origin") == DETAILS_ORIGIN).alias("details_requests"),
            F.count_if(F.col("origin") == COUNTS_ORIGIN).alias("count_requests"),
        )
    )
    rejects = store.rejects.read().groupBy("appid").count().toDF("appid", "rejected")
    samples = store.samples.read().groupBy("game_id").count().toDF("appid", "samples")
    return (
        requests.join(rejects, "appid", "left").join(samples, "appid", "left").fillna(0)
    )
