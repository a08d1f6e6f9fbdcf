"""Base class for streaming jobs: the source, checkpointing and exactly-once writes.

Responses can arrive days late and must not be dropped, which rules out watermarks. State that
grows over time is therefore kept in date-partitioned tables, and each batch reads only the
partitions it affects. Every write is labelled with its batch, so a batch that is replayed after a
failure can skip the writes that are already committed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playtally.runtime import cached
from playtally.store import Store

# Write label for the initial state that a job derives from historical data before its first batch.
HISTORY = "history"

# Default batch size, in bytes of landed files per core.
BATCH_BYTES_PER_CORE = 32 * 2**20


class StreamJob(ABC):
    """Consumes the responses that land in ``store`` and writes its own tables to that store."""

    # Determines the job's checkpoint location.
    name: str
    # Whether ``apply`` reads its batch more than once, in which case the batch is cached.
    rereads_batch = True

    def __init__(self, store: Store):
        self.store = store

    def prepare(self) -> None:
        """Write the initial state for the first batch, unless it already exists."""

    def select(self, responses_df: DataFrame) -> DataFrame:
        """Filter and project a batch of responses into the input for ``apply``."""
        return responses_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one batch. A retry with the same label must perform only the missing writes."""

    def start(
        self, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint; trigger at an interval like ``1 hour``, or until caught up.

        A batch contains whole, committed landing writes in order, as many as fit ``batch_bytes``.
        """
        self.prepare()
        num_cores = self.store.spark.sparkContext.defaultParallelism
        return (
            self.store.landing.ticket_stream(
                batch_bytes or BATCH_BYTES_PER_CORE * num_cores
            )
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start(checkpointLocation=self.store.path(f"progress/{self.name}"))
        )

    def drain(self, batch_bytes: int | None = None) -> None:
        """Process everything that has landed so far, then stop."""
        self.start(batch_bytes=batch_bytes).awaitTermination()

    def _on_batch(self, tickets_df: DataFrame, batch_id: int) -> None:
        batch_df = self.select(self.store.landing.redeem(tickets_df))
        # The query ID is stored in the checkpoint. If the checkpoint is lost, batch IDs restart,
        # and the new query ID keeps their labels from colliding with committed batches.
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id[:8]}-batch-{batch_id}"
        if not self.rereads_batch:
            self.apply(batch_df, label)
            return
        with cached(batch_df):
            if batch_df.count():
                self.apply(batch_df, label)
